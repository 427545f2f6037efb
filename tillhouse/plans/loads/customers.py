"""Jobs that maintain customer history from the archived dimension or the change feed."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, struct, when

from tillhouse.functions.rows import is_distinct_from
from tillhouse.jobs import job
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import update_from
from tillhouse.operators.numbering import get_max_key, assign_row_numbers
from tillhouse.operators.versions import (
    validate_single_current_version,
    merge_new_versions,
    build_new_versions,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import ARCHIVE_CUSTOMERS, Extracts
from tillhouse.sources.table import Table
from tillhouse.warehouse.customers import (
    CUSTOMER_SCD2_CONFIG,
    apply_change_feed,
    build_customer_versions,
    get_first_order_days,
)
from tillhouse.warehouse.model import VALIDITY_COLUMNS
from tillhouse.warehouse.orders import CHANGE_SEQUENCE_COLUMNS

# Snapshot date of the customer extract.
EXTRACT_DATE = date(2025, 1, 1)

CHANGE_FLAGS = {
    "city_changed": "city",
    "segment_changed": "segment",
    "name_changed": "full_name",
    "email_changed": "email",
}

CUSTOMER_HISTORY = Table(
    "customer_history",
    {
        "customer_id": "bigint not null",
        "version": "int not null",
        "full_name": "string not null",
        "email": "string",
        "city": "string not null",
        "segment": "string not null",
        **VALIDITY_COLUMNS,
    },
)

CONTACTS_OVERWRITTEN = replace(
    ARCHIVE_CUSTOMERS,
    columns={**ARCHIVE_CUSTOMERS.columns, "overwritten": "boolean not null"},
    unique=(),
)


@job
def customer_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: return current versions that differ from the extract, flagging those that need a new version."""
    extracts = Extracts(spark, data_dir)
    extract_df = extracts.customers.selectExpr(
        "customer_id", *(f"{name} AS new_{name}" for name in CHANGE_FLAGS.values())
    )
    return (
        lookup(
            extracts.archive_customers.filter("is_current"),
            extract_df,
            "customer_id",
            "inner",
        )
        .withColumns(
            {
                flag: is_distinct_from(col(name), col(f"new_{name}"))
                for flag, name in CHANGE_FLAGS.items()
            }
        )
        .filter(" OR ".join(CHANGE_FLAGS))
        .withColumn("needs_version", col("city_changed") | col("segment_changed"))
        .select(
            "customer_key",
            "customer_id",
            "new_city",
            "new_segment",
            *CHANGE_FLAGS,
            "needs_version",
        )
    )


@job
def customer_scd2_merge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    day: date = EXTRACT_DATE,
) -> DataFrame:
    """Merge the customer extract into a copy of the archived dimension, with new versions effective on ``day``.

    Expired and new versions are written atomically, so readers never see a partially updated customer.
    ``stored_key`` is null for versions inserted by this run.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    dim_df = ARCHIVE_CUSTOMERS.conform(
        catalog.read_or(ARCHIVE_CUSTOMERS, extracts.archive_customers)
    )
    extract_df = extracts.customers.withColumn("valid_from", lit(day))
    new_versions_df = materialize(
        build_new_versions(dim_df, extract_df, CUSTOMER_SCD2_CONFIG, day)
    )
    catalog.replace(
        ARCHIVE_CUSTOMERS,
        merge_new_versions(dim_df, new_versions_df, CUSTOMER_SCD2_CONFIG),
    )

    key = col("customer_key")
    is_existing = key <= dim_df.agg(F.max(key)).scalar()
    return catalog.read(ARCHIVE_CUSTOMERS).select(
        key, when(is_existing, key).alias("stored_key"), *dim_df.columns[1:]
    )


@job
def customer_history_rebuild(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild every customer's numbered versions from the change feed in one pass, instead of replaying each day."""
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    valid_from = when(
        col("version") == 1, least("signup_date", "first_order_day")
    ).otherwise(col("valid_from"))
    versions_df = build_customer_versions(extracts.customers, extracts.customer_updates)
    history_df = versions_df.join(
        get_first_order_days(extracts.orders), "customer_id", "left"
    ).withColumn("valid_from", valid_from)
    with catalog.release():
        validate_single_current_version(
            catalog.replace(CUSTOMER_HISTORY, history_df).read(), CUSTOMER_SCD2_CONFIG
        )
    return catalog.read(CUSTOMER_HISTORY)


@job
def customer_contact_overwrite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply each customer's latest name and email to all their versions (SCD Type 1) to keep reports current.

    ``overwritten`` flags the rows of the working copy that this run changed.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    columns = ["customer_id", *CUSTOMER_SCD2_CONFIG.refreshed]
    latest_df = apply_change_feed(
        extracts.customers.select(columns),
        extracts.customer_updates.select(*columns, *CHANGE_SEQUENCE_COLUMNS),
    )
    contact = struct(*CUSTOMER_SCD2_CONFIG.refreshed)
    dim_df = catalog.read_or(ARCHIVE_CUSTOMERS, extracts.archive_customers).withColumn(
        "before", contact
    )
    updated_df = update_from(dim_df, latest_df.select(columns), "customer_id")
    catalog.replace(
        CONTACTS_OVERWRITTEN,
        updated_df.withColumn("overwritten", is_distinct_from(contact, col("before"))),
    )
    return catalog.read(CONTACTS_OVERWRITTEN)


@job
def customer_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next consecutive surrogate keys, in ID order, to source customers with no current version.

    ``had_history`` is true for customers with expired versions and false for those new to the dimension.
    """
    extracts = Extracts(spark, data_dir)
    source_ids_df = (
        extracts.customers.select("customer_id")
        .union(extracts.customer_updates.select("customer_id"))
        .distinct()
    )
    existing_df = extracts.archive_customers.groupBy("customer_id").agg(
        bool_or("is_current").alias("has_current")
    )
    pending_df = (
        source_ids_df.join(existing_df, "customer_id", "left")
        .filter("has_current IS NOT TRUE")
        .selectExpr("customer_id", "has_current IS NOT NULL AS had_history")
    )
    max_key = get_max_key(extracts.archive_customers, "customer_key")
    keyed_df = assign_row_numbers(
        pending_df, "customer_key", order_by=["customer_id"], after=max_key
    )
    return keyed_df.select("customer_id", "customer_key", "had_history")
