"""Incremental load, repair and migration jobs for the archived fact table.

The jobs share a working copy under ``root``, created by whichever runs first, so they can be chained.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.dates import date_key, utc_day
from tillhouse.jobs import job
from tillhouse.operators.joins import build_key_range_filter, lookup
from tillhouse.operators.merge import add_missing_columns, earliest_per_key, update_from
from tillhouse.operators.numbering import assign_surrogate_keys, get_max_key
from tillhouse.operators.temporal import attach_version
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import (
    ARCHIVE_SALES,
    SALE_CHECKS,
    STAGED_SALES,
    Extracts,
)
from tillhouse.sources.table import Table
from tillhouse.warehouse.calendar import build_date_dimension
from tillhouse.warehouse.model import NO_PROMOTION_KEY
from tillhouse.warehouse.star import ArchiveCatalog, StarSchema

FISCAL_COLUMNS = {"fiscal_year": "int", "fiscal_quarter": "int"}


def _read_working_copy(catalog: Catalog, extracts: Extracts) -> tuple[Table, DataFrame]:
    """Return the working copy's table definition and data, including any columns added by a migration."""
    facts_df = catalog.read_or(ARCHIVE_SALES, extracts.archive_sales)
    added_columns = {
        name: dtype
        for name, dtype in facts_df.dtypes
        if name not in ARCHIVE_SALES.columns
    }
    defaults = {"promotion_key": NO_PROMOTION_KEY, **dict.fromkeys(added_columns)}
    return (
        Table(
            ARCHIVE_SALES.name,
            {**ARCHIVE_SALES.columns, **added_columns},
            defaults=defaults,
        ),
        facts_df,
    )


def _build_staged_facts(extracts: Extracts) -> DataFrame:
    """Return the earliest valid record for each staged order line, with the archive's dimension keys."""
    staged_df = extracts.staged_sales.withColumn("sale_day", utc_day("sale_ts"))
    valid_df = staged_df.dropna().filter(" AND ".join(SALE_CHECKS.values()))
    valid_df = lookup(
        valid_df, extracts.stores.select("store_id"), "store_id", "left_semi"
    )
    valid_df = lookup(
        valid_df, extracts.products.select("product_id"), "product_id", "left_semi"
    )
    keyed_df = attach_version(
        valid_df,
        extracts.archive_customers,
        key="customer_id",
        day="sale_day",
        columns=["customer_key"],
    )
    matched_df = keyed_df.dropna(subset="customer_key")
    deduplicated_df = earliest_per_key(
        matched_df, ["order_line_id"], ["received_at", *STAGED_SALES.columns]
    )
    return deduplicated_df.withColumns(
        {
            "date_key": date_key("sale_day"),
            "product_key": col("product_id"),
            "store_key": col("store_id"),
        }
    )


@job
def fact_insert_if_absent(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert valid, deduplicated staged order lines missing from the fact table, and return the inserted rows."""
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    table, facts_df = _read_working_copy(catalog, extracts)
    if not catalog.exists(table):
        facts_df = catalog.replace(table, facts_df).read()
    loaded_ids_df = (
        facts_df.filter(build_key_range_filter(extracts.staged_sales, "order_line_id"))
        .select("order_line_id")
        .distinct()
    )
    new_df = _build_staged_facts(extracts).join(
        loaded_ids_df, "order_line_id", "left_anti"
    )
    keyed_df = assign_surrogate_keys(
        new_df,
        "sales_key",
        identity=["order_line_id"],
        after=get_max_key(facts_df, "sales_key"),
    )
    id_columns = ["sales_key", "order_line_id", "order_id"]
    detail_columns = [name for name in ARCHIVE_SALES.columns if name not in id_columns]
    return catalog.append(table, keyed_df).read().select(*id_columns, *detail_columns)


@job
def fact_version_repair(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rekey facts to the customer version valid on the sale date, and return all that referenced another version.

    Facts with no valid version are left unchanged and returned with a null ``new_customer_key``.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    table, facts_df = _read_working_copy(catalog, extracts)
    mismatched_df = materialize(
        StarSchema(ArchiveCatalog(extracts))
        .describe(
            facts_df,
            date=["full_date"],
            customer=["customer_id", "valid_from", "valid_to"],
        )
        .filter("full_date < valid_from OR full_date >= valid_to")
        .selectExpr(
            "sales_key",
            "full_date AS sale_day",
            "customer_id",
            "customer_key AS old_customer_key",
        )
    )
    repairs_df = materialize(
        attach_version(
            mismatched_df,
            extracts.archive_customers,
            key="customer_id",
            day="sale_day",
            columns=["customer_key"],
        )
    )
    catalog.replace(
        table,
        update_from(
            facts_df,
            repairs_df.select("sales_key", "customer_key").dropna(),
            "sales_key",
        ),
    )
    return repairs_df.withColumnRenamed("customer_key", "new_customer_key")


@job
def fact_duplicate_removal(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate facts by order line, keeping the first one loaded, and return the removed rows."""
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    table, facts_df = _read_working_copy(catalog, extracts)
    counts_df = facts_df.groupBy("order_line_id").agg(
        F.min("sales_key").alias("kept_sales_key"), count("*").alias("copies")
    )
    joined_df = lookup(
        facts_df,
        materialize(counts_df.filter("copies > 1").drop("copies")),
        "order_line_id",
    )
    is_duplicate = coalesce(col("sales_key") > col("kept_sales_key"), lit(False))
    catalog.replace(table, joined_df.filter(~is_duplicate))
    return joined_df.filter(is_duplicate).select(
        "sales_key", "order_line_id", "kept_sales_key", "date_key", "line_amount"
    )


@job
def fact_schema_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Migrate the fact table: add fiscal columns, backfill them and ``promotion_key``, then make that key NOT NULL.

    The fiscal columns remain null for date keys missing from the date dimension.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    table, facts_df = _read_working_copy(catalog, extracts)
    extended_df = add_missing_columns(facts_df, FISCAL_COLUMNS)
    backfilled_df = update_from(
        extended_df,
        build_date_dimension(spark).select("date_key", *FISCAL_COLUMNS),
        "date_key",
    )
    migrated_table = replace(
        table,
        columns={**table.columns, **FISCAL_COLUMNS, "promotion_key": "bigint not null"},
    )
    catalog.replace(
        migrated_table, backfilled_df.fillna({"promotion_key": NO_PROMOTION_KEY})
    )
    return catalog.read(migrated_table).select(
        "sales_key",
        "date_key",
        "order_line_id",
        "promotion_key",
        *FISCAL_COLUMNS,
        "line_amount",
    )
