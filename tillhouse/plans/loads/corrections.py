"""Correct dimension attributes in a loaded warehouse without keeping history (SCD Type 1)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillhouse.functions.money import total
from tillhouse.functions.rows import is_distinct_from
from tillhouse.jobs import TODAY, job
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import latest_per_key, union_all
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import STORES, Extracts
from tillhouse.warehouse.customers import CUSTOMER_SCD2_CONFIG
from tillhouse.warehouse.load import get_last_load_time, rebuild_warehouse
from tillhouse.warehouse.model import DIM_CUSTOMER, DIM_STORE
from tillhouse.warehouse.orders import CHANGE_SEQUENCE_COLUMNS
from tillhouse.warehouse.star import StarSchema


class StoreCorrection(NamedTuple):
    """The corrected name and region for a store."""

    store_id: int
    store_name: str
    region: str

    @classmethod
    def parse(cls, text: str) -> StoreCorrection:
        """Parse an ``id,name,region`` string. Only the name may contain commas."""
        store_id, name_and_region = text.split(",", 1)
        name, region = name_and_region.rsplit(",", 1)
        return cls(int(store_id), name, region)


def correct_attributes(
    catalog: Catalog, customer_updates_df: DataFrame, stores: Sequence[StoreCorrection]
) -> None:
    """Apply each customer's latest name and email to all their versions, and correct stores, in one release.

    No rows are added and no keys change, so facts are unaffected. A dimension with no changes is not
    rewritten. If a store has multiple corrections, the last one is applied.
    """

    def correct_customers() -> None:
        contacts_df = customer_updates_df.select(
            "customer_id", *CHANGE_SEQUENCE_COLUMNS, *CUSTOMER_SCD2_CONFIG.refreshed
        )
        latest_df = latest_per_key(
            contacts_df, ["customer_id"], CHANGE_SEQUENCE_COLUMNS
        ).drop(*CHANGE_SEQUENCE_COLUMNS)
        corrected_df = _get_corrected_rows(
            catalog.read(DIM_CUSTOMER), latest_df, "customer_id"
        )
        if not corrected_df.isEmpty():
            catalog.replace_rows(
                DIM_CUSTOMER, "customer_key", corrected_df, corrected_df
            )

    def correct_stores() -> None:
        dim_df = catalog.read(DIM_STORE)
        latest_by_store = {store.store_id: store for store in stores}
        correction_dfs = (
            STORES.row(catalog.spark, **store._asdict())
            for store in latest_by_store.values()
        )
        corrected_df = _get_corrected_rows(
            dim_df,
            union_all([STORES.empty(catalog.spark), *correction_dfs]),
            "store_id",
        )
        if not corrected_df.isEmpty():
            catalog.replace(
                DIM_STORE,
                dim_df.join(corrected_df, "store_key", "left_anti").unionByName(
                    corrected_df
                ),
            )

    with catalog.release():
        run_concurrently(catalog.spark, correct_customers, correct_stores)


def _get_corrected_rows(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Return the target rows that differ from ``source_df`` (one row per key), with the source values applied."""
    attributes = struct(*(name for name in source_df.columns if name != key))
    joined_df = lookup(
        target_df, source_df.select(key, attributes.alias("_right")), key, "inner"
    )
    changed_df = joined_df.filter(is_distinct_from(attributes, col("_right")))
    return materialize(
        changed_df.select(
            key,
            *(name for name in target_df.columns if name not in source_df.columns),
            "_right.*",
        )
    )


@job
def warehouse_attribute_correction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    stores: tuple[StoreCorrection, ...] = (
        StoreCorrection(3, "Central Market", "Central"),
    ),
    today: date = TODAY,
) -> DataFrame:
    """Overwrite customer contact details and store names and regions, and return sales by the corrected values.

    ``root`` can be the output of any load job. If it is empty, a full load runs first.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    if get_last_load_time(catalog) is None:
        rebuild_warehouse(catalog, extracts, today)
    correct_attributes(
        catalog,
        extracts.customer_updates,
        [StoreCorrection(*store) for store in stores],
    )

    star = StarSchema(catalog)
    aggregations = count("*").alias("fact_rows"), total("line_amount").alias("revenue")
    version_columns = ["customer_id", "city", "segment"]
    contact_columns = ["full_name", "email"]
    store_columns = ["store_name", "region"]
    totals_df = star.facts.groupBy("customer_key", "store_key").agg(*aggregations)
    enriched_df = star.describe(
        totals_df,
        customer=[*version_columns, *contact_columns],
        store=["store_id", *store_columns],
    )
    grouped = enriched_df.groupBy(
        *version_columns, "store_id", *contact_columns, *store_columns
    )
    return grouped.agg(
        F.sum("fact_rows").alias("fact_rows"), total("revenue").alias("revenue")
    )
