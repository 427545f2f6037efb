"""Incremental fact load, followed by a dashboard refresh of only the affected dates.

Each load commits its new facts together with the list of stale dates, and each refresh clears that list in the
same commit as its summaries. If a refresh is interrupted, the next one picks up its dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.dates import start_of_day
from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.joins import build_key_range_filter, lookup
from tillhouse.plans.loads.runs import iter_pending_runs
from tillhouse.runtime.scratch import working_tables
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.files import read_folders
from tillhouse.sources.table import Table, UniqueConstraint
from tillhouse.warehouse.audit import RowCounts, audited
from tillhouse.warehouse.facts import load_facts
from tillhouse.warehouse.load import load_dimensions, load_run
from tillhouse.warehouse.model import BY_SALE_MONTH, FACT_SALES
from tillhouse.warehouse.star import StarSchema

STALE_DAYS = Table("dashboard_stale_days", {"date_key": "int", "loaded_on": "date"})

_SUMMARY_COLUMNS = {
    "date_key": "int",
    "day": "date",
    "store_id": "bigint",
    "store_name": "string",
    "category": "string",
    "refreshed_on": "date",
}
_MEASURES = {"units": "bigint", "revenue": "decimal(22,2)"}


def _define_summary_table(name: str, grain: str, **columns: str) -> Table:
    key = ("date_key", "store_id", grain)
    return Table(
        name,
        {**_SUMMARY_COLUMNS, **_MEASURES, **columns},
        unique=[UniqueConstraint(key)],
        partitioning=BY_SALE_MONTH,
        sort_by=key,
    )


DASHBOARD_CATEGORIES = _define_summary_table("dashboard_categories", "category")
DASHBOARD_PRODUCTS = _define_summary_table(
    "dashboard_products", "product_id", product_id="bigint"
)


def load_and_mark_stale_days(
    catalog: Catalog, extracts: Extracts, run_date: date, lookback: timedelta
) -> None:
    """Run one fact load and mark the sale dates that received new facts as stale."""
    existing_paths = set(catalog.paths(FACT_SALES))
    with load_run(catalog, start_of_day(run_date)) as run:
        run.counts = load_facts(catalog, extracts, run_date, lookback)
        if run.counts.loaded:
            new_df = read_folders(
                catalog.spark,
                FACT_SALES,
                sorted(set(catalog.paths(FACT_SALES)) - existing_paths),
            )
            catalog.append(STALE_DAYS, new_df.select(*STALE_DAYS.columns).distinct())


def refresh_stale_days(catalog: Catalog, today: date) -> None:
    """Recompute both summaries for any stale dates and publish them atomically. Other months are not rewritten."""
    if not catalog.paths(STALE_DAYS):
        return
    with audited(
        catalog, "refresh_summary", start_of_day(today)
    ) as run, working_tables(catalog.spark) as persist:
        stale_df = persist(
            catalog.read(STALE_DAYS)
            .groupBy("date_key")
            .agg(F.max("loaded_on").alias("refreshed_on"))
        )
        pruned_df = catalog.read(FACT_SALES, BY_SALE_MONTH.values(stale_df)).filter(
            build_key_range_filter(stale_df, "date_key")
        )
        grouped = lookup(pruned_df, stale_df, "date_key", "inner").groupBy(
            "date_key", "refreshed_on", "store_key", "product_key"
        )
        totals_df = grouped.agg(
            F.sum("quantity").alias("units"), total("line_amount").alias("revenue")
        )
        dim_columns = {
            "date": ["full_date"],
            "store": ["store_id", "store_name"],
            "product": ["product_id", "category"],
        }
        products_df = persist(
            StarSchema(catalog)
            .describe(totals_df, **dim_columns)
            .withColumnRenamed("full_date", "day")
        )
        aggregations = F.sum("units").alias("units"), total("revenue").alias("revenue")
        categories_df = products_df.groupBy(*_SUMMARY_COLUMNS).agg(*aggregations)
        writes = run_concurrently(
            catalog.spark,
            lambda: catalog.replace_rows(
                DASHBOARD_PRODUCTS, "date_key", stale_df, products_df
            ),
            lambda: catalog.replace_rows(
                DASHBOARD_CATEGORIES, "date_key", stale_df, categories_df
            ),
        )
        catalog.clear(STALE_DAYS)
        run.counts = RowCounts(loaded=sum(write.count for write in writes))


@job
def dashboard_refresh_after_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    run_days: tuple[date, ...] = (
        date(2025, 11, 1),
        date(2025, 11, 30),
        date(2026, 1, 1),
    ),
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """For each run date, load new facts, then refresh the daily summaries and their product drill-through.

    Returns the summary by day, store and category, with ``products`` counting the rows in its drill-through.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    load_dimensions(catalog, extracts, max(run_days))
    for run_date, run_extracts in iter_pending_runs(catalog, extracts, run_days):
        load_and_mark_stale_days(catalog, run_extracts, run_date, lookback)
        refresh_stale_days(catalog, run_date)

    grain = ["day", "store_id", "category"]
    product_counts_df = (
        catalog.read(DASHBOARD_PRODUCTS)
        .groupBy(grain)
        .agg(count("*").alias("products"))
    )
    summary_df = catalog.read(DASHBOARD_CATEGORIES).join(product_counts_df, grain)
    return summary_df.select(
        "day",
        "store_id",
        "store_name",
        "category",
        *_MEASURES,
        "products",
        "refreshed_on",
    )
