"""Summary tables for dashboards. Readers see the previous version until a refresh is written and validated."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillhouse.functions.dates import (
    fixed_day,
    timestamp_literal,
    start_of_day,
    utc_datetime,
    utc_month,
    in_time_range,
)
from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.changes import (
    FINGERPRINT_COLUMNS,
    find_changed_partitions,
    compute_fingerprints,
)
from tillhouse.operators.merge import update_from
from tillhouse.plans.sales.revenue import revenue_by_region_and_month, with_region
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.files import WriteResult
from tillhouse.sources.table import Partitioning, Table, UniqueConstraint
from tillhouse.warehouse.orders import (
    COMPLETED_CONDITION,
    completed_orders,
    get_latest_statuses,
    prune_lines_by_order_range,
)
from tillhouse.warehouse.star import StarSchema

MONTHLY_REGION = Table(
    "monthly_region_revenue",
    {
        "region": "string",
        "month": "date",
        "revenue": "decimal(22,2)",
        "orders": "bigint",
    },
    unique=[UniqueConstraint(["region", "month"])],
    partitioning=Partitioning("month"),
)

# Fingerprints of the orders each month of MONTHLY_REGION was last computed from, used for incremental refresh.
ORDER_FINGERPRINTS = Table(
    "monthly_region_revenue_orders", {"part": "date", **FINGERPRINT_COLUMNS}
)

DAILY_CATEGORY = Table(
    "daily_store_category_sales",
    {
        "day": "date",
        "store_id": "bigint",
        "store_name": "string",
        "category": "string",
        "units": "bigint",
        "revenue": "decimal(22,2)",
    },
    unique=[UniqueConstraint(["day", "store_id", "category"])],
)

DAILY_PRODUCT = Table(
    "daily_store_product_sales",
    {
        "day": "date",
        "store_id": "bigint",
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "units": "bigint",
        "revenue": "decimal(22,2)",
        "category_revenue": "decimal(22,2)",
    },
)

MONTHLY_BUYERS = Table(
    "monthly_region_buyers",
    {"region": "string", "month": "date", "orders": "bigint", "buyers": "binary"},
)

# A HyperLogLog sketch with 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def _build_monthly_summary(
    orders: DataFrame, lines: DataFrame, stores: DataFrame
) -> DataFrame:
    return revenue_by_region_and_month(
        completed_orders(with_region(orders, stores), lines)
    )


def refresh_monthly_summary(catalog: Catalog, extracts: Extracts) -> WriteResult:
    """Run a full refresh of the monthly region summary."""
    return catalog.replace(
        MONTHLY_REGION,
        _build_monthly_summary(extracts.orders, extracts.lines, extracts.stores),
    )


def refresh_months(
    catalog: Catalog, extracts: Extracts, months: Collection[date]
) -> None:
    """Overwrite the given partitions of the monthly region summary, scanning only relevant order and line ranges."""
    if not months:
        return
    in_range = col("order_ts").between(
        timestamp_literal(start_of_day(min(months))),
        timestamp_literal(start_of_day(max(months))) + timedelta(32),
    )
    orders = extracts.orders.filter(
        in_range & utc_month("order_ts").isin(*map(fixed_day, months))
    )
    summary = _build_monthly_summary(
        orders, prune_lines_by_order_range(extracts.lines, orders), extracts.stores
    )
    catalog.replace_partitions(
        MONTHLY_REGION, summary, {month.isoformat() for month in months}
    )


def refresh_daily_categories(catalog: Catalog, star: StarSchema) -> WriteResult:
    """Recompute units and revenue per day, store and category from the fact table."""
    totals = _aggregate_units_and_revenue(
        star.describe(star.facts, product=["category"]),
        "date_key",
        "store_key",
        "category",
    )
    enriched = star.describe(
        totals, date=["full_date"], store=["store_id", "store_name"]
    )
    return catalog.replace(
        DAILY_CATEGORY, enriched.withColumnRenamed("full_date", "day")
    )


def _aggregate_units_and_revenue(facts: DataFrame, *group_keys: str) -> DataFrame:
    return facts.groupBy(*group_keys).agg(
        F.sum("quantity").alias("units"), total("line_amount").alias("revenue")
    )


@job
def monthly_region_summary(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    first_until: datetime = utc_datetime(2025, 7, 1),
) -> DataFrame:
    """Fully refresh and return the summary table of revenue and order counts per region and month.

    If the table does not exist, it is first initialized from the orders before ``first_until``.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    if not catalog.exists(MONTHLY_REGION):
        initial_orders = extracts.orders.filter(
            in_time_range("order_ts", None, first_until)
        )
        refresh_monthly_summary(catalog, extracts.replacing(orders=initial_orders))
    with catalog.release():
        refresh_monthly_summary(catalog, extracts)
        if catalog.exists(ORDER_FINGERPRINTS):
            catalog.clear(ORDER_FINGERPRINTS)
    return catalog.read(MONTHLY_REGION).orderBy("month", "region")


@job
def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly region summary, overwriting only months with status changes or new orders.

    The initial load uses the orders' original statuses. A fingerprint of each month's completed orders is
    published with the summary, and a month is recomputed when its fingerprint changes, which also catches
    withdrawn returns. Order lines are assumed to arrive with their order. ``refreshed`` flags the months
    affected by status changes.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    if not catalog.paths(ORDER_FINGERPRINTS):
        with catalog.release():
            run_concurrently(
                spark,
                lambda: refresh_monthly_summary(catalog, extracts),
                lambda: catalog.replace(
                    ORDER_FINGERPRINTS, _compute_order_fingerprints(extracts)
                ),
            )

    original_orders = extracts.orders.select(
        "order_id",
        utc_month("order_ts").alias("month"),
        expr(COMPLETED_CONDITION).alias("counted"),
    )
    changed_orders = materialize(
        original_orders.join(
            get_latest_statuses(extracts.order_updates), "order_id"
        ).filter(f"counted != ({COMPLETED_CONDITION})")
    )
    updated_extracts = extracts.replacing(
        orders=update_from(
            extracts.orders, changed_orders.select("order_id", "status"), "order_id"
        )
    )
    fingerprints = materialize(_compute_order_fingerprints(updated_extracts))
    stale_months = [
        month
        for (month,) in find_changed_partitions(
            fingerprints, catalog.read(ORDER_FINGERPRINTS)
        ).collect()
    ]
    if stale_months:
        with catalog.release():
            refresh_months(catalog, updated_extracts, stale_months)
            catalog.replace(ORDER_FINGERPRINTS, fingerprints)
    affected_months = [
        fixed_day(month)
        for (month,) in changed_orders.select("month").distinct().collect()
    ]
    return catalog.read(MONTHLY_REGION).withColumn(
        "refreshed", col("month").isin(affected_months)
    )


def _compute_order_fingerprints(extracts: Extracts) -> DataFrame:
    orders_with_region = with_region(
        extracts.orders.filter(COMPLETED_CONDITION), extracts.stores
    )
    return compute_fingerprints(
        orders_with_region, utc_month("order_ts"), ["order_id", "region"]
    )


@job
def daily_store_category_sales(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    warehouse: str | None = None,
) -> DataFrame:
    """Refresh the main dashboard's table of units and revenue per day, store and category."""
    catalog = Catalog(spark, root)
    refresh_daily_categories(catalog, StarSchema.open(spark, data_dir, warehouse))
    return catalog.read(DAILY_CATEGORY)


@job
def daily_store_product_sales(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    warehouse: str | None = None,
) -> DataFrame:
    """Refresh the drill-through table of sales per day, store and product, including category revenue.

    Each window partition has at most one row per product, and wide name columns are joined after the last shuffle.
    """
    star = StarSchema.open(spark, data_dir, warehouse)
    catalog = Catalog(spark, root)
    group_keys = ["date_key", "store_key", "category"]
    totals = _aggregate_units_and_revenue(
        star.describe(star.facts, product=["category"]), *group_keys, "product_key"
    )
    totals = totals.withColumn(
        "category_revenue", F.sum("revenue").over(Window.partitionBy(*group_keys))
    )
    enriched = star.describe(
        totals,
        date=["full_date"],
        store=["store_id"],
        product=["product_id", "product_name"],
    )
    catalog.replace(DAILY_PRODUCT, enriched.withColumnRenamed("full_date", "day"))
    return catalog.read(DAILY_PRODUCT)


@job
def approx_distinct_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate each region's distinct buyer count per month, per year and overall.

    Distinct counts are not additive across months, but HyperLogLog sketches can be merged. One sketch is
    stored per region and month, then rolled up to longer periods without rescanning orders.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    sales = with_region(extracts.orders.filter(COMPLETED_CONDITION), extracts.stores)
    grouped = sales.groupBy("region", utc_month("order_ts").alias("month"))
    sketch = hll_sketch_agg("customer_id", SKETCH_BITS)
    catalog.replace(
        MONTHLY_BUYERS, grouped.agg(count("*").alias("orders"), sketch.alias("buyers"))
    )

    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    approx_buyer_count = hll_sketch_estimate(hll_union_agg("buyers"))
    return (
        catalog.read(MONTHLY_BUYERS)
        .withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("orders").alias("orders"),
            approx_buyer_count.alias("approx_customers"),
        )
    )
