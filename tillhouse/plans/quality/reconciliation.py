"""Reconciliation jobs that compare related datasets and report discrepancies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest

from tillhouse.functions.dates import (
    timestamp_literal,
    utc_datetime,
    utc_day,
    utc_month,
    in_time_range,
)
from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.marks import INITIAL_WATERMARK
from tillhouse.warehouse.orders import (
    completed_lines,
    completed_orders,
    prune_lines_by_order_range,
)


@job
def price_drift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line amounts that differ from quantity times list price, aggregated by product and month.

    Amounts above list price suggest a stale price list; amounts below it suggest discounts.
    """
    data = Extracts(spark, data_dir)
    sale_lines = completed_lines(
        data.orders.withColumn("month", utc_month("order_ts")), data.lines, "month"
    )
    difference = col("line_amount") - col("quantity") * col("unit_price")
    return (
        lookup(
            sale_lines,
            data.products.select("product_id", "unit_price"),
            "product_id",
            "inner",
        )
        .groupBy("product_id", "month")
        .agg(
            count("*").alias("line_count"),
            count_if(difference > 0).alias("lines_above"),
            count_if(difference < 0).alias("lines_below"),
            total(difference).alias("net_difference"),
        )
        .filter("lines_above + lines_below > 0")
    )


@job
def staging_source_reconciliation(
    spark: SparkSession, data_dir: str, *, since: datetime = utc_datetime(2025, 9, 1)
) -> DataFrame:
    """List order lines that are missing from staging, missing from the source, or differ between the two.

    The source is the order system's completed orders from ``since`` onward. The two sides are unioned and
    aggregated rather than joined, so a heavily duplicated line does not cause skew.
    """
    data = Extracts(spark, data_dir)
    columns = ["order_line_id", "order_id", "product_id", "quantity", "line_amount"]
    orders = data.orders.filter(in_time_range("order_ts", since, None))
    source = completed_lines(
        orders, prune_lines_by_order_range(data.lines, orders)
    ).selectExpr(*columns, "true AS in_source")
    finding = expr(
        "CASE WHEN staged_rows = 0 THEN 'not_staged' WHEN source_amount IS NULL THEN 'not_in_source' "
        "WHEN agreeing_rows < staged_rows THEN 'differs' END"
    )
    return (
        source.unionByName(data.staged_sales.selectExpr(*columns, "false AS in_source"))
        .groupBy(*columns)
        .agg(
            expr("count_if(NOT in_source) AS staged_rows"),
            expr("bool_or(in_source) AS in_source"),
        )
        .groupBy("order_line_id")
        .agg(
            expr("sum(staged_rows) AS staged_rows"),
            expr("sum(staged_rows) FILTER (WHERE in_source) AS agreeing_rows"),
            expr("max(line_amount) FILTER (WHERE in_source) AS source_amount"),
        )
        .withColumns(
            {
                "finding": finding,
                "differing_rows": expr("coalesce(staged_rows - agreeing_rows, 0)"),
            }
        )
        .filter("finding IS NOT NULL")
        .select(
            "order_line_id", "finding", "staged_rows", "differing_rows", "source_amount"
        )
    )


@job
def late_orders_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late-arriving sales that fall behind the watermark and are missed by nightly loads with no lookback.

    Use this to size the lookback. Nightly watermarks are computed with a global window over one row per day.
    """
    data = Extracts(spark, data_dir)
    sales = materialize(
        completed_orders(data.orders, data.lines).drop("customer_id", "status")
    )
    sales = sales.withColumn("arrival_day", utc_day("recorded_at"))
    prior_days_window = Window.orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = greatest(
        F.max("latest").over(prior_days_window), timestamp_literal(INITIAL_WATERMARK)
    )
    daily_max_ts = sales.groupBy("arrival_day").agg(F.max("order_ts").alias("latest"))
    return (
        lookup(
            sales,
            materialize(daily_max_ts.withColumn("mark", watermark)),
            "arrival_day",
            "inner",
        )
        .filter("order_ts <= mark")
        .select(
            "order_id",
            "store_id",
            "order_ts",
            "recorded_at",
            "mark",
            "line_count",
            "order_total",
        )
        .withColumnRenamed("order_total", "lost_revenue")
    )
