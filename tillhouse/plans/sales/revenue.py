"""Completed-order revenue by region, store and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, when

from tillhouse.functions.dates import in_calendar, utc_day, utc_month
from tillhouse.functions.money import (
    MONEY_TOTAL_TYPE,
    growth_pct,
    mean_amount,
    zero_if_null,
    total,
)
from tillhouse.jobs import job
from tillhouse.operators.joins import lookup
from tillhouse.operators.series import fill_missing_days
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.orders import (
    COMPLETED_CONDITION,
    completed_orders,
    order_totals,
)


def with_region(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's ``region`` to each order, dropping orders with no matching store."""
    return lookup(orders, stores.select("store_id", "region"), "store_id", "inner")


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Aggregate order totals into order count, revenue and average line value per region, highest revenue first."""
    avg_line_value = mean_amount(total("order_total"), F.sum("line_count")).cast(
        "decimal(12,2)"
    )
    return (
        sales.groupBy("region")
        .agg(
            count("*").alias("orders"),
            total("order_total").alias("revenue"),
            avg_line_value.alias("avg_line_value"),
        )
        .orderBy(desc("revenue"))
    )


def revenue_by_region_and_month(sales: DataFrame) -> DataFrame:
    """Aggregate order totals into revenue and order count per region and month."""
    grouped = sales.groupBy("region", utc_month("order_ts").alias("month"))
    return grouped.agg(
        total("order_total").alias("revenue"), count("*").alias("orders")
    )


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Sum order totals per month. Months with no sales are omitted."""
    return sales.groupBy(utc_month("order_ts").alias("month")).agg(
        total("order_total").alias("revenue")
    )


def revenue_by_day(sales: DataFrame, *group_keys: str) -> DataFrame:
    """Sum order totals by ``group_keys`` and day. Days with no sales are omitted."""
    return sales.groupBy(*group_keys, utc_day("order_ts").alias("day")).agg(
        total("order_total").alias("revenue")
    )


def _with_trend(
    daily_revenue: DataFrame, day_window: WindowSpec, average_column: str
) -> DataFrame:
    rolling_window = day_window.rowsBetween(-6, Window.currentRow)
    rolling_total = F.sum("revenue").over(rolling_window).cast(MONEY_TOTAL_TYPE)
    return daily_revenue.withColumns(
        {
            "running_total": F.sum("revenue").over(day_window).cast(MONEY_TOTAL_TYPE),
            average_column: mean_amount(rolling_total, count("*").over(rolling_window)),
        }
    )


@job
def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue, with their order count and average line value."""
    extracts = Extracts(spark, data_dir)
    return revenue_by_region(
        completed_orders(with_region(extracts.orders, extracts.stores), extracts.lines)
    )


@job
def region_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per region and month from the source tables, for use when the summary table is stale."""
    extracts = Extracts(spark, data_dir)
    sales = completed_orders(
        with_region(extracts.orders, extracts.stores), extracts.lines
    )
    return revenue_by_region_and_month(sales).drop("orders")


@job
def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue across all stores for each month with sales."""
    extracts = Extracts(spark, data_dir)
    return revenue_by_month(completed_orders(extracts.orders, extracts.lines)).orderBy(
        "month"
    )


@job
def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue growth relative to ``prev_month``, the revenue of the previous month with sales.

    The unpartitioned window is safe because its input has only one row per month.
    """
    extracts = Extracts(spark, data_dir)
    return (
        revenue_by_month(completed_orders(extracts.orders, extracts.lines))
        .withColumn("prev_month", lag("revenue").over(Window.orderBy("month")))
        .withColumn("growth_pct", growth_pct(col("revenue"), col("prev_month")))
        .orderBy("month")
    )


@job
def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with a running total and a moving average over the last seven days with sales.

    The unpartitioned window is safe because its input has only one row per day.
    """
    extracts = Extracts(spark, data_dir)
    daily_revenue = revenue_by_day(completed_orders(extracts.orders, extracts.lines))
    return _with_trend(
        daily_revenue, Window.orderBy("day"), "moving_average_7_rows"
    ).orderBy("day")


@job
def store_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily revenue trend over the chain-wide sales date range, filling missing days with zero.

    Gap filling makes the seven-row window a true seven-day moving average and lets stores be compared by day.
    """
    extracts = Extracts(spark, data_dir)
    stores = extracts.stores.select("store_id")
    orders = lookup(
        extracts.orders.filter(in_calendar(utc_day("order_ts"))),
        stores,
        "store_id",
        "left_semi",
    )
    daily_revenue = revenue_by_day(completed_orders(orders, extracts.lines), "store_id")
    filled_series = fill_missing_days(daily_revenue, stores, "store_id").withColumn(
        "revenue", zero_if_null("revenue")
    )
    return _with_trend(
        filled_series,
        Window.partitionBy("store_id").orderBy("day"),
        "moving_average_7_days",
    )


@job
def fanout_revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue inflated by join fan-out with all-status revenue and completed-order revenue.

    Joining order lines twice repeats each order total per line. Multiplying reproduces this without the extra join.
    """
    extracts = Extracts(spark, data_dir)
    orders_with_totals = extracts.orders.join(order_totals(extracts.lines), "order_id")
    return orders_with_totals.agg(
        F.sum(col("order_total") * col("line_count"))
        .cast("decimal(32,2)")
        .alias("looks_like_revenue"),
        total("order_total").alias("all_status_revenue"),
        total(when(expr(COMPLETED_CONDITION), col("order_total"))).alias(
            "real_revenue"
        ),
    )
