"""Source table profiling: row counts, grain and key skew to review before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lag, lit, when

from tillhouse.functions.money import zero_if_null
from tillhouse.jobs import job
from tillhouse.operators.constraints import find_duplicate_keys
from tillhouse.operators.frequency import find_heavy_hitters
from tillhouse.operators.merge import union_all
from tillhouse.operators.series import expand_range
from tillhouse.sources.extracts import (
    ORDER_LINES,
    ORDER_SYSTEM_TABLES,
    ORDERS,
    Extracts,
)
from tillhouse.warehouse.orders import order_totals

JOIN_COLUMNS = [
    (ORDER_LINES, ["order_id", "product_id"]),
    (ORDERS, ["customer_id", "store_id"]),
]


@job
def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the five order system tables in a single row, as a post-extract sanity check."""
    data = Extracts(spark, data_dir)
    counts = (
        data.read(table).agg(count("*")).scalar().alias(table.name)
        for table in ORDER_SYSTEM_TABLES
    )
    return spark.range(0, 1, numPartitions=1).select(*counts)


@job
def order_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with more than one line. Each fans out to ``line_count`` rows when joined to its lines."""
    return find_duplicate_keys(
        Extracts(spark, data_dir).lines, ["order_id"]
    ).withColumnRenamed("copies", "line_count")


@job
def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of orders by line count, from zero to the maximum, with a cumulative count.

    The global window runs on the observed sizes only, before gaps are filled. For n order lines, there are
    at most about sqrt(2n) distinct sizes.
    """
    data = Extracts(spark, data_dir)
    by_size = Window.orderBy("size")
    size_counts = (
        data.orders.join(order_totals(data.lines), "order_id", "left")
        .groupBy(zero_if_null("line_count").alias("size"))
        .count()
        .select(
            "*",
            F.sum("count").over(by_size).alias("so_far"),
            lag("size", 1, -1).over(by_size).alias("below"),
        )
    )
    orders = when(col("line_count") == col("size"), col("count")).otherwise(0)
    return expand_range(
        size_counts, "line_count", col("below") + 1, col("size")
    ).select(
        "line_count",
        orders.alias("orders"),
        (col("so_far") - col("count") + orders).alias("cumulative_orders"),
    )


@job
def approx_hot_join_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.0075
) -> DataFrame:
    """Find customer, store, order and product keys that are frequent enough to skew a join.

    Counts are approximate. The default ``share`` allows for estimation error, so no key with 1% of rows is missed.
    """
    data = Extracts(spark, data_dir)
    return union_all(
        find_heavy_hitters(data.read(table), columns, share)
        .withColumn("column", concat(lit(f"{table.name}."), "column"))
        .toDF("key_column", "key_value", "approx_rows", "table_rows")
        for table, columns in JOIN_COLUMNS
    )
