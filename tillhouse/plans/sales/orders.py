"""Order-level lookups, listings and sampling."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number

from tillhouse.functions.dates import utc_datetime, in_time_range
from tillhouse.jobs import job
from tillhouse.operators.joins import lookup
from tillhouse.operators.sampling import stratified_sample
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.table import Table
from tillhouse.warehouse.copies import (
    ORDERS_BY_CUSTOMER,
    ORDERS_BY_STORE_TIME,
    read_sorted_copy,
)
from tillhouse.warehouse.orders import completed_orders


@job
def orders_with_store(
    spark: SparkSession, data_dir: str, *, preview: int | None = None
) -> DataFrame:
    """List orders from known stores with the store name and region. ``preview=n`` returns up to n arbitrary rows."""
    data = Extracts(spark, data_dir)
    enriched_orders = lookup(data.orders, data.stores, "store_id", "inner")
    result = enriched_orders.select("order_id", "order_ts", "store_name", "region")
    return result if preview is None else result.limit(preview)


def _read_orders(
    spark: SparkSession, data_dir: str, copies: str | None, sorted_table: Table
) -> DataFrame:
    return (
        read_sorted_copy(Catalog(spark, copies), sorted_table)
        if copies
        else Extracts(spark, data_dir).orders
    )


@job
def customer_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int = 42,
    copies: str | None = None,
) -> DataFrame:
    """Return one customer's orders of any status, for service desk lookups. The filter is pushed down to the scan.

    Set ``copies`` to the root of the sorted copies to skip files that cannot contain the customer.
    """
    orders = _read_orders(spark, data_dir, copies, ORDERS_BY_CUSTOMER)
    return orders.filter(col("customer_id") == customer_id).select(
        "customer_id", "store_id", "order_ts", "status"
    )


@job
def store_period_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    store_id: int = 3,
    start: datetime = utc_datetime(2025, 1, 1),
    end: datetime = utc_datetime(2025, 2, 1),
    copies: str | None = None,
) -> DataFrame:
    """Count one store's orders in the half-open interval ``[start, end)``, so adjacent periods do not double count.

    Set ``copies`` to the root of the sorted copies to skip files that cannot contain the store and period.
    """
    orders = _read_orders(spark, data_dir, copies, ORDERS_BY_STORE_TIME)
    filtered_orders = orders.filter(col("store_id") == store_id).filter(
        in_time_range("order_ts", start, end)
    )
    return filtered_orders.agg(F.count("*").alias("order_count"))


@job
def largest_orders(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Rank the highest-value completed orders, which helps detect mistyped quantities.

    Each task keeps only its local top ``count`` orders, and the ranking window runs only on the global top ``count``.
    """
    data = Extracts(spark, data_dir)
    sort_keys = [desc("order_total"), asc("order_id")]
    top_orders = (
        completed_orders(data.orders, data.lines).orderBy(*sort_keys).limit(count)
    )
    rank = row_number().over(Window.orderBy(*sort_keys)).alias("order_rank")
    ranked = top_orders.select(
        rank,
        "order_id",
        "customer_id",
        "store_id",
        "order_ts",
        "line_count",
        "order_total",
    )
    return ranked.orderBy("order_rank")


@job
def order_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    share: Fraction = Fraction(1, 100),
    seed: int = 42,
) -> DataFrame:
    """Draw an audit sample of orders, stratified by store. A given seed yields the same sample on any cluster."""
    orders = Extracts(spark, data_dir).orders.select(
        "order_id", "store_id", "order_ts", "status"
    )
    sample = stratified_sample(
        orders, stratum="store_id", row_id="order_id", share=share, seed=seed
    )
    return sample.withColumnRenamed("stratum_rows", "store_order_count")
