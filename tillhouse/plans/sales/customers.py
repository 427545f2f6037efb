"""Customer reports: top spenders, non-buyers, contact lists, cohort retention and point-in-time attributes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    like,
    lit,
    months_between,
    row_number,
    when,
)

from tillhouse.functions.dates import OPEN_START, utc_day, utc_month
from tillhouse.functions.money import rounded_ratio, total
from tillhouse.functions.text import ascii_lower
from tillhouse.jobs import job
from tillhouse.operators.temporal import attach_version
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.customers import CUSTOMER_SCD2_CONFIG, build_customer_timeline
from tillhouse.warehouse.orders import COMPLETED_CONDITION, completed_orders


def get_top_customers_by_store(
    sales: DataFrame, stores: DataFrame, customers: DataFrame, count: int = 3
) -> DataFrame:
    """Return each store's top ``count`` customers by revenue. Unknown customers occupy a rank but are omitted.

    Filtering directly on the rank lets each task keep only its top rows before the shuffle by store.
    """
    rank_window = Window.partitionBy("store_id").orderBy(desc("revenue"), "customer_id")
    return (
        sales.groupBy("store_id", "customer_id")
        .agg(total("order_total").alias("revenue"))
        .withColumn("rank_in_store", row_number().over(rank_window))
        .filter(col("rank_in_store") <= count)
        .join(stores, "store_id")
        .join(customers, "customer_id")
        .select(
            "store_id",
            "store_name",
            "customer_id",
            "full_name",
            "revenue",
            "rank_in_store",
        )
        .orderBy("store_name", "rank_in_store")
    )


def find_customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with no orders of any status, earliest signup first.

    The orders' customer ids are deduplicated first, so the walk-in account does not skew the join.
    """
    non_buyers = customers.join(
        orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return non_buyers.select("customer_id", "full_name", "signup_date").orderBy(
        "signup_date"
    )


@job
def top_customers_per_store(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the highest-spending customers in each store, breaking ties by lowest customer id."""
    data = Extracts(spark, data_dir)
    return get_top_customers_by_store(
        completed_orders(data.orders, data.lines), data.stores, data.customers, count
    )


@job
def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who signed up but never placed an order. Cancelled orders count as placed."""
    data = Extracts(spark, data_dir)
    return find_customers_without_orders(data.customers, data.orders)


@job
def customer_contact_search(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: tuple[str, ...] = ("Loyalty", "Premium"),
    first_signup: date = date(2023, 1, 1),
    last_signup: date = date(2024, 12, 31),
    email_like: str = "%@postbox.example",
    name_not_like: str = "Buying club%",
) -> DataFrame:
    """Build a campaign contact list. Customers without an email are included with a placeholder contact.

    Both patterns use SQL ``LIKE`` syntax. Email matching ignores ASCII case; name matching is case-sensitive.
    """
    email = col("email")
    return (
        Extracts(spark, data_dir)
        .customers.filter(col("segment").isin(*segments))
        .filter(col("signup_date").between(first_signup, last_signup))
        .filter(email.isNull() | like(ascii_lower(email), ascii_lower(lit(email_like))))
        .filter(~col("full_name").like(name_not_like))
        .withColumn("contact", coalesce(email, lit("(no email on file)")))
        .select("customer_id", "full_name", "contact", "segment", "signup_date")
    )


@job
def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase.

    Orders are pre-aggregated by customer and month, so each customer's window partition has at most one row per month.
    """
    orders = Extracts(spark, data_dir).orders.filter(COMPLETED_CONDITION)
    retention_pct = rounded_ratio(
        col("active_customers").cast("decimal(20,0)") * 100, col("cohort_size"), 1
    )
    return (
        orders.groupBy("customer_id", utc_month("order_ts").alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("count").alias("orders"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention_pct", retention_pct.cast("decimal(4,1)"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "orders",
            "retention_pct",
        )
    )


@job
def orders_with_customer_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the customer's city and segment as of the sale date, using a point-in-time join.

    Changes apply to the whole day on which they occur. Orders that predate the customer's first version are dropped.
    """
    data = Extracts(spark, data_dir)
    orders = data.orders.select(
        "order_id", "customer_id", utc_day("order_ts").alias("sale_day")
    )
    first_day, last_day = (
        day or OPEN_START
        for day in orders.agg(F.min("sale_day"), F.max("sale_day")).first()
    )
    scd2_config = replace(CUSTOMER_SCD2_CONFIG, refreshed=())
    timeline = build_customer_timeline(
        data.customers, data.customer_updates, scd2_config, since=first_day
    )
    versions = materialize(
        timeline.withColumn("valid_to", when(~col("is_current"), col("valid_to")))
    )
    enriched_orders = attach_version(
        orders,
        versions,
        key="customer_id",
        day="sale_day",
        columns=scd2_config.tracked,
        period=(first_day, last_day),
    )
    return enriched_orders.filter("segment IS NOT NULL")
