"""Reports that use the SCD Type 2 history in the customer dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.temporal import get_month_end_versions
from tillhouse.warehouse.star import StarSchema


@job
def segment_then_and_now(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Aggregate sales by segment at time of sale and current segment, showing what SCD Type 1 would reattribute.

    Sales are pre-aggregated by customer version before the first join and by customer before the second to avoid skew.
    If a customer has multiple current rows, the latest is used. Customers with no current row fall under ``(none)``.
    """
    star = StarSchema.open(spark, data_dir, warehouse)
    current_by_customer = star.customers.filter("is_current").groupBy("customer_id")
    current_segments = current_by_customer.agg(
        max_by("segment", "customer_key").alias("current_segment")
    )
    aggregations = [
        F.sum("fact_rows").alias("fact_rows"),
        total("revenue").alias("revenue"),
    ]
    return (
        star.facts.groupBy("customer_key")
        .agg(count("*").alias("fact_rows"), total("line_amount").alias("revenue"))
        .join(star.customers, "customer_key")
        .groupBy("customer_id", col("segment").alias("segment_at_sale"))
        .agg(*aggregations)
        .join(current_segments, "customer_id", "left")
        .fillna({"current_segment": "(none)"})
        .groupBy("segment_at_sale", "current_segment")
        .agg(count("*").alias("customers"), *aggregations)
    )


@job
def month_end_customer_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2024, 5, 1),
) -> DataFrame:
    """Count customers by city and segment as of each month end.

    If a customer's versions overlap, the latest is used to avoid double counting.
    """
    snapshots = get_month_end_versions(
        StarSchema.open(spark, data_dir, warehouse).customers,
        key="customer_id",
        columns=["customer_key", "city", "segment"],
        first_month=first_month,
        last_month=last_month,
    )
    return snapshots.groupBy("month_end", "city", "segment").agg(
        count("*").alias("customers")
    )
