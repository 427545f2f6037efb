"""Revenue reports by the date, store, product and promotion dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, when

from tillhouse.functions.money import MONEY_TOTAL_TYPE, growth_pct, mean_amount, total
from tillhouse.jobs import job
from tillhouse.operators.joins import lookup
from tillhouse.warehouse.model import DIM_PROMOTION, NO_PROMOTION_KEY, NO_PROMOTION_NAME
from tillhouse.warehouse.star import StarSchema


def revenue_by_segment_at_sale(star: StarSchema) -> DataFrame:
    """Aggregate revenue and ``fact_rows`` by month, region and the segment of each fact's customer version."""
    sales = star.describe(
        star.facts, date=["year", "month"], store=["region"], customer=["segment"]
    )
    grouped = sales.groupBy("year", "month", "region", "segment")
    return grouped.agg(
        total("line_amount").alias("revenue"), count("*").alias("fact_rows")
    )


@job
def star_revenue(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute revenue by month, region and customer segment at the time of sale.

    This is why the customer dimension keeps history: a segment upgrade must not restate past months.
    """
    return revenue_by_segment_at_sale(StarSchema.open(spark, data_dir, warehouse)).drop(
        "fact_rows"
    )


@job
def fact_totals(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute control totals (row count, revenue, date range) for reconciling fact table copies and migrations."""
    return StarSchema.open(spark, data_dir, warehouse).facts.agg(
        count("*").alias("fact_rows"),
        total("line_amount").alias("fact_revenue"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )


@job
def fiscal_promotion_revenue(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute revenue per promotion and fiscal quarter. Null and unmatched promotion keys count as no promotion."""
    star = StarSchema.open(spark, data_dir, warehouse)
    period_columns = ["fiscal_year", "fiscal_quarter"]
    promotion_defaults = {
        "promotion_id": NO_PROMOTION_KEY,
        "promotion_name": NO_PROMOTION_NAME,
    }
    promotions = star.read(DIM_PROMOTION).select("promotion_key", *promotion_defaults)
    return (
        lookup(
            star.describe(star.facts, date=period_columns), promotions, "promotion_key"
        )
        .fillna(promotion_defaults)
        .groupBy(*period_columns, *promotion_defaults)
        .agg(count("*").alias("fact_rows"), total("line_amount").alias("revenue"))
    )


@job
def fiscal_year_over_year(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute revenue, year-to-date revenue and year-over-year growth per category and fiscal quarter."""
    star = StarSchema.open(spark, data_dir, warehouse)
    ytd_window = Window.partitionBy("category", "fiscal_year").orderBy("fiscal_quarter")
    prior_year_window = (
        Window.partitionBy("category", "fiscal_quarter")
        .orderBy("fiscal_year")
        .rangeBetween(-1, -1)
    )
    return (
        star.describe(
            star.facts, date=["fiscal_year", "fiscal_quarter"], product=["category"]
        )
        .groupBy("category", "fiscal_year", "fiscal_quarter")
        .agg(total("line_amount").alias("revenue"))
        .withColumn(
            "year_to_date", F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL_TYPE)
        )
        .withColumn("prior_year_revenue", F.max("revenue").over(prior_year_window))
        .withColumn("growth_pct", growth_pct(col("revenue"), col("prior_year_revenue")))
    )


@job
def holiday_weekend_revenue(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compute average daily revenue per region for weekdays, weekends and each holiday, to plan opening hours."""
    star = StarSchema.open(spark, data_dir, warehouse)
    daily_store_revenue = star.facts.groupBy("date_key", "store_key").agg(
        total("line_amount").alias("revenue")
    )
    day_type = coalesce(
        "holiday_name", when(col("is_weekend"), "Weekend").otherwise("Weekday")
    )
    return (
        star.describe(
            daily_store_revenue, date=["holiday_name", "is_weekend"], store=["region"]
        )
        .groupBy("region", day_type.alias("day_type"))
        .agg(
            count_distinct("date_key").alias("trading_days"),
            total("revenue").alias("revenue"),
        )
        .withColumn(
            "avg_daily_revenue", mean_amount(col("revenue"), col("trading_days"))
        )
    )
