"""The date dimension: calendar, ISO and fiscal periods and holidays for every day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tillhouse.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    date_key,
    fiscal_quarter,
    fiscal_year,
    holiday_name,
    iso_weekday,
)
from tillhouse.sources.catalog import Catalog
from tillhouse.warehouse.model import DIM_DATE


def build_date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension with one row per day from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    days = offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("full_date")
    ).withColumns(
        {
            "date_key": date_key("full_date"),
            "day_of_week": iso_weekday("full_date"),
            "fiscal_year": fiscal_year("full_date"),
            "fiscal_quarter": fiscal_quarter("full_date"),
            "holiday_name": holiday_name("full_date"),
        }
    )
    days_with_attributes = days.selectExpr(
        "*",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "date_format(full_date, 'MMM') AS month_short",
        "concat('Q', quarter(full_date)) AS quarter_name",
        "date_format(full_date, 'yyyy-MM') AS year_month",
        "dayofmonth(full_date) AS day_of_month",
        "dayofyear(full_date) AS day_of_year",
        "weekofyear(full_date) AS week_of_year",
        "date_format(full_date, 'EEEE') AS day_name",
        "day_of_week IN (6, 7) AS is_weekend",
        "holiday_name IS NOT NULL AS is_holiday",
    )
    return DIM_DATE.conform(days_with_attributes)


def load_date_dimension(
    catalog: Catalog, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> None:
    """Append the days from ``start`` to ``end`` that are missing from the date dimension."""
    new_days = build_date_dimension(catalog.spark, start, end).join(
        catalog.read(DIM_DATE), "date_key", "left_anti"
    )
    catalog.append(DIM_DATE, new_days)
