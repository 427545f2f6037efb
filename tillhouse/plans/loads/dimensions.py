"""Standalone load jobs for individual dimensions of the star schema."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import CALENDAR_END, CALENDAR_START, utc_day
from tillhouse.jobs import TODAY, job
from tillhouse.operators.constraints import find_orphan_keys
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.table import Table
from tillhouse.warehouse.calendar import load_date_dimension
from tillhouse.warehouse.dimensions import (
    load_customers,
    load_products,
    load_promotions,
)
from tillhouse.warehouse.model import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_PROMOTION

log = logging.getLogger(__name__)

UNCOVERED_DAYS = Table("uncovered_order_days", {"day": "date", "orders": "bigint"})


@job
def dim_date_build(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    first: date = CALENDAR_START,
    last: date = CALENDAR_END,
) -> DataFrame:
    """Load the date dimension and write any order dates missing from it to ``uncovered_order_days``."""
    catalog = Catalog(spark, root)
    load_date_dimension(catalog, first, last)

    order_days_df = Extracts(spark, data_dir).orders.select(
        utc_day("order_ts").alias("day")
    )
    missing_days_df = find_orphan_keys(
        order_days_df, "day", catalog.read(DIM_DATE).select("full_date")
    )
    report = catalog.replace(
        UNCOVERED_DAYS, missing_days_df.toDF(*UNCOVERED_DAYS.columns)
    )
    if report.count:
        log.warning(
            "%d days with orders are outside the calendar; see %s",
            report.count,
            report.folders[0],
        )
    return catalog.read(DIM_DATE)


@job
def dim_product_load(
    spark: SparkSession, data_dir: str, root: str | None = None, *, today: date = TODAY
) -> DataFrame:
    """Insert new products into the product dimension, valid from their first order date."""
    catalog = Catalog(spark, root)
    load_products(catalog, Extracts(spark, data_dir), today)
    return catalog.read(DIM_PRODUCT)


@job
def dim_customer_load(
    spark: SparkSession, data_dir: str, root: str | None = None, *, today: date = TODAY
) -> DataFrame:
    """Insert new customers, effective no later than their first order, and add versions for changed customers."""
    catalog = Catalog(spark, root)
    load_customers(catalog, Extracts(spark, data_dir), today)
    return catalog.read(DIM_CUSTOMER)


@job
def dim_promotion_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sync the promotion dimension with its source (SCD Type 1) and include the default "No Promotion" member."""
    catalog = Catalog(spark, root)
    load_promotions(catalog, Extracts(spark, data_dir))
    return catalog.read(DIM_PROMOTION)
