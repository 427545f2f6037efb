"""CSV and text exports for consumers outside Spark. Use ``Catalog.paths`` to find an export's current directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.dates import format_utc
from tillhouse.functions.money import MONEY_TOTAL_TYPE, total
from tillhouse.functions.text import to_delimited_line, sanitize_field
from tillhouse.jobs import job
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import add_missing_columns, union_all
from tillhouse.plans.sales.customers import (
    get_top_customers_by_store,
    find_customers_without_orders,
)
from tillhouse.plans.sales.revenue import (
    revenue_by_day,
    revenue_by_month,
    revenue_by_region,
    with_region,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import CUSTOMERS, Extracts
from tillhouse.sources.table import Table
from tillhouse.warehouse.orders import completed_orders, order_totals

CUSTOMER_EXPORT = replace(CUSTOMERS, name="customers_csv", unique=(), file_format="csv")
ORDER_LISTING = Table("order_listing", {"line": "string"}, file_format="text")


def export_csv(catalog: Catalog, name: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as CSV with a header, replacing any previous export, and read the result back."""
    return catalog.replace(Table.like(name, rows, file_format="csv"), rows).read()


@job
def export_customers_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export customers as CSV and read them back, preserving quotes, line breaks, whitespace and nulls."""
    catalog = Catalog(spark, root)
    catalog.replace(CUSTOMER_EXPORT, Extracts(spark, data_dir).customers)
    return catalog.read(CUSTOMER_EXPORT)


@job
def export_report_text(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export each order as a pipe-delimited line, ``id|time|store|customer|total``, for line-oriented tools."""
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    stores = extracts.stores.select(
        "store_id", sanitize_field("store_name", "|").alias("store_name")
    )
    customers = extracts.customers.select(
        "customer_id", sanitize_field("full_name", "|").alias("full_name")
    )
    enriched_orders = lookup(
        lookup(extracts.orders, stores, "store_id"), customers, "customer_id"
    )
    fields = [
        col("order_id"),
        format_utc("order_ts"),
        col("store_name"),
        col("full_name"),
        col("order_total"),
    ]
    orders_with_totals = enriched_orders.join(
        order_totals(extracts.lines), "order_id", "left"
    )
    catalog.replace(
        ORDER_LISTING,
        orders_with_totals.select(to_delimited_line(fields, "|").alias("line")),
    )
    return catalog.read(ORDER_LISTING)


@job
def sales_report_pack(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the five standard sales reports as CSV and return each one's row count and revenue from the output files.

    The reports share a single join of orders and lines and are published atomically. If one fails,
    the remaining reports are skipped and readers still see the previous release.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    sales = materialize(
        completed_orders(extracts.orders, extracts.lines).drop(
            "order_id", "status", "recorded_at"
        )
    )
    reports = {
        "region_revenue": revenue_by_region(with_region(sales, extracts.stores)),
        "monthly_revenue": revenue_by_month(sales).orderBy("month"),
        "daily_revenue": revenue_by_day(sales).orderBy("day"),
        "top_customers": get_top_customers_by_store(
            sales, extracts.stores, extracts.customers
        ),
        "customers_without_orders": find_customers_without_orders(
            extracts.customers, extracts.orders
        ),
    }
    with catalog.release():
        exported = {
            name: export_csv(catalog, name, report) for name, report in reports.items()
        }
    return union_all(_compute_control_totals(name, df) for name, df in exported.items())


def _compute_control_totals(report_name: str, rows: DataFrame) -> DataFrame:
    return add_missing_columns(rows, {"revenue": MONEY_TOTAL_TYPE}).agg(
        lit(report_name).alias("report"),
        count("*").alias("row_count"),
        total("revenue").alias("revenue_total"),
    )
