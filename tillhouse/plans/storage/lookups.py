"""Order and order line lookups for the service desk, served from sorted table copies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import utc_datetime, in_time_range
from tillhouse.jobs import job
from tillhouse.operators.joins import build_key_filter, lookup
from tillhouse.operators.merge import union_all
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.copies import (
    LINE_COPIES,
    LINES_BY_ORDER,
    LINES_BY_PRODUCT,
    ORDER_COPIES,
    ORDERS_BY_CUSTOMER,
    ORDERS_BY_STORE_TIME,
    read_sorted_copy,
    write_sorted_copies,
)

_ORDER_COLUMNS = ("order_id", "customer_id", "store_id", "order_ts", "status")
_LINE_COLUMNS = ("order_line_id", "product_id", "quantity", "line_amount")


def lookup_customer_orders(catalog: Catalog, customer_id: int) -> DataFrame:
    """Return a customer's orders with their order lines."""
    return _with_lines(
        catalog,
        read_sorted_copy(catalog, ORDERS_BY_CUSTOMER).filter(
            col("customer_id") == customer_id
        ),
    )


def lookup_store_orders(
    catalog: Catalog, store_id: int, start: datetime, end: datetime
) -> DataFrame:
    """Return a store's orders from ``start`` (inclusive) to ``end`` (exclusive), with their order lines."""
    store_orders = read_sorted_copy(catalog, ORDERS_BY_STORE_TIME).filter(
        col("store_id") == store_id
    )
    return _with_lines(
        catalog, store_orders.filter(in_time_range("order_ts", start, end))
    )


def lookup_product_lines(catalog: Catalog, product_id: int) -> DataFrame:
    """Return a product's order lines, left-joined to their orders."""
    lines = materialize(
        read_sorted_copy(catalog, LINES_BY_PRODUCT).filter(
            col("product_id") == product_id
        )
    )
    return lookup(
        lines,
        read_sorted_copy(catalog, ORDERS_BY_STORE_TIME).filter(
            build_key_filter(lines, "order_id")
        ),
        "order_id",
    )


def _with_lines(catalog: Catalog, filtered_orders: DataFrame) -> DataFrame:
    """Left-join orders to their lines, materializing the orders first so join planning uses their actual size."""
    orders = materialize(filtered_orders)
    candidate_lines = read_sorted_copy(catalog, LINES_BY_ORDER).filter(
        build_key_filter(orders, "order_id")
    )
    matched_lines = lookup(candidate_lines, orders, "order_id", "inner")
    orders_without_lines = orders.join(
        matched_lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return matched_lines.unionByName(orders_without_lines, allowMissingColumns=True)


@job
def sorted_copy_lookups(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    rebuild: bool = True,
    lookups: tuple[str, ...] = ("customer", "store_period", "product"),
    customer_id: int = 42,
    store_id: int = 3,
    start: datetime = utc_datetime(2025, 1, 1),
    end: datetime = utc_datetime(2025, 2, 1),
    product_id: int = 7,
) -> DataFrame:
    """Write sorted copies of orders and lines, then query them by customer, by store and period, and by product.

    If ``rebuild`` is false, the existing copies under ``root`` are reused and ``data_dir`` is not read.
    """
    catalog = Catalog(spark, root)
    handlers = {
        "customer": lambda: lookup_customer_orders(catalog, customer_id),
        "store_period": lambda: lookup_store_orders(catalog, store_id, start, end),
        "product": lambda: lookup_product_lines(catalog, product_id),
    }
    if not lookups or not handlers.keys() >= set(lookups):
        raise ValueError(f"choose lookups from {', '.join(handlers)}")
    if rebuild:
        write_sorted_copies(
            catalog, Extracts(spark, data_dir), ORDER_COPIES + LINE_COPIES
        )
    columns = *_ORDER_COLUMNS, *_LINE_COLUMNS
    return union_all(
        handlers[name]().select(lit(name).alias("lookup"), *columns) for name in lookups
    )
