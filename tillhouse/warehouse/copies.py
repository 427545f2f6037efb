"""Sorted copies of orders and order lines, which act as indexes by enabling data skipping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.layout import cluster_by_keys
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import ORDER_LINES, ORDERS, Extracts
from tillhouse.sources.table import Table

ORDERS_BY_CUSTOMER = replace(
    ORDERS, name="orders_by_customer", unique=(), sort_by=("customer_id", "order_id")
)
ORDERS_BY_STORE_TIME = replace(
    ORDERS,
    name="orders_by_store_time",
    unique=(),
    sort_by=("store_id", "order_ts", "order_id"),
)
LINES_BY_ORDER = replace(
    ORDER_LINES, name="lines_by_order", unique=(), sort_by=("order_id", "order_line_id")
)
LINES_BY_PRODUCT = replace(
    ORDER_LINES,
    name="lines_by_product",
    unique=(),
    sort_by=("product_id", "order_line_id"),
)

ORDER_COPIES = (ORDERS_BY_CUSTOMER, ORDERS_BY_STORE_TIME)
LINE_COPIES = (LINES_BY_ORDER, LINES_BY_PRODUCT)


def write_sorted_copies(
    catalog: Catalog, data: Extracts, tables: Sequence[Table]
) -> None:
    """Atomically overwrite the given sorted copies. Each file is sorted and covers its own range of the sort keys."""

    def write_copy(table: Table) -> None:
        *keys, row_id = table.sort_by
        catalog.replace(
            table,
            cluster_by_keys(
                data.orders if table in ORDER_COPIES else data.lines, keys, row_id
            ),
        )

    with catalog.release():
        run_concurrently(
            catalog.spark, *(partial(write_copy, table) for table in tables)
        )


def read_sorted_copy(catalog: Catalog, table: Table) -> DataFrame:
    """Read a sorted copy. Filtering on its leading sort keys skips files outside the requested range."""
    if not catalog.exists(table):
        raise LookupError(f"{table.name} has not been written under {catalog.root}")
    return catalog.read(table)
