"""Flat tables of sold lines for consumers that do not need dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.dates import date_key, timestamp_literal, utc_datetime, utc_day
from tillhouse.jobs import job
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import diff_tables
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.table import Table
from tillhouse.warehouse.marks import read_watermark, init_watermark
from tillhouse.warehouse.model import BY_SALE_MONTH, FACT_SALES
from tillhouse.warehouse.orders import (
    completed_lines,
    prune_lines_by_order_range,
    with_final_status,
)

NEW_LINES = Table(
    "extracted_lines",
    {
        "order_line_id": "bigint",
        "order_id": "bigint",
        "order_ts": "timestamp",
        "store_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "line_amount": "decimal(12,2)",
    },
)

SOLD_LINES = Table(
    "sold_lines",
    {
        "order_line_id": "bigint",
        "order_id": "bigint",
        "date_key": "int",
        "line_amount": "decimal(12,2)",
    },
    partitioning=BY_SALE_MONTH,
)

_LINE_KEY_COLUMNS = ("order_line_id", "order_id", "date_key")


@job
def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    first_mark: datetime = utc_datetime(2025, 7, 1),
) -> DataFrame:
    """Store the sold lines after the fact watermark and return them with the next watermark as ``next_mark``.

    The watermark is read from the control table under ``root`` and initialized to ``first_mark`` if missing.
    It is only advanced by the load that writes these lines to the fact table.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    init_watermark(catalog, FACT_SALES, first_mark)
    orders = data.orders.filter(
        col("order_ts") > timestamp_literal(read_watermark(catalog, FACT_SALES))
    )
    lines = completed_lines(
        orders,
        prune_lines_by_order_range(data.lines, orders),
        "order_ts",
        "store_id",
        "customer_id",
    )
    extract = catalog.replace(NEW_LINES, lines).read()
    return extract.withColumn("next_mark", extract.agg(F.max("order_ts")).scalar())


def _build_sold_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return SOLD_LINES.conform(completed_lines(orders, lines, "date_key"))


def merge_status_changes(
    catalog: Catalog, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Sync the sold lines with the current status of ``orders``, which must have a ``date_key``, and return the changes.

    The diff is computed against the stored lines rather than the previous statuses, so the merge is idempotent.
    """
    months = SOLD_LINES.partitioning.values(orders)
    stored = lookup(
        catalog.read(SOLD_LINES, months),
        orders.select("order_id"),
        "order_id",
        "left_semi",
    )
    removed, added = diff_tables(
        stored, _build_sold_lines(orders, prune_lines_by_order_range(lines, orders))
    )
    catalog.replace_rows(SOLD_LINES, "order_line_id", removed, added)
    inserts = added.selectExpr(
        *_LINE_KEY_COLUMNS, "'insert' AS action", "line_amount AS revenue_delta"
    )
    return inserts.union(
        removed.selectExpr(*_LINE_KEY_COLUMNS, "'delete'", "-line_amount")
    )


@job
def fact_returns_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Delete returned and cancelled orders from the sold lines and insert newly completed ones in a single release.

    Returns each inserted or deleted line with its revenue delta. On later runs, this includes lines newly
    added to the source. Only the monthly partitions with deletes are rewritten.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    orders = data.orders.select(
        "order_id", date_key(utc_day("order_ts")).alias("date_key"), "status"
    )
    candidate_ids = data.order_updates.select("order_id")
    if catalog.exists(SOLD_LINES):
        unmatched_lines = data.lines.join(
            catalog.read(SOLD_LINES), "order_line_id", "left_anti"
        )
        candidate_ids = candidate_ids.union(unmatched_lines.select("order_id"))
    else:
        catalog.replace(SOLD_LINES, _build_sold_lines(orders, data.lines))
    candidate_orders = with_final_status(
        orders.join(candidate_ids.distinct(), "order_id", "left_semi"),
        data.order_updates,
    )
    return merge_status_changes(catalog, materialize(candidate_orders), data.lines)
