"""Shared definitions of a completed sale, used by every report and load to compute revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.functions.money import total
from tillhouse.operators.joins import build_key_range_filter, lookup
from tillhouse.operators.merge import latest_per_key, update_from

# The status must match exactly: other spellings are source data errors and do not count as sales.
COMPLETED_CONDITION = "status = 'completed'"

# Change feeds contain duplicate and late-arriving rows, so order them by change timestamp, then update ID.
CHANGE_SEQUENCE_COLUMNS = ("changed_at", "update_id")


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into a ``line_count`` and ``order_total`` per order."""
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"), total("line_amount").alias("order_total")
    )


def completed_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return completed orders that have lines, with their ``line_count`` and ``order_total``.

    Lines are aggregated before the join. This shuffles one row per order instead of one per line, keeps the
    join one-to-one regardless of order size, and turns distinct order counts into plain counts.
    """
    return orders.filter(COMPLETED_CONDITION).join(order_totals(lines), "order_id")


def completed_lines(
    orders: DataFrame, lines: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the lines of completed orders, enriched with the given order columns."""
    return lookup(
        lines,
        orders.filter(COMPLETED_CONDITION).select("order_id", *order_columns),
        "order_id",
        "inner",
    )


def prune_lines_by_order_range(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Prune the order line scan to the ID ranges of a batch of orders, keeping all of the batch's lines."""
    return lines.filter(build_key_range_filter(orders, "order_id"))


def get_latest_statuses(order_updates: DataFrame) -> DataFrame:
    """Return the latest status update for each order in the change feed."""
    return latest_per_key(order_updates, ["order_id"], CHANGE_SEQUENCE_COLUMNS)


def with_final_status(orders: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Return the orders with their latest status update applied."""
    return update_from(
        orders,
        get_latest_statuses(order_updates).select("order_id", "status"),
        "order_id",
    )
