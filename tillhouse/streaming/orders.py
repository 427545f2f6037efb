"""Streaming jobs for orders and their returns."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillhouse.functions.dates import (
    MICROSECOND,
    date_key,
    elapsed_units,
    period_start,
    utc_day,
)
from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.joins import flag_existing_keys, build_key_range_filter, lookup
from tillhouse.operators.layout import cluster_by_keys
from tillhouse.operators.merge import add_to_totals
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import ORDER_UPDATES, ORDERS, Extracts
from tillhouse.sources.table import Partitioning, Table
from tillhouse.streaming.batches import process_micro_batches
from tillhouse.warehouse.facts import QUARANTINE_CONDITION, quarantine_reason
from tillhouse.warehouse.model import BY_SALE_MONTH, QUARANTINE
from tillhouse.warehouse.orders import (
    COMPLETED_CONDITION,
    completed_lines,
    completed_orders,
    prune_lines_by_order_range,
)

LIVE_SALES = Table(
    "live_sales",
    {
        "order_line_id": "bigint",
        "order_id": "bigint",
        "date_key": "int",
        "customer_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "line_amount": "decimal(12,2)",
    },
    partitioning=BY_SALE_MONTH,
)

LIVE_QUARANTINE = replace(QUARANTINE, name="live_sales_quarantine")

HOURLY_REVENUE = Table(
    "store_hourly_revenue",
    {
        "store_id": "bigint",
        "hour_start": "timestamp",
        "orders": "bigint",
        "revenue": "decimal(22,2)",
    },
    partitioning=Partitioning.by_period("hour_start", days=28),
)

_BY_ORDER = Partitioning.by_id_range("order_id")

SEEN_ORDERS = Table(
    "returnable_orders",
    {"order_id": "bigint", "store_id": "bigint", "order_ts": "timestamp"},
    partitioning=_BY_ORDER,
)

SEEN_RETURNS = Table(
    "reported_returns",
    {"update_id": "bigint", "order_id": "bigint", "returned_at": "timestamp"},
    partitioning=_BY_ORDER,
)

MATCHED_RETURNS = Table(
    "order_returns",
    {
        "update_id": "bigint",
        **SEEN_ORDERS.columns,
        "returned_at": "timestamp",
        "hours_to_return": "int",
    },
)


def _validate_order_lines(orders: DataFrame, data: Extracts) -> DataFrame:
    """Return completed order lines with their list price and, for invalid lines, a quarantine ``reason``."""
    flagged = flag_existing_keys(
        orders.filter(COMPLETED_CONDITION), data.stores, "store_id", "known_store"
    )
    flagged = flag_existing_keys(
        flagged, data.customers, "customer_id", "known_customer"
    )
    order_columns = [
        "customer_id",
        "store_id",
        "order_ts",
        "known_customer",
        "known_store",
    ]
    sale_lines = completed_lines(
        flagged, prune_lines_by_order_range(data.lines, orders), *order_columns
    )
    priced_lines = lookup(
        sale_lines, data.products.select("product_id", "unit_price"), "product_id"
    )
    return priced_lines.withColumn("sale_day", utc_day("order_ts")).withColumns(
        {
            "date_key": date_key("sale_day"),
            "reason": quarantine_reason("known_customer", "unit_price", "known_store"),
        }
    )


@job
def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    poll: timedelta | None = None,
) -> DataFrame:
    """Load incoming orders as sales facts. Progress is tracked by file, not event time, so late orders still load."""
    catalog = Catalog(spark, root)

    def load_batch(orders: DataFrame, _: int) -> None:
        result = catalog.append(
            LIVE_SALES,
            _validate_order_lines(orders, Extracts(spark, data_dir)),
            QUARANTINE_CONDITION,
        )
        catalog.append(LIVE_QUARANTINE, result.rejected)

    process_micro_batches(
        Extracts(spark, data_dir).stream(ORDERS),
        catalog,
        LIVE_SALES.name,
        load_batch,
        poll,
    )
    return catalog.read(LIVE_SALES)


@job
def stream_store_hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    poll: timedelta | None = None,
) -> DataFrame:
    """Incrementally aggregate orders and revenue by store and hour of sale. Late orders update past hours."""
    catalog = Catalog(spark, root)

    def aggregate_batch(orders: DataFrame, _: int) -> None:
        sales = orders.filter(COMPLETED_CONDITION).withColumn(
            "hour_start", period_start("order_ts", timedelta(hours=1))
        )
        increments = (
            completed_orders(
                sales,
                prune_lines_by_order_range(Extracts(spark, data_dir).lines, sales),
            )
            .groupBy("store_id", "hour_start")
            .agg(count("*").alias("orders"), total("order_total").alias("revenue"))
        )
        catalog.merge(
            HOURLY_REVENUE,
            sales,
            lambda existing: add_to_totals(
                existing, increments, ["store_id", "hour_start"]
            ),
        )

    process_micro_batches(
        Extracts(spark, data_dir).stream(ORDERS),
        catalog,
        HOURLY_REVENUE.name,
        aggregate_batch,
        poll,
    )
    return catalog.read(HOURLY_REVENUE)


def _match_returns(
    catalog: Catalog, orders: DataFrame, returns: DataFrame, period: timedelta
) -> None:
    """Save a micro-batch's orders and returns to the state tables, and append the new matches.

    New returns are joined to all orders and existing returns only to new orders, so each match is emitted once.
    """
    partitions = _BY_ORDER.values(
        orders.select("order_id").union(returns.select("order_id"))
    )
    existing_returns = catalog.read(SEEN_RETURNS, partitions)
    range_filter = build_key_range_filter(returns, "order_id")
    returns_to_insert = returns.distinct().join(
        existing_returns.filter(range_filter), "update_id", "left_anti"
    )
    results = run_concurrently(
        catalog.spark,
        lambda: catalog.append(SEEN_ORDERS, cluster_by_keys(orders, [], "order_id")),
        lambda: catalog.append(
            SEEN_RETURNS, cluster_by_keys(returns_to_insert, ["order_id"], "update_id")
        ),
    )
    new_orders, new_returns = (result.read() for result in results)

    all_orders = catalog.read(SEEN_ORDERS, partitions).filter(range_filter)
    matches = lookup(new_returns, all_orders, "order_id", "inner").unionByName(
        lookup(
            existing_returns.filter(build_key_range_filter(new_orders, "order_id")),
            new_orders,
            "order_id",
            "inner",
        )
    )
    matches_in_period = matches.filter(
        elapsed_units("order_ts", "returned_at").between(0, period // MICROSECOND)
    )
    hours_to_return = elapsed_units("order_ts", "returned_at", timedelta(hours=1))
    catalog.append(
        MATCHED_RETURNS,
        matches_in_period.withColumn("hours_to_return", hours_to_return),
    )


@job
def stream_order_returns(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    period: timedelta = timedelta(days=30),
    poll: timedelta | None = None,
) -> DataFrame:
    """Join completed orders to returns made within ``period`` of the sale, regardless of which arrives first."""
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    orders = SEEN_ORDERS.conform(data.stream(ORDERS).filter(COMPLETED_CONDITION))
    updates = data.stream(ORDER_UPDATES).withColumnRenamed("changed_at", "returned_at")
    events = orders.unionByName(
        SEEN_RETURNS.conform(updates.filter("status = 'returned'")),
        allowMissingColumns=True,
    )

    def match_batch(batch: DataFrame, _: int) -> None:
        returns = SEEN_RETURNS.conform(batch.filter("update_id IS NOT NULL"))
        _match_returns(catalog, batch.filter("update_id IS NULL"), returns, period)

    process_micro_batches(events, catalog, MATCHED_RETURNS.name, match_batch, poll)
    return catalog.read(MATCHED_RETURNS)
