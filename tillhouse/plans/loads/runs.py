"""Warehouse load jobs: initial load, incremental loads and failure recovery."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillhouse.functions.dates import (
    date_key,
    start_of_day,
    utc_datetime,
    utc_day,
    in_time_range,
)
from tillhouse.functions.money import total
from tillhouse.jobs import NOW, TODAY, job
from tillhouse.operators.frequency import count_distinct_in_block, id_block
from tillhouse.operators.merge import union_all
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.table import Table
from tillhouse.warehouse.audit import AUDIT, RowCounts
from tillhouse.warehouse.customers import apply_change_feed
from tillhouse.warehouse.facts import load_facts
from tillhouse.warehouse.load import (
    RUN_LOG,
    get_last_load_time,
    load_dimensions,
    load_run,
    load_warehouse,
)
from tillhouse.warehouse.model import FACT_SALES, QUARANTINE
from tillhouse.warehouse.orders import completed_orders
from tillhouse.warehouse.star import StarSchema


class SimulatedLoadFailure(Exception):
    """Raised to simulate a cluster failure when testing recovery."""


def iter_pending_runs(
    catalog: Catalog, data: Extracts, run_days: Sequence[date]
) -> Iterator[tuple[date, Extracts]]:
    """Yield each run day starting at or after the last load, with the orders filtered to those recorded before it."""
    last_load = get_last_load_time(catalog)
    for day in sorted(run_days):
        if last_load is None or start_of_day(day) >= last_load:
            yield day, data.replacing(
                orders=data.orders.filter(
                    in_time_range("recorded_at", None, start_of_day(day))
                )
            )


@job
def warehouse_initial_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    as_of: datetime = NOW,
) -> DataFrame:
    """Create the star schema, load it from the order system, and return the facts joined to their dimensions."""
    catalog = Catalog(spark, root)
    load_warehouse(catalog, Extracts(spark, data_dir), as_of)

    star = StarSchema(catalog)
    customer_columns = ["customer_id", "segment", "valid_from"]
    product_columns = ["product_id", "category"]
    store_columns = ["store_id", "region"]
    measures = ["quantity", "unit_price", "line_amount"]
    return (
        star.describe(
            star.facts,
            customer=customer_columns,
            product=product_columns,
            store=store_columns,
        )
        .select(
            "order_line_id",
            "order_id",
            "date_key",
            *customer_columns,
            *product_columns,
            *store_columns,
            "promotion_key",
            *measures,
        )
        .withColumnRenamed("valid_from", "customer_valid_from")
    )


@job
def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    run_days: tuple[date, ...] = (date(2025, 1, 1), date(2025, 7, 1), TODAY),
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Run an incremental load for each run day, using the orders and customers as of the start of that day.

    Returns each fact with its assigned customer version. A scheduler passes one day at a time.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    for day, snapshot in iter_pending_runs(catalog, data, run_days):
        customer_updates = data.customer_updates.filter(
            in_time_range("changed_at", None, start_of_day(day))
        )
        updated_snapshot = snapshot.replacing(
            customers=apply_change_feed(data.customers, customer_updates)
        )
        load_warehouse(
            catalog, updated_snapshot, start_of_day(day), lookback, from_mark=True
        )

    star = StarSchema(catalog)
    customer_columns = ["customer_id", "city", "segment", "valid_from"]
    facts = star.describe(star.facts, customer=customer_columns)
    return facts.select(
        "order_line_id",
        "date_key",
        *customer_columns,
        "unit_price",
        "line_amount",
        "loaded_on",
    )


@job
def fact_load_with_lookback(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    run_days: tuple[date, ...] = (date(2025, 1, 1), date(2025, 7, 1), date(2026, 1, 1)),
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Load facts with a lookback window before the watermark; ``recovered`` flags the late-arriving sales it captures."""
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    load_dimensions(catalog, data, max(run_days))
    for day, snapshot in iter_pending_runs(catalog, data, run_days):
        with load_run(catalog, start_of_day(day)) as run:
            run.counts = load_facts(catalog, snapshot, day, lookback)
    return catalog.read(FACT_SALES).select(
        "order_line_id", "date_key", "line_amount", "loaded_on", "recovered"
    )


@job
def warehouse_run_audit(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    run_days: tuple[date, ...] = (
        date(2025, 1, 1),
        date(2025, 7, 1),
        date(2026, 1, 1),
        date(2026, 1, 2),
    ),
) -> DataFrame:
    """Run fact loads that audit whole tables instead of batches, and return each run's audit and log metrics.

    ``rows_read`` counts all sold lines in the source and ``rows_loaded`` counts all facts, so the difference is the
    number of lines missing from the warehouse. This requires a full source scan, which other loads avoid.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    load_dimensions(catalog, data, max(run_days))
    for day, snapshot in iter_pending_runs(catalog, data, run_days):
        with load_run(catalog, start_of_day(day)) as run:
            load_facts(catalog, snapshot, day)
            (sold_line_count,) = (
                completed_orders(snapshot.orders, snapshot.lines)
                .agg(F.sum("line_count"))
                .first()
            )
            run.counts = RowCounts(
                read=sold_line_count or 0,
                loaded=catalog.read(FACT_SALES).count(),
                rejected=0,
            )

    audit = catalog.read(AUDIT).select(
        "run_id", "step_name", "status", "rows_read", "rows_loaded", "rows_rejected"
    )
    totals = catalog.read(RUN_LOG).select("run_id", "fact_revenue", "high_water_mark")
    return audit.join(totals, "run_id", "left").orderBy("run_id")


@job
def warehouse_sorted_facts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    cut: datetime = utc_datetime(2025, 7, 15),
    today: date = TODAY,
) -> DataFrame:
    """Load the facts into files range-partitioned by date and store, and return daily totals per store.

    This enables data skipping for filters on ``date_key``, alone or with ``store_key``. An empty warehouse
    is first loaded with the sales before ``cut``. Later runs only append files.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    load_dimensions(catalog, data, today)
    initial_snapshot = data.replacing(
        orders=data.orders.filter(in_time_range("order_ts", None, cut))
    )
    for snapshot in [data] if get_last_load_time(catalog) else [initial_snapshot, data]:
        with load_run(catalog, start_of_day(today)) as run:
            run.counts = load_facts(catalog, snapshot, today, in_ranges=True)

    star = StarSchema(catalog)
    aggregates = {
        "fact_rows": count("*"),
        "units": F.sum("quantity"),
        "revenue": total("line_amount"),
        "listed_revenue": F.sum(col("quantity") * col("unit_price")),
    }
    daily_totals = star.facts.groupBy("date_key", "store_key").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return star.describe(daily_totals, store=["store_id"]).select(
        "date_key", "store_id", *aggregates
    )


def _daily_control_totals(facts: DataFrame) -> DataFrame:
    """Return the row count, distinct line count, distinct key count and revenue for each day."""
    daily_totals = facts.groupBy("date_key").agg(
        count("*").alias("fact_rows"), total("line_amount").alias("revenue")
    )
    for key, name in (
        ("order_line_id", "distinct_lines"),
        ("sales_key", "distinct_keys"),
    ):
        block_counts = facts.groupBy("date_key", id_block(key)).agg(
            count_distinct_in_block(key).alias(name)
        )
        daily_totals = daily_totals.join(
            block_counts.groupBy("date_key").agg(F.sum(name).alias(name)), "date_key"
        )
    return daily_totals.select(
        "date_key", "fact_rows", "distinct_lines", "distinct_keys", "revenue"
    )


def _interrupt_after_facts(table: Table) -> None:
    if table is FACT_SALES:
        raise SimulatedLoadFailure(
            "stopped after writing the facts, before moving the mark"
        )


@job
def warehouse_load_restart(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    cut: datetime = utc_datetime(2025, 7, 1),
    today: date = TODAY,
) -> DataFrame:
    """Test failure recovery: load the sales before ``cut``, fail the next load after it writes facts, then retry it.

    Each run reopens the catalog. All three counts must match in the returned daily control totals.
    """
    data = Extracts(spark, data_dir)
    initial_catalog = Catalog(spark, root)
    load_dimensions(initial_catalog, data, today)

    def run_fact_load(catalog: Catalog, snapshot: Extracts) -> None:
        with load_run(catalog, start_of_day(today)) as run:
            run.counts = load_facts(catalog, snapshot, today)

    run_fact_load(
        Catalog(spark, initial_catalog.root),
        data.replacing(orders=data.orders.filter(in_time_range("order_ts", None, cut))),
    )
    with suppress(SimulatedLoadFailure):
        run_fact_load(
            Catalog(spark, initial_catalog.root, after_write=_interrupt_after_facts),
            data,
        )
    retry_catalog = Catalog(spark, initial_catalog.root)
    run_fact_load(retry_catalog, data)
    return _daily_control_totals(retry_catalog.read(FACT_SALES))


@job
def load_reconciliation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    as_of: datetime = NOW,
) -> DataFrame:
    """Load the warehouse, then reconcile it against the source's sold lines by month and ``outcome``.

    The outcome is ``loaded`` or the quarantine reason. Any remaining difference from the source, positive or
    negative, is reported as ``unaccounted``, such as late-arriving orders older than the watermark.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    load_warehouse(catalog, data, as_of)

    day_key = date_key(utc_day("order_ts")).alias("date_key")
    stored = union_all(
        [
            catalog.read(FACT_SALES).select(
                "date_key", lit("loaded").alias("outcome"), "line_amount"
            ),
            catalog.read(QUARANTINE).select(
                day_key, col("reason").alias("outcome"), "line_amount"
            ),
        ]
    )
    # Add each stored line to its outcome's total and subtract it from the source total.
    entries = stored.selectExpr(
        "date_key",
        "stack(2, outcome, 1L, line_amount, 'unaccounted', -1L, -line_amount)",
    )
    source_orders = completed_orders(data.orders, data.lines)
    return (
        entries.union(
            source_orders.select(
                day_key, lit("unaccounted"), "line_count", "order_total"
            )
        )
        .toDF("date_key", "outcome", "line_count", "amount")
        .groupBy(expr("CAST(date_key div 100 AS int) AS sale_month"), "outcome")
        .agg(F.sum("line_count").alias("line_count"), total("amount").alias("amount"))
        .filter("line_count != 0 OR amount != 0")
    )
