"""Loaders that build the sales fact table from completed order lines."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, to_date, when

from tillhouse.functions.dates import (
    date_key,
    from_micros,
    in_calendar,
    timestamp_literal,
    utc_day,
)
from tillhouse.functions.rows import first_violation
from tillhouse.operators.joins import build_key_range_filter, lookup
from tillhouse.operators.layout import rebalance_by_columns
from tillhouse.operators.merge import diff_tables, update_where
from tillhouse.operators.temporal import attach_version
from tillhouse.runtime.scratch import Materializer, materialize
from tillhouse.runtime.session import fits_broadcast, run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import SALE_CHECKS, Extracts
from tillhouse.sources.files import WriteResult
from tillhouse.sources.table import Table
from tillhouse.warehouse.audit import RowCounts
from tillhouse.warehouse.dimensions import insert_products, find_new_products
from tillhouse.warehouse.marks import advance_watermark, read_watermark
from tillhouse.warehouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    NO_PROMOTION_KEY,
    QUARANTINE,
)
from tillhouse.warehouse.orders import COMPLETED_CONDITION

QUARANTINE_CONDITION = "reason IS NOT NULL"


def quarantine_reason(customer_col: str, product_col: str, store_col: str) -> Column:
    """Return a line's quarantine reason, or null if valid. Each argument names a column that is null if its lookup failed."""
    return first_violation(
        {
            "outside_calendar": in_calendar(col("sale_day")),
            "unknown_customer": isnotnull(customer_col),
            "unknown_product": isnotnull(product_col),
            "unknown_store": isnotnull(store_col),
            "quantity_not_positive": expr(SALE_CHECKS["quantity_positive"]),
            "unit_price_invalid": expr(SALE_CHECKS["unit_price_non_negative"]),
            "line_amount_invalid": expr(SALE_CHECKS["line_amount_non_negative"]),
        }
    )


def resolve_dimension_keys(
    catalog: Catalog,
    orders: DataFrame,
    lines: DataFrame,
    today: date,
    products: DataFrame | None = None,
) -> DataFrame:
    """Return each line of ``orders`` with its dimension keys and, if it cannot be loaded, a rejection ``reason``.

    Uses the customer version valid on the day of sale and the product's list price. Customer and store are
    looked up per order, before the join fans out to lines. If facts already exist, ``orders`` is treated as an
    incremental batch, and customer versions are pruned to those relevant to its customers and dates.
    """
    headers = orders.select(
        "order_id",
        "customer_id",
        "store_id",
        "order_ts",
        expr(COMPLETED_CONDITION).alias("is_sale"),
    )
    headers = headers.withColumn("sale_day", utc_day("order_ts"))
    versions = (
        _read_relevant_customer_versions(catalog, headers)
        if catalog.paths(FACT_SALES)
        else catalog.read(DIM_CUSTOMER)
    )
    headers = lookup(
        headers, catalog.read(DIM_STORE).select("store_id", "store_key"), "store_id"
    )
    headers = attach_version(
        headers, versions, key="customer_id", day="sale_day", columns=["customer_key"]
    )
    products = (
        catalog.read(DIM_PRODUCT).filter("is_current") if products is None else products
    )
    prices = products.select("product_id", "product_key", "unit_price")
    reason = quarantine_reason("customer_key", "product_key", "store_key")
    # Check the original orders: each lookup inflates Spark's size estimate even though it adds no rows.
    can_broadcast = fits_broadcast(orders)
    joined = (
        lines.join(broadcast(headers), "order_id")
        if can_broadcast
        else lookup(lines, headers, "order_id", "inner")
    )
    return lookup(joined, prices, "product_id").withColumns(
        {
            # The line id is unique and immutable, so the key is stable across reruns and restarts.
            "sales_key": col("order_line_id"),
            "date_key": date_key("sale_day"),
            "promotion_key": lit(NO_PROMOTION_KEY),
            **_load_metadata_columns(today),
            "reason": when(col("is_sale"), reason).otherwise("not_a_sale"),
        }
    )


def load_first_facts(
    catalog: Catalog, data: Extracts, today: date, after: datetime | None = None
) -> RowCounts:
    """Load all sales, or only those later than ``after``, into an empty fact table, and insert new products.

    Product ``valid_from`` dates need the same full join of lines to orders as the facts. To build both tables from
    one join, product keys are assigned first and non-sale lines are split off as rejected rows during the write.
    """
    products = find_new_products(catalog, data)
    orders = data.orders
    if after:
        orders = update_where(
            orders,
            col("order_ts") <= timestamp_literal(after),
            {"status": lit("not extracted")},
        )

    def insert_new_products(write: WriteResult) -> None:
        first_date_keys = (
            write.read()
            .groupBy("product_key")
            .agg(F.min("date_key").cast("string").alias("first"))
        )
        first_days = first_date_keys.select(
            "product_key", to_date("first", "yyyyMMdd").alias("sale_day")
        )
        insert_products(
            catalog,
            products,
            first_days.union(write.rejected.select(first_days.columns)),
            today,
        )

    sales = _rebalance_small_load(
        resolve_dimension_keys(catalog, orders, data.lines, today, products), data.lines
    )
    return _store(
        catalog,
        catalog.replace,
        sales,
        partial(_replace_quarantine, catalog),
        insert_new_products,
    )


def load_facts(
    catalog: Catalog,
    data: Extracts,
    today: date,
    lookback: timedelta = timedelta(0),
    *,
    in_ranges: bool = False,
) -> RowCounts:
    """Append sales newer than the watermark, quarantine invalid lines and advance the watermark.

    A late order with a timestamp at or before the watermark is only picked up within ``lookback``. The overlap
    is safe because already loaded lines are skipped; order timestamps never change, so only the batch's month
    partitions are checked for them. Incremental batches are range-partitioned into files by day and store. This
    costs an extra shuffle, so the initial load only does it if ``in_ranges`` is set.
    """

    def quarantine_rejected(write: WriteResult) -> None:
        if write.rejected_count:
            quarantined = catalog.read(QUARANTINE).filter(range_filter)
            catalog.append(
                QUARANTINE,
                write.rejected.join(quarantined, "order_line_id", "left_anti"),
            )

    watermark = read_watermark(catalog, FACT_SALES)
    orders = data.orders.filter(COMPLETED_CONDITION).filter(
        col("order_ts") > timestamp_literal(watermark - lookback)
    )
    range_filter = build_key_range_filter(orders, "order_id")
    is_incremental = bool(catalog.paths(FACT_SALES))
    sales = resolve_dimension_keys(
        catalog, orders, data.lines.filter(range_filter), today
    )
    if is_incremental:
        sales = sales.join(
            catalog.read(FACT_SALES, _get_month_partitions(orders)).filter(
                range_filter
            ),
            "order_line_id",
            "left_anti",
        )
    if is_incremental or in_ranges:
        sales = sales.repartitionByRange(*FACT_SALES.sort_by, "order_line_id")
    sales = sales.withColumn(
        "recovered", col("order_ts") <= timestamp_literal(watermark)
    )
    return _store(catalog, catalog.append, sales, quarantine_rejected)


def rebuild_facts(catalog: Catalog, data: Extracts, today: date) -> RowCounts:
    """Run a full refresh of the fact and quarantine tables from the source."""
    with catalog.release():
        catalog.clear(FACT_SALES)
        sales = _rebalance_small_load(
            resolve_dimension_keys(
                catalog, data.orders.filter(COMPLETED_CONDITION), data.lines, today
            ),
            data.lines,
        )
        return _store(
            catalog, catalog.replace, sales, partial(_replace_quarantine, catalog)
        )


def restate_facts(
    catalog: Catalog, affected: Extracts, today: date, materializer: Materializer
) -> RowCounts:
    """Reconcile the fact and quarantine tables with the current state of the affected orders, regardless of status.

    Unchanged facts are kept and new ones are appended. Only month partitions with deleted rows are rewritten.
    """
    order_ids = affected.orders.select("order_id")
    range_filter = build_key_range_filter(affected.orders, "order_id")
    sales = materializer(
        resolve_dimension_keys(
            catalog, affected.orders.filter(COMPLETED_CONDITION), affected.lines, today
        )
    )
    existing = (
        catalog.read(FACT_SALES, _get_month_partitions(affected.orders))
        .filter(range_filter)
        .drop(*_load_metadata_columns(today))
    )
    expected = FACT_SALES.conform(sales.filter(f"NOT {QUARANTINE_CONDITION}")).select(
        existing.columns
    )
    deletes, inserts = diff_tables(
        lookup(existing, order_ids, "order_id", "left_semi"), expected, materializer
    )
    retained_quarantine = lookup(
        catalog.read(QUARANTINE), order_ids, "order_id", "left_anti"
    )
    rows_read, rows_rejected, latest_micros = sales.selectExpr(
        "count(*)", "count(reason)", "unix_micros(max(order_ts))"
    ).first()
    with catalog.release():
        run_concurrently(
            catalog.spark,
            lambda: catalog.replace_rows(
                FACT_SALES,
                "order_line_id",
                deletes,
                inserts.withColumns(_load_metadata_columns(today)),
            ),
            lambda: catalog.replace(
                QUARANTINE,
                retained_quarantine.unionByName(
                    QUARANTINE.conform(sales.filter(QUARANTINE_CONDITION))
                ),
            ),
            lambda: _advance_fact_watermark(catalog, latest_micros),
        )
    return RowCounts(rows_read, inserts.count(), rows_rejected)


def _rebalance_small_load(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Rebalance a small load by month, since its join did not shuffle. A large load is returned unchanged."""
    partitioning = FACT_SALES.partitioning
    return (
        rebalance_by_columns(partitioning.with_column(sales), partitioning.column)
        if fits_broadcast(lines)
        else sales
    )


def _load_metadata_columns(today: date) -> dict[str, Column]:
    return {"loaded_on": lit(today), "recovered": lit(False)}


def _get_month_partitions(orders: DataFrame) -> set[str]:
    return FACT_SALES.partitioning.values(
        orders.select(date_key(utc_day("order_ts")).alias("date_key"))
    )


def _read_relevant_customer_versions(catalog: Catalog, orders: DataFrame) -> DataFrame:
    """Read the versions of each customer in ``orders`` that had not expired by their earliest ``sale_day``."""
    first_days = materialize(
        orders.groupBy("customer_id").agg(F.min("sale_day").alias("first_day"))
    )
    return materialize(
        lookup(catalog.read(DIM_CUSTOMER), first_days, "customer_id", "inner")
        .filter("valid_to > first_day")
        .select("customer_key", "customer_id", "valid_from", "valid_to")
    )


def _replace_quarantine(catalog: Catalog, write: WriteResult) -> None:
    catalog.replace(QUARANTINE, write.rejected.filter("is_sale"))


def _advance_fact_watermark(catalog: Catalog, latest_micros: int | None) -> None:
    if latest_micros is not None:
        advance_watermark(catalog, FACT_SALES, from_micros(latest_micros))


def _store(
    catalog: Catalog,
    write_fn: Callable[[Table, DataFrame, str], WriteResult],
    sales: DataFrame,
    *callbacks: Callable[[WriteResult], None],
) -> RowCounts:
    """Write resolved lines in one pass, then advance the watermark and run ``callbacks`` in the same transaction."""
    observation = Observation()
    latest_sale_expr = expr("unix_micros(max(IF(is_sale, order_ts, NULL))) AS latest")
    with catalog.release():
        write = write_fn(
            FACT_SALES,
            sales.observe(
                observation, latest_sale_expr, expr("count_if(NOT is_sale) AS others")
            ),
            QUARANTINE_CONDITION,
        )
        metrics = (
            observation.get
            if write.count + write.rejected_count
            else {"latest": None, "others": 0}
        )
        tasks = partial(_advance_fact_watermark, catalog, metrics["latest"]), *(
            partial(callback, write) for callback in callbacks
        )
        run_concurrently(catalog.spark, *tasks)
    rows_rejected = write.rejected_count - metrics["others"]
    return RowCounts(write.count + rows_rejected, write.count, rows_rejected)
