"""Replicas of the source tables, kept up to date from their change feeds."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, xxhash64

from tillhouse.functions.dates import utc_datetime, in_time_range
from tillhouse.functions.rows import is_distinct_from, first_violation, row_to_json
from tillhouse.jobs import job
from tillhouse.operators.joins import flag_existing_keys, build_key_range_filter, lookup
from tillhouse.operators.merge import (
    diff_tables,
    latest_per_key,
    union_all,
    update_where,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import (
    CUSTOMERS,
    ORDER_LINES,
    ORDER_SYSTEM_TABLES,
    ORDERS,
    PRODUCTS,
    SALE_CHECKS,
    STAGED_SALES,
    STORES,
    Extracts,
)
from tillhouse.sources.table import Partitioning, Table
from tillhouse.warehouse.customers import apply_change_feed
from tillhouse.warehouse.orders import get_latest_statuses

# The order system's constraints by table: check constraints and the parent table of each foreign key.
VALUE_CHECKS = {
    PRODUCTS.name: ["unit_price_non_negative"],
    ORDER_LINES.name: ["quantity_positive"],
}
FOREIGN_KEYS = {
    ORDERS.name: {"customer_id": CUSTOMERS, "store_id": STORES},
    ORDER_LINES.name: {"order_id": ORDERS, "product_id": PRODUCTS},
}

# Track the last change applied to each row so that older, out-of-order changes are ignored.
_LAST_CHANGE_COLUMNS = {"changed_at": "timestamp", "update_id": "bigint"}

CURRENT_CUSTOMERS = Table(
    "current_customers",
    {**CUSTOMERS.columns, **_LAST_CHANGE_COLUMNS},
    partitioning=Partitioning.by_id_range("customer_id", ids_per_range=2**20),
)

CURRENT_ORDERS = Table(
    "current_orders",
    {**ORDERS.columns, "previous_status": "string not null", **_LAST_CHANGE_COLUMNS},
    defaults=dict.fromkeys(_LAST_CHANGE_COLUMNS),
    partitioning=Partitioning.by_period("order_ts", days=7),
    sort_by=("order_id",),
)

CURRENT_LINES = Table(
    "current_till_lines",
    {**STAGED_SALES.columns, "deliveries": "bigint not null"},
    partitioning=Partitioning.by_period("received_at", days=1),
    sort_by=("order_line_id",),
)

# The number of copies of each distinct staged row already processed. Append-only: sum the counts for the total.
COUNTED_DELIVERIES = Table(
    "counted_till_deliveries",
    {
        "order_line_id": "bigint",
        "received_at": "timestamp",
        "content": "bigint",
        "deliveries": "bigint",
    },
    partitioning=Partitioning.by_period("received_at", days=28),
)


def get_rejects_table(table: Table) -> Table:
    """Return the table definition for a source table's rejected rows."""
    return Table(
        f"{table.name}_rejected", {"broken_constraint": "string", "raw_row": "string"}
    )


def _reload_table(catalog: Catalog, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table and return its row counts. Its parent tables must already be loaded."""
    constraints = {
        rule: expr(SALE_CHECKS[rule]) for rule in VALUE_CHECKS.get(table.name, ())
    }
    flagged = df
    for key, parent in FOREIGN_KEYS.get(table.name, {}).items():
        flagged = flag_existing_keys(
            flagged, catalog.read(parent), key, f"{key}_exists"
        )
        constraints[f"{key}_exists"] = col(f"{key}_exists")

    checked = flagged.select(
        *table.columns, first_violation(constraints).alias("broken_constraint")
    )
    already_verified = replace(table, unique=())
    result = catalog.replace(
        already_verified,
        checked,
        "broken_constraint IS NOT NULL" if constraints else None,
    )
    if constraints:
        catalog.replace(
            get_rejects_table(table),
            result.rejected.withColumn("raw_row", row_to_json(table.columns)),
        )
    return catalog.read(table).selectExpr(
        f"'{table.name}' AS table_name",
        f"{result.count + result.rejected_count}L AS rows_read",
        "count(*) AS rows_loaded",
        f"{result.rejected_count}L AS rows_rejected",
    )


@job
def source_reload(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fully reload the order system tables with the extract rows that satisfy their constraints.

    A schema mismatch, missing value or duplicate key fails the job before anything is written. Other invalid
    rows go to ``<table>_rejected``, along with the rows that reference them. All tables are published together.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    run_concurrently(
        spark, *(partial(_verify_extract, data, table) for table in ORDER_SYSTEM_TABLES)
    )
    with catalog.release():
        return union_all(
            [
                _reload_table(catalog, table, data.read(table))
                for table in ORDER_SYSTEM_TABLES
            ]
        )


def _verify_extract(data: Extracts, table: Table) -> None:
    table.verify(data.read_strictly(table))


@job
def customer_feed_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the customer change feed into the stored customers, keeping the latest update for each customer.

    ``action`` compares a row with the customer extract: ``inserted``, ``updated`` or ``unchanged``.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    stored = catalog.read(CURRENT_CUSTOMERS)
    # Customers without updates take their values from the extract. Retain those that are no longer in it.
    missing_from_extract = stored.filter("update_id IS NULL").join(
        data.customers, "customer_id", "left_anti"
    )
    retained = stored.filter("update_id IS NOT NULL").unionByName(missing_from_extract)
    all_customers = data.customers.unionByName(retained, allowMissingColumns=True)
    outdated, upserts = diff_tables(
        stored, apply_change_feed(all_customers, data.customer_updates)
    )
    catalog.replace_rows(CURRENT_CUSTOMERS, "customer_id", outdated, upserts)

    values = struct(*CUSTOMERS.columns)
    extracted = col("extracted")
    action = (
        when(extracted.isNull(), "inserted")
        .when(is_distinct_from(values, extracted), "updated")
        .otherwise("unchanged")
    )
    return (
        catalog.read(CURRENT_CUSTOMERS)
        .join(
            data.customers.select("customer_id", values.alias("extracted")),
            "customer_id",
            "left",
        )
        .select(
            *CUSTOMERS.columns,
            col("changed_at").alias("last_changed_at"),
            action.alias("action"),
        )
    )


def apply_status_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest status update to each order, unless a newer one has already been applied."""
    latest = get_latest_statuses(updates).select(
        "order_id", struct(*_LAST_CHANGE_COLUMNS, "status").alias("latest")
    )
    is_newer = col("latest") > struct(*_LAST_CHANGE_COLUMNS, "status")
    assignments = {
        name: col(f"latest.{name}") for name in (*_LAST_CHANGE_COLUMNS, "status")
    }
    return update_where(
        orders.join(latest, "order_id", "left"), is_newer, assignments
    ).drop("latest")


@job
def order_status_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge status updates from the returns desk into the stored orders, keeping the original in ``previous_status``.

    New orders are appended. Only the weekly partitions that contain an updated order are rewritten.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    stored = catalog.read(CURRENT_ORDERS)
    updates = data.order_updates
    new_orders = data.orders.join(stored, "order_id", "left_anti").withColumn(
        "previous_status", col("status")
    )
    updated = apply_status_updates(
        stored.withColumn("taken", col("update_id")), updates
    )
    changed = materialize(
        updated.filter(is_distinct_from(col("taken"), col("update_id"))).drop("taken")
    )
    upserts = changed.unionByName(
        apply_status_updates(CURRENT_ORDERS.conform(new_orders), updates)
    )
    catalog.replace_rows(CURRENT_ORDERS, "order_id", changed, upserts)
    return (
        catalog.read(CURRENT_ORDERS)
        .select(
            "order_id",
            "customer_id",
            "store_id",
            "order_ts",
            "previous_status",
            "status",
            "changed_at",
        )
        .withColumnRenamed("changed_at", "status_changed_at")
    )


def upsert_lines(catalog: Catalog, batch: DataFrame) -> None:
    """Upsert staged lines into the current lines table. Batches may overlap, repeat or arrive out of order.

    Processed rows are tracked by content hash, and only exact duplicates beyond those already counted are applied.
    Duplicates share an arrival time, so splitting batches by time keeps them together.
    Only the daily partitions that contain a corrected line are rewritten.
    """
    dedup_keys = ["order_line_id", "received_at", "content"]
    columns = list(STAGED_SALES.columns)
    batch_counts = (
        batch.groupBy(columns)
        .count()
        .withColumn("content", xxhash64(row_to_json(columns)))
    )
    stored_counts = catalog.read(
        COUNTED_DELIVERIES, COUNTED_DELIVERIES.partitioning.values(batch)
    )
    compared = batch_counts.join(
        stored_counts.groupBy(dedup_keys).agg(F.sum("deliveries").alias("counted")),
        dedup_keys,
        "left",
    )
    new_deliveries = materialize(
        compared.withColumn("deliveries", expr("count - ifnull(counted, 0)")).filter(
            "deliveries > 0"
        )
    )

    lines_in_range = catalog.read(CURRENT_LINES).filter(
        build_key_range_filter(new_deliveries, "order_line_id")
    )
    existing = materialize(
        lookup(
            lines_in_range,
            new_deliveries.select("order_line_id").distinct(),
            "order_line_id",
            "left_semi",
        )
    )
    deliveries = existing.unionByName(new_deliveries.select(existing.columns))
    latest = latest_per_key(
        deliveries, ["order_line_id"], ["received_at"], deliveries=F.sum("deliveries")
    )
    with catalog.release():
        run_concurrently(
            catalog.spark,
            lambda: catalog.replace_rows(
                CURRENT_LINES, "order_line_id", existing, latest
            ),
            lambda: catalog.append(COUNTED_DELIVERIES, new_deliveries),
        )


@job
def staged_line_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    cut: datetime = utc_datetime(2025, 11, 1),
) -> DataFrame:
    """Upsert the latest staged record and delivery count for each line, in two batches split at ``cut``."""
    staged = Extracts(spark, data_dir).staged_sales
    catalog = Catalog(spark, root)
    for start, end in ((None, cut), (cut, None)):
        upsert_lines(catalog, staged.filter(in_time_range("received_at", start, end)))
    return catalog.read(CURRENT_LINES)
