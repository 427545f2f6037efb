"""Pipeline monitoring: run history, data freshness, reject rates and gaps in store feeds."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag

from tillhouse.functions.dates import elapsed_units, period_number
from tillhouse.jobs import NOW, job
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.audit import (
    AUDIT,
    FRESHNESS_LIMIT,
    LOAD_STEP,
    MAX_REJECT_RATE,
    check_latest_reject_rate,
    check_freshness,
)


def _read_audit_table(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> DataFrame:
    """Read the audit table from the ``warehouse`` root if given, otherwise from ``data_dir``."""
    return (
        Catalog(spark, warehouse).read(AUDIT)
        if warehouse
        else Extracts(spark, data_dir).run_audit
    )


@job
def recent_runs(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None, count: int = 5
) -> DataFrame:
    """Return the latest ``count`` audit records across all steps, newest first."""
    return (
        _read_audit_table(spark, data_dir, warehouse)
        .orderBy(desc("run_id"))
        .limit(count)
    )


@job
def freshness_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    as_of: datetime = NOW + timedelta(hours=6),
    step: str = LOAD_STEP,
    limit: timedelta = FRESHNESS_LIMIT,
) -> DataFrame:
    """Flag the data as stale if the last successful load is older than ``limit`` or no load has succeeded."""
    return check_freshness(
        _read_audit_table(spark, data_dir, warehouse), as_of, step, limit
    )


@job
def reject_rate_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    limit: Decimal = MAX_REJECT_RATE,
) -> DataFrame:
    """Flag the latest run if its reject rate exceeds ``limit``. The flag is null if the run has no row counts."""
    return check_latest_reject_rate(
        _read_audit_table(spark, data_dir, warehouse), limit
    )


@job
def store_feed_gaps(
    spark: SparkSession, data_dir: str, *, limit: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Find gaps of at least ``limit`` in each store's feed and count the backlog orders that arrived as each ended.

    Such a gap cannot fit within a time bucket of length ``limit``, so only each bucket's first and last arrivals
    are needed. Each store's window partition therefore has one row per bucket, regardless of order volume.
    """
    arrivals = Extracts(spark, data_dir).orders.select("store_id", "recorded_at")
    gaps = (
        arrivals.groupBy("store_id", period_number("recorded_at", limit))
        .agg(F.min("recorded_at").alias("gap_end"), F.max("recorded_at").alias("last"))
        .withColumn(
            "gap_start",
            lag("last").over(Window.partitionBy("store_id").orderBy("gap_end")),
        )
        .withColumn(
            "gap_seconds", elapsed_units("gap_start", "gap_end", timedelta(seconds=1))
        )
        .filter(col("gap_seconds") >= int(limit.total_seconds()))
        .select("store_id", "gap_start", "gap_end", "gap_seconds")
    )
    backlog = lookup(
        arrivals.toDF("store_id", "gap_end"),
        materialize(gaps),
        ["store_id", "gap_end"],
        "inner",
    )
    return backlog.groupBy(*gaps.columns).agg(F.count("*").alias("backlog_orders"))
