"""Streaming jobs that validate, deduplicate and monitor till (point-of-sale) lines."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, window

from tillhouse.functions.dates import period_start, utc_day
from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.joins import build_key_range_filter
from tillhouse.operators.layout import cluster_by_keys
from tillhouse.operators.merge import find_new_rows, add_to_totals
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import STAGED_SALES, Extracts
from tillhouse.sources.table import Partitioning, Table
from tillhouse.streaming.batches import process_micro_batches
from tillhouse.warehouse.audit import (
    VALIDATION_STEP,
    StepRun,
    record_run,
    exceeds_reject_rate,
)
from tillhouse.warehouse.staging import (
    CLEAN_SALES,
    DEAD_LETTERS,
    SALE_LINE,
    flag_violations,
    parse_dead_letters,
    validate_stream_batch,
)

DISTINCT_LINES = Table(
    "distinct_till_lines",
    SALE_LINE.columns,
    partitioning=Partitioning.by_id_range("order_line_id"),
)

REJECT_WINDOWS = Table(
    "reject_rate_windows",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "rows_read": "bigint",
        "rows_rejected": "bigint",
        "should_alert": "boolean",
    },
)

WINDOW_HOURS = 24
SLIDE_HOURS = 6


@job
def stream_staging_validation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    poll: timedelta | None = None,
) -> DataFrame:
    """Route incoming till lines to the clean or dead-letter table, and aggregate both by day and outcome."""
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)

    def validate_batch(batch: DataFrame, _: int) -> None:
        run = StepRun.start(catalog, VALIDATION_STEP, datetime.now(timezone.utc))
        run.counts = validate_stream_batch(
            catalog, batch, Extracts(spark, data_dir), run.started_at
        )
        record_run(catalog, run, "success")

    process_micro_batches(
        data.stream(STAGED_SALES), catalog, "till_validation", validate_batch, poll
    )

    clean = catalog.read(CLEAN_SALES).select(
        "received_at", lit("clean").alias("outcome"), "line_amount"
    )
    rejected = parse_dead_letters(catalog.read(DEAD_LETTERS)).select(
        "received_at", "rule_violated", "line_amount"
    )
    return (
        clean.union(rejected)
        .groupBy(utc_day("received_at").alias("received_day"), "outcome")
        .agg(count("*").alias("row_count"), total("line_amount").alias("amount"))
    )


@job
def stream_line_dedup(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    poll: timedelta | None = None,
) -> DataFrame:
    """Deduplicate till lines, however late a duplicate arrives. Corrected lines do not count as duplicates.

    The output table also serves as state: each batch is compared with the existing lines in its id ranges.
    """
    catalog = Catalog(spark, root)

    def deduplicate_batch(batch: DataFrame, _: int) -> None:
        existing = catalog.read(
            DISTINCT_LINES, DISTINCT_LINES.partitioning.values(batch)
        )
        lines = SALE_LINE.conform(batch).distinct()
        new_lines = find_new_rows(
            lines,
            existing.filter(build_key_range_filter(batch, "order_line_id")),
            lines.columns,
        )
        catalog.append(
            DISTINCT_LINES, cluster_by_keys(new_lines, ["order_line_id"], "sale_ts")
        )

    process_micro_batches(
        Extracts(spark, data_dir).stream(STAGED_SALES),
        catalog,
        DISTINCT_LINES.name,
        deduplicate_batch,
        poll,
    )
    return catalog.read(DISTINCT_LINES)


@job
def stream_reject_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    poll: timedelta | None = None,
) -> DataFrame:
    """Track the till line reject rate in 24-hour windows sliding every 6 hours, and flag those over the threshold.

    Lines are pre-aggregated per slide interval before the counts are expanded to their four overlapping windows.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)

    def aggregate_batch(batch: DataFrame, _: int) -> None:
        increments = (
            flag_violations(batch, Extracts(spark, data_dir))
            .groupBy(
                period_start("received_at", timedelta(hours=SLIDE_HOURS)).alias("step")
            )
            .agg(
                count("*").alias("rows_read"), count("violation").alias("rows_rejected")
            )
            .withColumn(
                "window",
                window("step", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours"),
            )
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "rows_read",
                "rows_rejected",
            )
        )
        totals = add_to_totals(
            catalog.read(REJECT_WINDOWS), increments, ["window_start", "window_end"]
        )
        catalog.replace(
            REJECT_WINDOWS, totals.withColumn("should_alert", exceeds_reject_rate())
        )

    process_micro_batches(
        data.stream(STAGED_SALES), catalog, REJECT_WINDOWS.name, aggregate_batch, poll
    )
    return catalog.read(REJECT_WINDOWS)
