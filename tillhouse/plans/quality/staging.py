"""Validation of staged point-of-sale lines, with dead-letter capture and replay."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import NOW, job
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.staging import (
    CLEAN_SALES,
    DEAD_LETTERS,
    SALE_LINE,
    capture_dead_letters,
    replay_dead_letters,
    parse_dead_letters,
    validate_staging,
)


@job
def staging_validation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    batch: str = "staged",
    as_of: datetime = NOW,
) -> DataFrame:
    """Split staged lines into the clean and dead-letter tables, and return the batch's rows from both.

    ``violation`` is null for valid lines. Rerunning a ``batch`` overwrites its rows in both tables.
    """
    catalog = Catalog(spark, root)
    validate_staging(catalog, Extracts(spark, data_dir), batch, as_of)
    clean = catalog.read(CLEAN_SALES, [batch])
    rejected = parse_dead_letters(catalog.read(DEAD_LETTERS, [batch]))
    return clean.unionByName(rejected, allowMissingColumns=True).select(
        *SALE_LINE.columns, "violation"
    )


@job
def dead_letter_capture(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    batch: str = "staged",
    as_of: datetime = NOW,
) -> DataFrame:
    """Write invalid staged lines, unmodified, to the dead-letter table as JSON for tracing and replay.

    Rerunning a ``batch`` overwrites its dead-letter records. Successfully replayed lines are not captured again.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    capture_dead_letters(catalog, data, batch, as_of)
    return catalog.read(DEAD_LETTERS, [batch]).drop("received_at", "batch")


@job
def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    batch: str = "staged",
    as_of: datetime = NOW,
) -> DataFrame:
    """Replay dead-letter records rejected only because the customer registered after the customer extract.

    If ``root`` has no dead-letter table yet, invalid staged lines are captured first.
    """
    data = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    if not catalog.exists(DEAD_LETTERS):
        capture_dead_letters(catalog, data, batch, as_of)
    customer_ids = (
        data.customers.select("customer_id")
        .union(data.customer_updates.select("customer_id"))
        .distinct()
    )
    return replay_dead_letters(catalog, data.replacing(customers=customer_ids))
