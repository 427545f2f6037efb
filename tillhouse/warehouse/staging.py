"""Validate staged point-of-sale (POS) lines and route them to the clean or dead-letter table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from tillhouse.functions.dates import timestamp_literal, utc_day
from tillhouse.functions.rows import first_violation, row_from_json, row_to_json
from tillhouse.operators.joins import flag_existing_keys
from tillhouse.operators.layout import rebalance_by_columns
from tillhouse.operators.numbering import assign_surrogate_keys, get_max_key
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import SALE_CHECKS, STAGED_SALES, Extracts
from tillhouse.sources.table import Partitioning, Table
from tillhouse.warehouse.audit import VALIDATION_STEP, RowCounts, audited

# A sale line as sent by the POS terminal, without its ingestion timestamp.
SALE_LINE = Table(
    "sale_line",
    {
        name: data_type
        for name, data_type in STAGED_SALES.columns.items()
        if name != "received_at"
    },
)

# Both outputs are partitioned by batch, so rerunning a batch overwrites its rows instead of duplicating them.
_BY_BATCH = Partitioning("batch")

CLEAN_SALES = Table(
    "sales_clean",
    {**STAGED_SALES.columns, "batch": "string"},
    checks=SALE_CHECKS,
    partitioning=_BY_BATCH,
)

DEAD_LETTERS = Table(
    "dead_letter",
    {
        "dead_letter_id": "bigint not null",
        "rejected_at": "timestamp not null",
        "source_table": "string not null",
        "rule_violated": "string not null",
        "order_line_id": "bigint",
        "raw_row": "string not null",
        "received_at": "timestamp",
        "batch": "string",
    },
    defaults={"source_table": "staging.sales"},
    partitioning=_BY_BATCH,
)

VIOLATION_CONDITION = "violation IS NOT NULL"


def flag_violations(staged: DataFrame, reference_data: Extracts) -> DataFrame:
    """Add a ``violation`` column with the first rule each staged line fails, or null if it is valid.

    Customer, product and store IDs are checked against ``reference_data``. Zero prices and amounts are
    allowed, and the amount need not equal quantity times price because POS terminals apply discounts.
    """
    flagged = flag_existing_keys(staged, reference_data.stores, "store_id", "_store")
    flagged = flag_existing_keys(
        flagged, reference_data.products, "product_id", "_product"
    )
    flagged = flag_existing_keys(
        flagged, reference_data.customers, "customer_id", "_customer"
    )
    validation_rules = {
        "quantity_not_positive": expr(SALE_CHECKS["quantity_positive"]),
        "unit_price_invalid": expr(SALE_CHECKS["unit_price_non_negative"]),
        "line_amount_invalid": expr(SALE_CHECKS["line_amount_non_negative"]),
        "unknown_customer": col("_customer"),
        "unknown_product": col("_product"),
        "unknown_store": col("_store"),
    }
    return flagged.select(
        *staged.columns, first_violation(validation_rules).alias("violation")
    )


def validate_batch(
    catalog: Catalog,
    staged: DataFrame,
    reference_data: Extracts,
    batch: str,
    as_of: datetime,
) -> RowCounts:
    """Validate a batch in one pass and publish its valid lines and dead letters atomically."""
    flagged = flag_violations(staged, reference_data).withColumn("batch", lit(batch))
    with catalog.release():
        write_result = catalog.replace_partitions(
            CLEAN_SALES, flagged, [batch], VIOLATION_CONDITION
        )
        _write_dead_letters(catalog, write_result.rejected, [batch], as_of)
    return RowCounts.of(write_result)


def validate_stream_batch(
    catalog: Catalog, staged: DataFrame, reference_data: Extracts, as_of: datetime
) -> RowCounts:
    """Validate a micro-batch and append it to one partition per day received. Assumes exactly-once delivery."""
    daily_batch = concat(lit("stream-"), utc_day("received_at").cast("string"))
    flagged = rebalance_by_columns(
        flag_violations(staged, reference_data).withColumn("batch", daily_batch),
        "batch",
    )
    with catalog.release():
        write_result = catalog.append(CLEAN_SALES, flagged, VIOLATION_CONDITION)
        _write_dead_letters(catalog, write_result.rejected, [], as_of)
    return RowCounts.of(write_result)


def validate_staging(
    catalog: Catalog, data: Extracts, batch: str, as_of: datetime
) -> None:
    """Validate the staged sales extract as one audited batch."""
    with audited(catalog, VALIDATION_STEP, as_of) as run:
        run.counts = validate_batch(catalog, data.staged_sales, data, batch, as_of)


def capture_dead_letters(
    catalog: Catalog, data: Extracts, batch: str, as_of: datetime
) -> None:
    """Overwrite the batch's dead letters with invalid staged lines, excluding those already in its clean partition."""
    rejected = flag_violations(data.staged_sales, data).filter(VIOLATION_CONDITION)
    if catalog.paths(CLEAN_SALES):
        accepted = catalog.read(CLEAN_SALES, [batch]).select(*STAGED_SALES.columns)
        rejected = rejected.exceptAll(
            flag_violations(accepted, data).filter(VIOLATION_CONDITION)
        )
    _write_dead_letters(
        catalog, rejected.withColumn("batch", lit(batch)), [batch], as_of
    )


def _write_dead_letters(
    catalog: Catalog,
    rejected: DataFrame,
    batches_to_replace: list[str],
    as_of: datetime,
) -> None:
    """Write rejected lines by ``batch``, overwriting ``batches_to_replace`` and appending to other partitions."""
    dead_letters = rejected.select(
        "order_line_id",
        "received_at",
        "batch",
        timestamp_literal(as_of).alias("rejected_at"),
        col("violation").alias("rule_violated"),
        row_to_json([*SALE_LINE.columns, "violation"]).alias("raw_row"),
        # A stuck POS terminal resends the same line; salt with the input partition ID to avoid skew.
        spark_partition_id().alias("origin"),
    )
    last_id = catalog.progress(DEAD_LETTERS.name) or 0
    keyed_rows = assign_surrogate_keys(
        dead_letters,
        "dead_letter_id",
        identity=["order_line_id", "origin", "raw_row"],
        after=last_id,
    )
    with catalog.release():
        output_rows = (
            keyed_rows
            if batches_to_replace
            else rebalance_by_columns(keyed_rows, "batch")
        )
        write_result = catalog.replace_partitions(
            DEAD_LETTERS, output_rows, batches_to_replace, append_rest=True
        )
        if write_result.count:
            catalog.record_progress(
                DEAD_LETTERS.name, get_max_key(write_result.read(), "dead_letter_id")
            )


def parse_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse each dead letter's JSON payload into the staged line's columns and its original ``violation``."""
    parsed_line = row_from_json("raw_row", f"{SALE_LINE.schema}, violation string")
    return dead_letters.drop("order_line_id").select("*", inline(array(parsed_line)))


def replay_dead_letters(catalog: Catalog, reference_data: Extracts) -> DataFrame:
    """Revalidate all dead letters and move those that now pass to the clean table in one release.

    Returns every replayed line with its ``first_violation`` and current ``violation``. Rows that still
    fail get an updated ``rule_violated``; their JSON payload is left unchanged for auditing.
    """
    lines = parse_dead_letters(catalog.read(DEAD_LETTERS)).withColumnRenamed(
        "violation", "first_violation"
    )
    replayed = materialize(flag_violations(lines, reference_data))
    still_failing = replayed.filter(VIOLATION_CONDITION).withColumn(
        "rule_violated", col("violation")
    )
    with catalog.release():
        run_concurrently(
            catalog.spark,
            lambda: catalog.append(CLEAN_SALES, replayed.filter("violation IS NULL")),
            lambda: catalog.replace(DEAD_LETTERS, still_failing),
        )
    return replayed.select(*SALE_LINE.columns, "first_violation", "violation")
