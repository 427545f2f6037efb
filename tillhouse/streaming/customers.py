"""Maintain SCD Type 2 customer history from the customer change feed."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.jobs import job
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import (
    validate_single_current_version,
    build_history_from_states,
)
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import CUSTOMER_UPDATES, Extracts
from tillhouse.sources.table import Partitioning, Table
from tillhouse.streaming.batches import process_micro_batches
from tillhouse.warehouse.customers import CUSTOMER_SCD2_CONFIG, get_latest_daily_updates

_BY_CUSTOMER = Partitioning.by_id_range("customer_id", ids_per_range=2**24)

# No-op updates are retained too, since an earlier update that arrives late can turn them into real changes.
DAILY_CUSTOMER_UPDATES = Table(
    "customer_daily_saves",
    {
        "customer_id": "bigint",
        "changed_at": "timestamp",
        "update_id": "bigint",
        "city": "string",
        "segment": "string",
    },
    partitioning=_BY_CUSTOMER,
    sort_by=("customer_id",),
)

# A batch's customers span the whole ID range, so overwriting their partitions would rewrite the entire table.
# Instead, their full histories are appended with the batch ID, and readers use each customer's latest revision.
VERSION_REVISIONS = Table(
    "live_customer_versions",
    {
        "customer_id": "bigint",
        "valid_from": "date",
        "valid_to": "date",
        "city": "string",
        "segment": "string",
        "is_current": "boolean",
        "batch": "bigint",
    },
)

# Progress key for the number of rows that can still be appended before compaction drops stale revisions.
_ROOM = f"{VERSION_REVISIONS.name}/room"


def read_live_versions(catalog: Catalog) -> DataFrame:
    """Return each customer's history from the latest batch that included that customer."""
    revisions_df = catalog.read(VERSION_REVISIONS)
    latest_batches_df = revisions_df.groupBy("customer_id").agg(
        F.max("batch").alias("batch")
    )
    return revisions_df.join(
        latest_batches_df, ["customer_id", "batch"], "left_semi"
    ).select(revisions_df.columns)


def revise_versions(catalog: Catalog, updates: DataFrame, batch: int) -> None:
    """Store a batch of updates and rebuild the history of only the affected customers.

    Stale revisions are dropped whenever the table doubles in size, so on average a row is rewritten at most twice.
    """
    new_df = catalog.append(
        DAILY_CUSTOMER_UPDATES,
        get_latest_daily_updates(DAILY_CUSTOMER_UPDATES.conform(updates)),
    ).read()
    stored_df = catalog.read(DAILY_CUSTOMER_UPDATES, _BY_CUSTOMER.values(new_df))
    states_df = get_latest_daily_updates(
        lookup(
            stored_df,
            new_df.select("customer_id").distinct(),
            "customer_id",
            "left_semi",
        )
    )
    history_df = build_history_from_states(
        states_df, replace(CUSTOMER_SCD2_CONFIG, refreshed=())
    )
    result = catalog.append(
        VERSION_REVISIONS, history_df.withColumn("batch", lit(batch))
    )
    validate_single_current_version(result.read(), CUSTOMER_SCD2_CONFIG)
    rows_until_compaction = (
        result.count
        if catalog.progress(_ROOM) is None
        else catalog.progress(_ROOM) - result.count
    )
    if rows_until_compaction < 0:
        rows_until_compaction = catalog.replace(
            VERSION_REVISIONS, read_live_versions(catalog)
        ).count
    catalog.record_progress(_ROOM, rows_until_compaction)


@job
def stream_customer_versions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    poll: timedelta | None = None,
) -> DataFrame:
    """Maintain each customer's city and segment history from streaming updates, which may arrive out of order."""
    catalog = Catalog(spark, root)
    updates = Extracts(spark, data_dir).stream(CUSTOMER_UPDATES)
    process_micro_batches(
        updates,
        catalog,
        VERSION_REVISIONS.name,
        partial(revise_versions, catalog),
        poll,
    )
    return read_live_versions(catalog).drop("batch")
