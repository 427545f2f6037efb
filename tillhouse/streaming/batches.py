"""Apply streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from tillhouse.sources.catalog import Catalog


def process_micro_batches(
    stream_df: DataFrame,
    catalog: Catalog,
    stream_name: str,
    process_batch: Callable[[DataFrame, int], object],
    poll: timedelta | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the last checkpoint.

    On restart, Spark replays the unfinished batch. The batch ID is published in the same release as its
    rows, so a replayed batch is either skipped or applied to tables with no partial writes from it.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = catalog.progress(stream_name)
        if last_batch_id is None or batch_id > last_batch_id:
            with catalog.release():
                process_batch(batch_df, batch_id)
                catalog.record_progress(stream_name, batch_id)

    trigger = (
        {"processingTime": f"{int(poll.total_seconds())} seconds"}
        if poll
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch_once).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", f"{catalog.root}/checkpoints/{stream_name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
