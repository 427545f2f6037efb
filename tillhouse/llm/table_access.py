"""Look up counts for a task's texts in sorted hash arrays of any size.

Up to a shard limit, which also bounds the size in bytes, every worker memory-maps the whole table and nothing is
shuffled. Above it, the keys are shuffled to tasks that each open only a few shards, and the counts are joined
back to the texts. Both strategies return the same counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct, xxhash64

from tillhouse.llm.arrays import to_list_array, hash_columns
from tillhouse.llm.hash_arrays import HashTable, group_by_shard, get_shard_ids
from tillhouse.llm.workers import Columns, map_batches, slice_batches
from tillhouse.operators.joins import lookup, get_unused_column_name
from tillhouse.operators.layout import rebalance_by_columns
from tillhouse.runtime.scratch import materialize

# Looks up keys in a table for a batch of texts.
LookupFn = Callable[[pa.RecordBatch, HashTable, np.ndarray], np.ndarray]
# Given a batch of texts, returns the row index of each key and the lookup keys for each table.
LookupKeysFn = Callable[[pa.RecordBatch], tuple[np.ndarray, Sequence[np.ndarray]]]


def with_table_lookup(
    df: DataFrame,
    tables: Sequence[HashTable],
    get_keys: LookupKeysFn,
    max_mapped_shards: int,
) -> tuple[DataFrame, LookupFn]:
    """Return ``df``, possibly with an extra results column, and a lookup function for the keys from ``get_keys``.

    ``df`` must have a ``text`` column.
    """
    if all(table.shards <= max_mapped_shards for table in tables):
        for table in tables:
            for shard in range(0 if table.is_mounted else table.shards):
                df.sparkSession.sparkContext.addFile(table.location(shard))
        return df, lambda batch, table, keys: table.find(keys)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            row_indices, keys_by_table = get_keys(batch)
            for table_id, (table, keys) in enumerate(zip(tables, keys_by_table)):
                unique = np.unique(
                    hash_columns([keys, row_indices]), return_index=True
                )[1]
                routing = np.full(len(unique), table_id), get_shard_ids(
                    keys[unique], table.shards
                ).astype(np.int64)
                yield batch["asker"].take(row_indices[unique]), *routing, keys[
                    unique
                ].view(np.int64)

    def fetch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_cache = {}
        for batch in batches:
            for table_id, table in enumerate(tables):
                requests = batch.filter(pc.equal(batch["table"], table_id))
                keys = requests["key"].to_numpy().view(np.uint64)
                for shard, indices in group_by_shard(keys, table.shards):
                    if (table_id, shard) not in shard_cache:
                        shard_cache = {(table_id, shard): table.open(shard)}
                    counts = np.stack(
                        shard_cache[table_id, shard].find(keys[indices]),
                        axis=1,
                        dtype=np.int64,
                    )
                    count_lists = to_list_array(
                        counts.ravel(), table.width * np.arange(len(counts) + 1)
                    )
                    yield requests["asker"].take(indices), requests["key"].take(
                        indices
                    ), count_lists

    def lookup_prefetched(
        batch: pa.RecordBatch, table: HashTable, keys: np.ndarray
    ) -> np.ndarray:
        fetched_keys, counts = batch[results_col].flatten().flatten()
        matched_counts = counts.take(
            pc.index_in(keys.view(np.int64), value_set=fetched_keys)
        )
        return matched_counts.flatten().to_numpy().reshape(len(keys), table.width).T

    # Hash collisions are harmless: colliding texts share a result list, and each result includes its key.
    keyed_df = df.withColumn("asker", xxhash64("text"))
    results_col = get_unused_column_name("answers", df)
    requests_df = map_batches(
        keyed_df.dropDuplicates(["text"]),
        emit_requests,
        "asker long, table long, shard long, key long",
    )
    routed_df = rebalance_by_columns(
        requests_df, "table", "shard"
    ).sortWithinPartitions("table", "shard")
    grouped_counts = map_batches(
        routed_df, fetch_counts, "asker long, key long, counts array<long>"
    ).groupBy("asker")
    results_df = materialize(
        grouped_counts.agg(collect_list(struct("key", "counts")).alias(results_col))
    )
    return lookup(keyed_df, results_df, "asker").drop("asker"), lookup_prefetched
