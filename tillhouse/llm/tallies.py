"""Sum billions of small records by key, shuffling them as compressed blocks instead of individual rows.

Records are pre-aggregated map-side, hash-partitioned into shards on the full key, and aggregated again per shard.
A frequent word or n-gram is therefore one record per block, and n-grams that share a context do not skew one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import find_run_bounds, hash_columns
from tillhouse.llm.hash_arrays import group_by_shard
from tillhouse.llm.workers import slice_batches, distribute_library

# Maximum number of blocks per batch of counts, so that blocks do not shrink as the shard count grows.
FAN_OUT = 1024
# Aggregate a shard's blocks once enough new records are buffered, which bounds memory by the distinct key count.
_MAX_BUFFERED_RECORDS = 2**18

# A shuffled row is a block of records, metadata (``note``) for a finalized shard, or a placeholder for a shard.
_SPARK_SCHEMA = "shard int, lane int, block binary, note array<long>"
_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "lane": pa.int32(),
        "block": pa.binary(),
        "note": pa.list_(pa.int64()),
    }
)


class KeyCounts(NamedTuple):
    """Key parts and counts, stored as two int64 matrices with one column per record."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def empty(cls, parts: int, num_counts: int) -> KeyCounts:
        return cls(np.empty((parts, 0), np.int64), np.empty((num_counts, 0), np.int64))

    @classmethod
    def joined(cls, partials: Iterable[KeyCounts]) -> KeyCounts:
        return cls(*(np.concatenate(arrays, axis=1) for arrays in zip(*partials)))

    def hashes(self) -> np.ndarray:
        return hash_columns(self.keys)

    def take(self, indices: np.ndarray) -> KeyCounts:
        return KeyCounts(
            self.keys.take(indices, axis=1), self.counts.take(indices, axis=1)
        )

    def summed(self) -> KeyCounts:
        """Sum the counts by key, returning one record per key."""
        hashes = self.hashes()
        order = np.argsort(hashes)
        run_bounds = find_run_bounds(hashes[order])
        totals = np.empty((len(self.counts), len(run_bounds) - 1), np.int64)
        for total, counts in zip(totals, self.counts):
            total[:] = np.diff(np.cumsum(counts[order])[run_bounds[1:] - 1], prepend=0)
        return KeyCounts(self.keys.take(order[run_bounds[:-1]], axis=1), totals)


# Takes a shard id and its totals, and yields integer lists to keep as metadata and KeyCounts to shuffle downstream.
FinalizeFn = Callable[[int, KeyCounts], Iterable[list[int] | KeyCounts]]


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle that routes records to their ``shards``, with one stage per entry in ``spans``.

    Each stage routes to ranges of that many shards, and the last to single shards. A range's blocks are salted by
    source into as many buckets (``lane``) as it has shards, so no task gets more than about one shard of data.
    """

    shards: int
    spans: tuple[int, ...]

    @classmethod
    def among(cls, shards: int) -> Exchange:
        stages = max(math.ceil(math.log(shards, FAN_OUT)), 1)
        return cls(
            shards,
            tuple(
                math.ceil(shards ** (1 / stages)) ** power
                for power in reversed(range(stages))
            ),
        )

    def send(
        self,
        df: DataFrame,
        count: Callable[[pa.RecordBatch], KeyCounts],
        slice_bytes: int,
    ) -> DataFrame:
        """Apply ``count`` to each slice of a DataFrame with a ``text`` column, and return the compressed blocks."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", slice_bytes):
                yield self._blocks(
                    count(batch), TaskContext.get().partitionId(), self.spans[0]
                )

        distribute_library(df.sparkSession)
        placeholders_df = df.sparkSession.range(self.shards).selectExpr(
            "int(id) AS shard", "0 AS lane"
        )
        return df.mapInArrow(count_partition, _SPARK_SCHEMA).unionByName(
            placeholders_df, allowMissingColumns=True
        )

    def receive(
        self, rows: DataFrame, empty: KeyCounts, finalize: FinalizeFn
    ) -> DataFrame:
        """Call ``finalize`` on each shard's totals, or ``empty`` if it has none. Metadata rows pass through."""

        def finalize_shard(
            shard: int, salt: int, totals: KeyCounts
        ) -> Iterator[pa.RecordBatch]:
            for output in finalize(shard, totals):
                if isinstance(output, KeyCounts):
                    yield self._blocks(output, shard, self.spans[0])
                else:
                    yield pa.RecordBatch.from_pylist(
                        [{"shard": shard, "lane": salt, "note": output}], _ARROW_SCHEMA
                    )

        for span in self.spans[1:]:
            rows = _sum_groups(
                rows,
                empty,
                lambda shard, salt, totals, span=span: [
                    self._blocks(totals, salt, span)
                ],
            )
        return _sum_groups(rows, empty, finalize_shard)

    def _blocks(self, records: KeyCounts, source_id: int, span: int) -> pa.RecordBatch:
        totals = records.summed()
        ordered = totals.take(np.argsort(totals.keys[0]))
        groups = group_by_shard(ordered.hashes(), self.shards, span)
        blocks = [
            {
                "shard": shard,
                "lane": source_id % span,
                "block": _compress(ordered.take(idx)),
            }
            for shard, idx in groups
        ]
        return pa.RecordBatch.from_pylist(blocks, _ARROW_SCHEMA)


def _sum_groups(
    rows: DataFrame,
    empty: KeyCounts,
    emit: Callable[[int, int, KeyCounts], Iterable[pa.RecordBatch]],
) -> DataFrame:
    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = [empty]
        num_aggregated = 0
        num_buffered = 0
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                batch.filter(batch["block"].is_null()).to_pylist(), _ARROW_SCHEMA
            )
            for block in batch["block"].drop_null():
                partials.append(_decompress(block.as_py()))
                num_buffered += partials[-1].keys.shape[1]
                if num_buffered > max(_MAX_BUFFERED_RECORDS, 2 * num_aggregated):
                    partials = [KeyCounts.joined(partials).summed()]
                    num_aggregated = partials[0].keys.shape[1]
                    num_buffered = 0
        partials = [KeyCounts.joined(partials).summed()]
        yield from emit(key[0].as_py(), key[1].as_py(), partials.pop())

    return rows.groupBy("shard", "lane").applyInArrow(reduce_group, _SPARK_SCHEMA)


def _compress(records: KeyCounts) -> bytes:
    """Compress records, delta-encoding the sorted first key part and splitting byte planes for a better ratio."""
    values = np.concatenate(
        (np.diff(records.keys[:1], prepend=0), records.keys[1:], records.counts)
    ).astype("<u8")
    widths = [
        (int(max_value).bit_length() + 7) // 8 for max_value in values.max(axis=1)
    ]
    planes = (
        plane
        for row, width in zip(values, widths)
        for plane in row.view(np.uint8).reshape(-1, 8).T[:width]
    )
    compressed = [
        pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
    ]
    header = np.array(
        [len(records.keys), *values.shape, *widths, *map(len, compressed)], "<u4"
    )
    return b"".join((header.tobytes(), *compressed))


def _decompress(block: bytes) -> KeyCounts:
    num_parts, num_fields, num_records = np.frombuffer(block, "<u4", 3).tolist()
    widths = np.frombuffer(block, "<u4", num_fields, 12).tolist()
    sizes = iter(np.frombuffer(block, "<u4", sum(widths), 12 + 4 * num_fields).tolist())
    pos = 4 * (3 + num_fields + sum(widths))
    planes = np.zeros((num_fields, num_records, 8), np.uint8)
    for row, width in enumerate(widths):
        for byte, size in zip(range(width), sizes):
            planes[row, :, byte] = np.frombuffer(
                pa.decompress(block[pos : pos + size], num_records, "zstd"), np.uint8
            )
            pos += size
    values = planes.view("<i8")[:, :, 0]
    values[0] = np.cumsum(values[0])
    return KeyCounts(values[:num_parts], values[num_parts:])
