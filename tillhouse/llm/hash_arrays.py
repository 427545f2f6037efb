"""Read-only maps from 64-bit hashes to count vectors, stored as sorted arrays that workers memory-map.

The upper 32 bits of a hash select the shard and bucket, so only the lower 32 bits are stored, sorted within the
bucket. Buckets hold 16 keys on average, giving a false positive rate of about four per billion lookups. Beyond
70 billion keys, the rate grows as it would for any 64-bit hash. Count vectors have low cardinality, so they are
dictionary-encoded and each key stores only a dictionary index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from tillhouse.llm.arrays import lengths_to_bounds, find_run_bounds, hash_columns
from tillhouse.llm.workers import resolve_file_system

_KEYS_PER_BUCKET = 16
_HALF_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(2**32 - 1)
# Stay below the default Linux limit of 65,530 memory mappings per process.
_MMAP_CACHE_SIZE = 50_000


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard ID of each key."""
    return ((keys >> _HALF_BITS) * np.uint64(shards) >> _HALF_BITS).astype(
        np.min_scalar_type(shards)
    )


def group_by_shard(
    keys: np.ndarray, shards: int, group_size: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the group ID and ascending key indices for each non-empty group of ``group_size`` consecutive shards."""
    group_ids = get_shard_ids(keys, shards) // group_size
    order = np.argsort(group_ids, kind="stable")
    runs = find_run_bounds(group_ids[order])
    return (
        (int(group_ids[order[start]]), order[start:stop])
        for start, stop in zip(runs, runs[1:])
    )


@dataclass(frozen=True)
class HashTable:
    """A sharded map with ``width`` counts per key, stored as one Arrow file per shard with path prefix ``prefix``."""

    prefix: str
    shards: int
    width: int

    @property
    def is_mounted(self) -> bool:
        """Whether the files can be memory-mapped in place. If not, ``find`` needs local copies from ``SparkFiles``."""
        return self.prefix.startswith("file:")

    def location(self, shard: int) -> str:
        return f"{self.prefix}-{shard:06d}.arrow"

    def write(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard of distinct keys, where ``counts[:, i]`` is the count vector of key ``i``.

        The write is atomic, so task failures and retries are safe.
        """
        n_buckets = len(keys) // _KEYS_PER_BUCKET + 1
        bucket_ids = _get_bucket_ids(keys, self.shards, n_buckets)
        order = np.argsort(
            bucket_ids.view(np.uint64) << _HALF_BITS | keys & _LOW_32_MASK
        )
        encoded = pa.array(hash_columns(counts)).dictionary_encode()
        row_numbers = encoded.indices.to_numpy() + 1
        unique_counts = np.zeros((len(counts), len(encoded.dictionary) + 1), np.int64)
        unique_counts[:, row_numbers] = counts
        arrays = {
            "bounds": _downcast(
                lengths_to_bounds(np.bincount(bucket_ids, minlength=n_buckets))
            ),
            "keys": keys[order].astype(np.uint32),
            "row_numbers": _downcast(row_numbers[order]),
            **{
                f"count_{i}": _downcast(column)
                for i, column in enumerate(unique_counts)
            },
        }
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
        batch, (fs, path) = pa.record_batch(columns), resolve_file_system(
            self.location(shard)
        )
        fs.create_dir(path.rpartition("/")[0])
        tmp_path = f"{path}.{uuid4().hex}.draft"
        with fs.open_output_stream(tmp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(tmp_path, path)

    def open(self, shard: int) -> Shard:
        """Open a shard, memory-mapping it if it is mounted locally and reading it into memory otherwise."""
        fs, path = resolve_file_system(self.location(shard))
        return Shard(
            pa.memory_map(path) if self.is_mounted else fs.open_input_file(path),
            self.shards,
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of counts per key, with zeros for missing keys. Shards stay mapped for later tasks."""
        counts = np.zeros((self.width, len(keys)), np.int64)
        for shard, indices in group_by_shard(keys, self.shards):
            for row, shard_counts in zip(
                counts, _mmap_shard(self, shard).find(keys[indices])
            ):
                row[indices] = shard_counts
        return counts


class Shard:
    """A hash table shard. When memory-mapped, the OS pages it in on demand and shares it across workers."""

    def __init__(self, source: pa.NativeFile, shards: int):
        with source:
            arrays = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            ]
        self._bounds, self._keys, self._row_numbers, *self._counts = arrays
        self._shards = shards

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """Look up keys and return one array per count field, with zeros for missing keys."""
        rows = self._rows_of(keys) if len(self._keys) else np.zeros(len(keys), np.int64)
        return [column[rows] for column in self._counts]

    def _rows_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's dictionary index (0 if missing) using a vectorized binary search within its bucket."""
        bucket_ids = _get_bucket_ids(keys, self._shards, len(self._bounds) - 1)
        pos = self._bounds[bucket_ids].astype(np.int64)
        last_pos = self._bounds[bucket_ids + 1].astype(np.int64) - 1
        lookup_keys = keys.astype(np.uint32)
        non_empty = pos <= last_pos
        pos = np.minimum(pos, last_pos)
        for power in reversed(range(int((last_pos - pos).max(initial=0)).bit_length())):
            probe = np.minimum(pos + 2**power, last_pos)
            pos += (probe - pos) * (self._keys[probe] <= lookup_keys)
        return self._row_numbers[pos].astype(np.int64) * (
            non_empty & (self._keys[pos] == lookup_keys)
        )


@lru_cache(maxsize=_MMAP_CACHE_SIZE)
def _mmap_shard(table: HashTable, shard: int) -> Shard:
    if table.is_mounted:
        return table.open(shard)
    return Shard(
        pa.memory_map(SparkFiles.get(table.location(shard).rpartition("/")[2])),
        table.shards,
    )


def _get_bucket_ids(keys: np.ndarray, shards: int, n_buckets: int) -> np.ndarray:
    within_shard = (keys >> _HALF_BITS) * np.uint64(shards) & _LOW_32_MASK
    return (within_shard * np.uint64(n_buckets) >> _HALF_BITS).view(np.int64)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
