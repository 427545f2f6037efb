"""NumPy building blocks for work inside tasks: hashing, and many lists held in one flat array.

Lists are described by their *bounds*: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map whole numbers one-to-one to 64-bit values that look random."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per row of several whole-number columns. Their order matters."""
    hashes = mix64(columns[0])
    for column in columns[1:]:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Turn 64-bit hashes into numbers strictly between 0 and 1."""
    return ((hashes >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(bounds: np.ndarray) -> np.ndarray:
    """The number of the list that each value is in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Runs of consecutive numbers with the given starts and lengths, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 if it is empty. A sum does not depend on the other lists, even in its rounding."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def split_into_batches(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut lists into ranges of whole lists with at most ``size`` values; a longer list stands alone."""
    first = 0
    while first < len(bounds) - 1:
        stop = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield first, stop
        first = stop


def to_list_array(
    values: np.ndarray, bounds: np.ndarray, nulls: pa.Array | None = None
) -> pa.ListArray:
    """The lists as an Arrow column, with those that ``nulls`` marks as null."""
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(values), mask=nulls
    )
