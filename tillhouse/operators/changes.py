"""Change detection for partitions of a large input, using content fingerprints instead of a stored copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, count, xxhash64

FINGERPRINT_COLUMNS = {"row_count": "bigint", "checksum": "bigint"}


def compute_fingerprints(
    df: DataFrame, partition_col: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` and a ``checksum`` of ``columns`` for each partition (``part``).

    Tasks partially aggregate their rows before the shuffle, so this costs one column-pruned scan.
    """
    aggregates = count("*").alias("row_count"), bit_xor(xxhash64(*columns)).alias(
        "checksum"
    )
    return df.groupBy(partition_col.alias("part")).agg(*aggregates)


def find_changed_partitions(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the partitions that were added, removed or modified between two fingerprint tables."""
    unmatched = (
        current.unionByName(previous)
        .groupBy(current.columns)
        .count()
        .filter("count = 1")
    )
    return unmatched.drop("count", *FINGERPRINT_COLUMNS).distinct()
