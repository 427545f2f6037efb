"""Frequency and distinct counts for large columns, without shuffling every value."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

# A frequent-items sketch of this size overestimates a count by less than 0.05% of all rows.
TRACKED_VALUES = 6000
_MAX_SKETCH_SIZE = 1_000_000


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return each non-null ``value`` per ``column`` whose estimated ``count`` is at least ``min_fraction`` of ``total`` rows.

    Runs in a single pass, with each task keeping a sketch whose size depends only on ``min_fraction``. All
    columns must have the same type.
    """
    sketch_size = min(max(TRACKED_VALUES, ceil(10 / min_fraction)), _MAX_SKETCH_SIZE)
    top_k = min(ceil(1 / min_fraction), sketch_size)
    sketches = ", ".join(
        f"'{name}', approx_top_k(`{name}`, {top_k}, {sketch_size})" for name in columns
    )
    return (
        df.selectExpr(f"map({sketches}) AS tops", "count(*) AS total")
        .selectExpr("explode(tops) AS (column, top)", "total")
        .selectExpr("column", "inline(top) AS (value, count)", "total")
        .filter(f"value IS NOT NULL AND count >= total * {min_fraction}")
    )


def id_block(key: str) -> Column:
    """Bucket integer ids into blocks of 64 consecutive values, for ``count_distinct_in_block``."""
    return shiftright(key, 6)


def count_distinct_in_block(key: str) -> Column:
    """Return the exact number of distinct ids in an ``id_block`` group, using a bitmap with one bit per id.

    Summing over the blocks gives a distinct count that shuffles up to 64 times fewer rows.
    """
    return expr(f"bit_count(bit_or(shiftleft(1L, CAST(`{key}` & 63 AS int))))")
