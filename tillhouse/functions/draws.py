"""Deterministic pseudorandom column expressions.

``rand(seed)`` can change with partitioning and task retries. These functions hash the row ID instead,
so the same row gets the same value on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    floor,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

RANDOM_BITS = 32


def draw(row_id: Column, seed: int | str) -> Column:
    """Return an integer in ``[0, 2**32)`` from the first eight hex digits of the MD5 of ``<id>:<seed>``.

    MD5 is slow, but lets auditors reproduce the result in other systems.
    """
    digest = md5(concat(row_id.cast("string"), lit(f":{seed}")))
    return conv(substring(digest, 1, RANDOM_BITS // 4), 16, 10).cast("bigint")


def uniform(row_id: Column, seed: int | str) -> Column:
    """Return a uniformly distributed value in ``[0, 1)``."""
    return (
        shiftrightunsigned(xxhash64(lit(str(seed)), row_id), 64 - RANDOM_BITS)
        / 2**RANDOM_BITS
    )


def rounded_uniform(row_id: Column, seed: int | str, low: int, high: int) -> Column:
    """Round a uniform sample to an integer in ``[low, high]``. The endpoints are half as likely as other values."""
    return floor(uniform(row_id, seed) * (high - low) + 0.5) + low
