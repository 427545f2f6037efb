"""Generate row numbers and surrogate keys without a database sequence or a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from tillhouse.runtime.scratch import materialize

# monotonically_increasing_id stores the row position in the lower 33 bits and the partition ID in the upper bits.
_POSITION_BITS = 33

NUM_KEY_BUCKETS = 4096


def assign_surrogate_keys(
    df: DataFrame, key: str, *, identity: Sequence[str], after: int
) -> DataFrame:
    """Assign unique positive surrogate keys greater than ``after`` in one shuffle. Keys may have gaps.

    Rows are hashed on the ``identity`` columns into buckets whose keys are interleaved. If those columns
    are unique, the keys are deterministic for a given set of rows, regardless of order or partitioning.
    """
    bucket = pmod(xxhash64(*identity), lit(NUM_KEY_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*identity)).cast("bigint")
        - 1
    )
    return df.withColumn(
        key, row_index * NUM_KEY_BUCKETS + bucket + (max(after, 0) + 1)
    )


def assign_row_numbers(
    df: DataFrame, column: str, *, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from ``after + 1``, sorted by ``order_by``, which must be a unique key.

    Each partition of the sorted data is numbered locally, then offset by the row count of earlier partitions.
    The data is materialized before counting, so recomputation after an executor loss cannot repartition rows.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    position = col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    return sorted_df.withColumn(
        column, get(offset_array, partition_id) + position
    ).drop("_place")


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of ``key``, or 0 if the DataFrame is empty."""
    max_row = df.select(key).orderBy(desc(key)).first()
    return max_row[0] if max_row else 0
