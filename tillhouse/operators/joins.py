"""Skew-resistant many-to-one joins, and filters that prune scans to a batch's keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tillhouse.operators.frequency import find_heavy_hitters
from tillhouse.runtime.session import fits_broadcast, get_shuffle_partitions

# A key is salted once its row count reaches this fraction of the average rows per task.
HOT_KEY_TASK_FRACTION = 0.5

# Hot keys are detected from a sample. Sampling affects only partitioning, never the result.
_SAMPLE_FRACTION = 0.02

# Salts are hash-partitioned across tasks; using several per task evens out collisions.
SALTS_PER_TASK = 8

# Ids this close together are not worth separate ranges.
_NEARBY_ID_SPAN = 2**24
_MAX_IN_LIST_SIZE = 100

# Bloom filter sizing, in 64-bit words. The false positive rate is about 0.5%, and rises once the size cap is reached.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MOST_WORDS = 2**20


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, handling skewed join keys.

    ``table`` is broadcast if it is within the broadcast threshold. If only ``rows`` is, it is broadcast to filter
    the table at its scan. Otherwise both sides are shuffled with hot keys salted. The last two strategies may
    recompute the key columns of ``rows``, so look up small tables first and large ones last.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The columns of ``rows`` come first in the result.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        joined = rows.join(broadcast(table), keys, how)
    elif not fits_broadcast(rows):
        joined = _salted_join(rows, table, keys, how)
    elif how == "inner":
        joined = broadcast(rows).join(table, keys)
    else:
        # Spark cannot broadcast the left side of a left outer, semi or anti join.
        joined = rows.join(
            table.join(broadcast(rows.select(keys)), keys, "left_semi"), keys, how
        )
    added_cols = (
        [name for name in table.columns if name not in keys]
        if how in ("left", "inner")
        else []
    )
    return joined.selectExpr(*(f"`{name}`" for name in (*rows.columns, *added_cols)))


def _salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating its lookup row for every salt.

    The salt is a hash of the row's first column, by convention its id, and its input partition id, which also
    spreads exact duplicates. Unlike a random salt, it stays the same when a task is retried.
    """
    key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    sample = (
        rows.select(keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{key_hash_sql} AS key")
    )
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_keys_by_salt_count = defaultdict(list)
    for key in find_heavy_hitters(
        sample, ["key"], HOT_KEY_TASK_FRACTION / n_partitions
    ).collect():
        hot_keys_by_salt_count[
            4 ** ceil(log(SALTS_PER_TASK * n_partitions * key["count"] / key.total, 4))
        ].append(str(key.value))
    if not hot_keys_by_salt_count:
        return rows.join(table, keys, how)
    cases = (
        f"WHEN {key_hash_sql} IN ({', '.join(hashes)}) THEN {n_salts}"
        for n_salts, hashes in hot_keys_by_salt_count.items()
    )
    n_salts = expr(f"CASE {' '.join(cases)} ELSE 1 END")
    salt_col = get_unused_column_name("_salt", rows, table)
    salted = rows.withColumn(
        salt_col, pmod(xxhash64(rows[0], spark_partition_id()), n_salts).cast("int")
    )
    replicated = table.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, salt_col], how)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup``, for large or wide inputs where few rows match. Avoids shuffling the unmatched rows.

    If the table is too large to broadcast, a size-capped Bloom filter is broadcast instead. It only prefilters rows
    for the exact join and never affects the result. Both sides are read more than once, so they should be materialized.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Equal keys of different types hash differently, so the Bloom filter requires matching key types.
    if (
        fits_broadcast(table)
        or fits_broadcast(rows)
        or rows.select(keys).dtypes != table.select(keys).dtypes
    ):
        return lookup(rows, table, keys, how)
    bloom_filter, might_contain = _build_bloom_filter(
        table,
        keys,
        get_unused_column_name("_word", rows),
        get_unused_column_name("_bits", rows),
    )
    joined = lookup(
        rows.join(bloom_filter, might_contain, "left_semi"), table, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    null_cols = (
        lit(None).cast(field.dataType) for field in joined.schema[len(rows.columns) :]
    )
    return joined.union(
        rows.join(bloom_filter, might_contain, "left_anti").select("*", *null_cols)
    )


def _build_bloom_filter(
    table: DataFrame, keys: list[str], word_col: str, bits_col: str
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the table's keys, one row per word, and a join condition that tests membership."""
    key_hash = xxhash64(*(f"`{key}`" for key in keys))
    n_words = min(table.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_idx = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    bitmask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_idx = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
        )
    bloom_filter = table.groupBy(word_idx.alias(word_col)).agg(
        bit_or(bitmask).alias(bits_col)
    )
    return broadcast(bloom_filter), (col(word_col) == word_idx) & (
        bitwise_not(bits_col).bitwiseAND(bitmask) == 0
    )


def get_unused_column_name(candidate: str, *tables: DataFrame) -> str:
    """Append underscores to a lowercase ``candidate`` name until it collides with no column in ``tables``."""
    existing_names = {name.lower() for table in tables for name in table.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def flag_existing_keys(
    rows: DataFrame, parent: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a column that is true if the row's key is among the parent's unique keys, and null otherwise."""
    return lookup(rows, parent.selectExpr(key, f"true AS {flag_col}"), key)


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a filter of a few ranges that cover all of the batch's values of an integer ``key``.

    Applying it to a large table before joining the batch drops no matches. Since ids increase over time,
    Parquet statistics can skip nearly all of that table when the batch is recent. Ids are bucketed
    by their log-scale distance from a reference id, so an outlier does not widen the main range.
    """
    ids = batch.select(key).dropna()
    reference_row = ids.first()
    if reference_row is None:
        return lit(False)
    distance = (
        f"((CAST(`{key}` AS double) - ({reference_row[key]})) / {_NEARBY_ID_SPAN})"
    )
    bucket = expr(f"CAST(sign({distance}) * log2(1 + abs({distance})) AS int)")
    ranges = ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return expr(
        " OR ".join(
            f"(`{key}` >= {low} AND `{key}` <= {high})" for _, low, high in ranges
        )
    )


def build_key_filter(batch: DataFrame, key: str) -> Column:
    """Like ``build_key_range_filter``, but match small id sets by equality, so files between the ids are skipped too."""
    ids = batch.select(key).dropna().distinct().take(_MAX_IN_LIST_SIZE + 1)
    if len(ids) > _MAX_IN_LIST_SIZE:
        return build_key_range_filter(batch, key)
    # Use OR because a long IN list is pushed down to Parquet only as a min/max range.
    return expr(" OR ".join(f"`{key}` = {value}" for (value,) in ids) or "false")
