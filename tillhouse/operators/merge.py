"""Inserts, updates and upserts, expressed as the table that results from them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import Store, materialize


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """All rows of several tables with the same columns, repeats included."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """The row of each key that is highest in ``order_by``, with named aggregates over all the key's rows.

    The remaining columns break ties, in table order and with null lowest. This is an aggregate, not a
    window, so a hot key shrinks to one row per task before the shuffle.
    """
    ranked = _ranked_columns(rows, [*keys, *measures], order_by)
    totals = (measure.alias(name) for name, measure in measures.items())
    winners = rows.groupBy(*keys).agg(F.max(struct(*ranked)).alias("_row"), *totals)
    return winners.select(
        *(
            f"_row.{name}" if name in ranked else name
            for name in _unique(*rows.columns, *measures)
        )
    )


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The row of each key that is lowest in ``order_by``; the counterpart of ``latest_per_key``."""
    ranked = _ranked_columns(rows, keys, order_by)
    winners = rows.groupBy(*keys).agg(F.min(struct(*ranked)).alias("_row"))
    return winners.select(
        *(f"_row.{name}" if name in ranked else name for name in rows.columns)
    )


def _ranked_columns(
    rows: DataFrame, left_out: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    return [name for name in _unique(*order_by, *rows.columns) if name not in left_out]


def _unique(*names: str) -> list[str]:
    return list(dict.fromkeys(names))


def absent_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of a batch whose key is not in the target yet. A null in a key equals another null."""
    stored = target.selectExpr(*(f"`{key}` AS `_stored_{key}`" for key in keys))
    return batch.join(
        stored,
        expr(" AND ".join(f"`{key}` <=> `_stored_{key}`" for key in keys)),
        "left_anti",
    )


def differences(
    old: DataFrame, new: DataFrame, store: Store = materialize
) -> tuple[DataFrame, DataFrame]:
    """The rows that only the old table has and those that only the new one has, for tables without repeats."""
    signed = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    changes = store(
        signed.groupBy(old.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
    )
    return changes.filter("_sign < 0").drop("_sign"), changes.filter("_sign > 0").drop(
        "_sign"
    )


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns on the rows that meet a condition. The condition and all values see the old row."""
    return table.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Overwrite the target's columns with those of the one change that has the same key, even with nulls.

    No row is added or removed, and any number of the target's rows may share a key.
    """
    columns = [name for name in changes.columns if name != key]
    paired = lookup(target, changes.select(key, struct(*columns).alias("_new")), key)
    assignments = {name: col(f"_new.{name}") for name in columns}
    return update_where(paired, col("_new").isNotNull(), assignments).select(
        target.columns
    )


def add_counts(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the increments' measures to the running totals with the same keys."""
    measures = [
        F.sum(name).alias(name) for name in increments.columns if name not in keys
    ]
    return (
        totals.select(increments.columns)
        .unionByName(increments)
        .groupBy(*keys)
        .agg(*measures)
    )


def add_missing_columns(table: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add each named column that the table lacks, as nulls of the given type."""
    missing = (
        f"CAST(NULL AS {kind}) AS `{name}`"
        for name, kind in columns.items()
        if name not in table.columns
    )
    return table.selectExpr("*", *missing)
