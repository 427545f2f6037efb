"""Range expansion and gap filling for integer and date series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
)

from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import get_shuffle_partitions

_CHUNK_SIZE = 2**20


def expand_range(df: DataFrame, column: str, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive. Requires ``start <= end``.

    Ranges are split into chunks and repartitioned first, so a long range does not create an oversized
    array or a skewed task.
    """
    chunk_start = col("_chunk")
    return (
        df.withColumn("_chunk", explode(sequence(start, end, lit(_CHUNK_SIZE))))
        .repartition(get_shuffle_partitions(df.sparkSession), chunk_start)
        .withColumn(
            column,
            explode(sequence(chunk_start, least(chunk_start + (_CHUNK_SIZE - 1), end))),
        )
        .drop("_chunk")
    )


def expand_date_range(df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Repeat each row per ``day`` from ``start`` to ``end`` inclusive. Return no rows if either bound is None."""
    days = sequence(
        unix_date(lit(start).cast("date")), unix_date(lit(end).cast("date"))
    )
    return df.withColumn("day", explode(days)).withColumn(
        "day", date_from_unix_date("day")
    )


def fill_missing_days(
    daily_df: DataFrame, keys_df: DataFrame, key: str, until: date | None = None
) -> DataFrame:
    """Return a row per key and ``day`` in the range of ``daily_df``, extended to ``until``, with nulls in gaps."""
    materialized_df = materialize(daily_df)
    start, end = materialized_df.agg(
        F.min("day"), greatest(F.max("day"), lit(until).cast("date"))
    ).first()
    return expand_date_range(keys_df, start, end).join(
        materialized_df, [key, "day"], "left"
    )
