"""Point-in-time joins against versions valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    last_day,
    lead,
    least,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from tillhouse.functions.dates import CALENDAR_END, CALENDAR_START, fixed_day
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import flag_existing_keys, lookup
from tillhouse.runtime.scratch import materialize

# Keys with more versions than this are treated as hot keys, and their history is bucketed by month.
SHORT_HISTORY_THRESHOLD = 32

_FULL_HISTORY_BUCKET = -1
_MONTHS_PER_NUMBER = 60


def attach_version(
    rows: DataFrame,
    versions_df: DataFrame,
    *,
    key: str,
    day: str,
    columns: Sequence[str],
    period: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
) -> DataFrame:
    """Add ``columns`` from the version that matches each row's ``key`` and is valid on its ``day``.

    Each input row is returned exactly once. The columns are null if no version matches or the date is outside
    ``period``. A null bound is open-ended. If versions overlap, the greatest ordered by ``columns`` is used.

    A plain range join would pair every row of a hot key with every version of that key. Instead, each row joins
    to one small array of versions: the full history for a normal key, or one month of history for a hot key.
    """
    start, end = map(fixed_day, period)
    spans_df = versions_df.select(
        key,
        struct(*columns).alias("version"),
        greatest("valid_from", start).alias("valid_from"),
        least("valid_to", date_add(end, 1)).alias("valid_to"),
    ).filter(col("valid_from") < col("valid_to"))
    version_counts_df = spans_df.groupBy(key).count()
    (max_versions,) = version_counts_df.agg(zero_if_null(F.max("count"))).first()
    if max_versions <= 1:
        in_range = (col("_from") <= col(day)) & (col(day) < col("_to"))
        joined_df = lookup(rows, spans_df.toDF(key, "_found", "_from", "_to"), key)
        return joined_df.withColumn("_found", when(in_range, col("_found"))).select(
            *rows.columns, "_found.*"
        )

    probe_df, join_keys = rows, [key]
    if max_versions > SHORT_HISTORY_THRESHOLD:
        hot_keys_df = materialize(
            version_counts_df.filter(col("count") > SHORT_HISTORY_THRESHOLD).select(key)
        )
        normal_df = lookup(spans_df, hot_keys_df, key, "left_anti").withColumn(
            "_month", lit(_FULL_HISTORY_BUCKET)
        )
        spans_df = normal_df.unionByName(
            _split_spans_by_month(lookup(spans_df, hot_keys_df, key, "left_semi"), key)
        )
        bucket = when(col("_busy"), _month_index(day)).otherwise(_FULL_HISTORY_BUCKET)
        probe_df = flag_existing_keys(rows, hot_keys_df, key, "_busy").withColumn(
            "_month", bucket
        )
        join_keys = [key, "_month"]

    history_df = spans_df.groupBy(*join_keys).agg(
        collect_list(struct("version", "valid_from", "valid_to")).alias("_spans")
    )
    joined_df = lookup(probe_df, history_df, join_keys).withColumn(
        "_found", _max_version_as_of("_spans", col(day))
    )
    return joined_df.select(*rows.columns, "_found.*")


def _max_version_as_of(spans_column: str, day: Column) -> Column:
    matching_spans = F.filter(
        spans_column,
        lambda span: (span["valid_from"] <= day) & (day < span["valid_to"]),
    )
    return array_max(matching_spans)["version"]


def _month_index(day: Column | str) -> Column:
    return year(day) * 12 + month(day)


def _split_spans_by_month(spans_df: DataFrame, key: str) -> DataFrame:
    """Split spans by month, keeping the greatest version per distinct interval (at most 496 per key and month)."""
    first_month = trunc("valid_from", "month")
    max_month_offset = _month_index(date_sub("valid_to", 1)) - _month_index(
        "valid_from"
    )
    month_start = add_months(first_month, col("_step"))
    return (
        spans_df.withColumn("_step", explode(sequence(lit(0), max_month_offset)))
        .groupBy(
            key,
            _month_index(month_start).alias("_month"),
            greatest("valid_from", month_start).alias("valid_from"),
            least("valid_to", add_months(month_start, 1)).alias("valid_to"),
        )
        .agg(F.max("version").alias("version"))
    )


def get_month_end_versions(
    versions_df: DataFrame,
    *,
    key: str,
    columns: Sequence[str],
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Return one row per key and ``month_end`` that has a valid version, with that version's ``columns``.

    If versions overlap, the greatest ordered by ``columns`` is used. Each version's months are encoded as a
    bitmask, and bits set by greater versions are cleared. Versions with identical masks are deduplicated
    first to keep window partitions small, and rows are exploded into months only after the last shuffle.
    """
    start = lit(first_month.replace(day=1))
    num_months = (
        (last_month.year - first_month.year) * 12
        + last_month.month
        - first_month.month
        + 1
    )
    block_size = min(num_months, _MONTHS_PER_NUMBER)

    def build_mask_before(date_column: str) -> Column:
        """Return a bitmask of the months in the block that end before the given date."""
        month_count = least(
            _month_index(date_column) - _month_index(start), lit(num_months)
        ) - col("_offset")
        num_bits = least(greatest(month_count, lit(0)), lit(block_size))
        return call_function("shiftleft", lit(1).cast("bigint"), num_bits) - 1

    month_end = last_day(add_months(start, col("_offset") + col("_month")))
    window = (
        Window.partitionBy(key, "_offset")
        .orderBy(desc("version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        versions_df.withColumn(
            "_offset", explode(lit(list(range(0, num_months, block_size))))
        )
        .withColumn(
            "_covered", build_mask_before("valid_to") - build_mask_before("valid_from")
        )
        .filter("_covered > 0")
        .groupBy(key, "_offset", "_covered")
        .agg(F.max(struct(*columns)).alias("version"))
        .withColumn(
            "_won",
            col("_covered").bitwiseAND(
                bitwise_not(zero_if_null(bit_or("_covered").over(window)))
            ),
        )
        .withColumn("_month", explode(sequence(lit(0), lit(block_size - 1))))
        .filter("getbit(_won, _month) = 1")
        .select(key, month_end.alias("month_end"), "version.*")
    )


def count_gaps_and_overlaps(versions_df: DataFrame, key: str) -> DataFrame:
    """Count each key's ``overlap_days`` (covered by multiple versions) and ``gap_days`` (between versions).

    Keys with no covered days are omitted. Versions become +1 and -1 deltas that are summed per day before
    windowing, so each window partition has one row per distinct day, regardless of the number of versions.
    """
    deltas = array(
        struct(col("valid_from").alias("day"), lit(1).alias("step")),
        struct(col("valid_to").alias("day"), lit(-1).alias("step")),
    )
    window = Window.partitionBy(key).orderBy("day")
    intervals_df = (
        versions_df.filter(col("valid_from") < col("valid_to"))
        .select(key, inline(deltas))
        .groupBy(key, "day")
        .agg(F.sum("step").alias("step"))
        .select(
            key,
            F.sum("step").over(window).alias("depth"),
            datediff(lead("day").over(window), "day").alias("days"),
        )
    )
    return intervals_df.groupBy(key).agg(
        zero_if_null(F.sum(when(col("depth") > 1, col("days")))).alias("overlap_days"),
        zero_if_null(F.sum(when(col("depth") == 0, col("days")))).alias("gap_days"),
    )
