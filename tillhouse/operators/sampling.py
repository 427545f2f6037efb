"""Exact stratified sampling without sorting an entire stratum in one task."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, least, lit, row_number, shiftright

from tillhouse.functions.draws import RANDOM_BITS, draw
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import materialize

_BAND_BITS = 16


def stratified_sample(
    df: DataFrame, *, stratum: str, row_id: str, share: Fraction, seed: int
) -> DataFrame:
    """Sample ``share`` of each stratum, rounded up, by lowest random value, breaking ties by lowest row ID.

    Adds ``draw`` (the random value) and ``stratum_rows`` (the stratum size). Values are bucketed into narrow
    bands, cumulative counts identify the bands that contain the sample, and rows are ranked only within their
    band. Values above twice the sampling fraction share a final band, which only very small strata need.
    """
    max_band = int(2 * share * 2**_BAND_BITS) + 1
    banded_df = df.withColumn("draw", draw(col(row_id), seed)).withColumn(
        "_band", least(shiftright("draw", RANDOM_BITS - _BAND_BITS), lit(max_band))
    )
    stratum_window = Window.partitionBy(stratum)
    stratum_size = F.sum("count").over(stratum_window)
    quota = call_function(
        "div",
        stratum_size * share.numerator + (share.denominator - 1),
        lit(share.denominator),
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - col(
        "count"
    )
    band_quotas_df = (
        banded_df.groupBy(stratum, "_band")
        .count()
        .select(
            stratum,
            "_band",
            stratum_size.alias("stratum_rows"),
            (quota - preceding_count).alias("_wanted"),
        )
        .filter(col("_wanted") > 0)
    )
    rank = row_number().over(
        Window.partitionBy(stratum, "_band").orderBy("draw", row_id)
    )
    return (
        lookup(banded_df, materialize(band_quotas_df), [stratum, "_band"], "inner")
        .withColumn("_rank", rank)
        .filter(col("_rank") <= col("_wanted"))
        .select(*df.columns, "draw", "stratum_rows")
    )
