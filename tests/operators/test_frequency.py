import pytest

from tests.support import create_df, collect_rows
from tillhouse.operators.frequency import (
    count_distinct_in_block,
    find_heavy_hitters,
    id_block,
)


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    skewed_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id < 900 THEN -2 WHEN id % 2 = 1 THEN NULL ELSE id END AS skewed"
    df = spark.range(0, 100_000, 1, 3).selectExpr("id AS even", skewed_expr)
    assert collect_rows(find_heavy_hitters(df, df.columns, 0.01)) == [
        ("skewed", -1, pytest.approx(1000, abs=50), 100_000)
    ]
    assert find_heavy_hitters(df.filter("id < 0"), df.columns, 0.01).isEmpty()


def test_per_block_distinct_counts_sum_to_exact_total(spark):
    ids = [*range(-70, 70), *range(-200, 200, 7), 2**63 - 1, -(2**63), 2**63 - 1, None]
    block_counts_df = (
        create_df(spark, [(key,) for key in ids], id="bigint")
        .groupBy(id_block("id"))
        .agg(count_distinct_in_block("id"))
    )
    assert sum(count or 0 for _, count in collect_rows(block_counts_df)) == len(
        set(ids) - {None}
    )
