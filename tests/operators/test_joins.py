import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    collect_multiset,
    create_df,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)
from tillhouse.operators import joins
from tillhouse.operators.joins import build_key_range_filter, lookup, sparse_lookup
from tillhouse.runtime.session import BROADCAST_LIMIT_SETTING, session_settings


@pytest.fixture
def table(spark):
    return spark.range(0, 2000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, table, how):
    skewed_key_expr = (
        "CASE id % 6 WHEN 0 THEN 4 WHEN 1 THEN 5 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = spark.range(0, 900, 1, 3).selectExpr("id", skewed_key_expr)
    joined_df = lookup(df, table, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(table, "key", how), *joined_df.columns
    )


@pytest.mark.parametrize(
    ("row_id", "input_partitions"),
    [("id", 1), ("IF(id % 3 = 0, 0, id)", 32)],
    ids=["in one file", "exact copies"],
)
def test_skewed_key_is_spread_across_partitions(
    spark, no_broadcasts, table, row_id, input_partitions
):
    df = spark.range(0, 9000, 1, input_partitions).selectExpr(
        f"{row_id} AS id", "IF(id % 3 = 0, 4, id) AS key"
    )
    partition_sizes = collect_multiset(lookup(df, table, "key"), spark_partition_id())
    assert partition_sizes.total() == 9000
    assert max(partition_sizes.values()) < 9000 / 5


def test_lookup_table_is_broadcast_only_within_threshold(spark, no_broadcasts, table):
    df = spark.range(50_000).selectExpr("id AS key")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        assert "BroadcastHashJoin" in get_physical_plan(lookup(df, table, "key"))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert "Broadcast" not in get_physical_plan(lookup(df, table, "key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_small_batch_prefilters_large_table_before_shuffle(
    spark, no_broadcasts, table, how
):
    df = spark.range(10).selectExpr("nullif(id div 2, 4) AS key")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        joined_df = lookup(df, table, "key", how)
    plan_above_scan = get_physical_plan(joined_df).partition("Range (0, 2000")[0]
    assert plan_above_scan.rfind("BroadcastHashJoin") > plan_above_scan.rfind(
        "Exchange hashpartitioning"
    )
    assert collect_multiset(joined_df) == collect_multiset(df.join(table, "key", how))


def test_lookup_rejects_full_outer_join(table):
    with pytest.raises(ValueError, match="full"):
        lookup(table, table, "key", "full")


def test_key_range_filter_covers_batch_and_excludes_gap_to_outlier(spark):
    batch_keys = [100, 105, 9_000_000_000, -(2**63), 2**63 - 1]
    range_filter = build_key_range_filter(
        create_df(spark, [(key,) for key in [*batch_keys, None]], key="bigint"), "key"
    )
    target_df = create_df(
        spark,
        [(key,) for key in [*batch_keys, 99, 103, 106, 5_000_000_000]],
        key="bigint",
    )
    assert collect_rows(target_df.filter(range_filter)) == [
        (key,) for key in [*batch_keys, 103]
    ]
    assert target_df.filter(build_key_range_filter(target_df.limit(0), "key")).isEmpty()


def test_key_range_filter_keeps_all_keys_when_first_key_is_outlier(spark):
    batch_df = create_df(
        spark, [(key,) for key in (-(2**63), *(3**n for n in range(40)))], key="bigint"
    )
    assert collect_multiset(
        batch_df.filter(build_key_range_filter(batch_df, "key"))
    ) == collect_multiset(batch_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_avoids_shuffling_most_unmatched_rows(
    spark, no_broadcasts, table, how
):
    df = spark.range(0, 100_000, 1, 3).selectExpr(
        "id AS _word", "nullif(id div 2, 4) AS key"
    )
    joined_df = sparse_lookup(df, table, "key", how)
    assert joined_df.columns == lookup(df, table, "key", how).columns
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(table, "key", how), *joined_df.columns
    )
    assert count_shuffled_rows(joined_df) < 10_000


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_sparse_lookup_keeps_matches_with_saturated_filter_or_different_key_type(
    spark, no_broadcasts, monkeypatch, table, kind
):
    monkeypatch.setattr(joins, "_MOST_WORDS", 40)
    df = spark.range(-1000, 3000).selectExpr(
        "id", f"CAST(nullif(id, 4) AS {kind}) AS key"
    )
    joined_df = sparse_lookup(df, table, "key")
    assert collect_multiset(joined_df) == collect_multiset(
        df.join(table, "key", "left"), *joined_df.columns
    )
