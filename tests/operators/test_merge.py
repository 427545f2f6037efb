from collections import Counter

import pytest
from pyspark.sql.functions import col, count

from tests.support import collect_multiset, create_df, collect_rows
from tillhouse.operators.merge import (
    find_new_rows,
    add_missing_columns,
    earliest_per_key,
    latest_per_key,
    update_from,
    update_where,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, key="int", value="string")


def test_deduplication_breaks_ties_on_remaining_columns_with_nulls_lowest(spark):
    df = create_df(
        spark,
        [(1, "z", 1), (1, None, 1), (1, None, 2), (1, "a", 2)],
        key="int",
        value="string",
        time="int",
    )
    assert collect_rows(latest_per_key(df, ["key"], ["time"], seen=count("*"))) == [
        (1, "a", 2, 4)
    ]
    assert collect_rows(earliest_per_key(df, ["key"], ["time"])) == [(1, None, 1)]


def test_find_new_rows_uses_null_safe_equality(pairs):
    assert collect_rows(
        find_new_rows(pairs((1, None), (1, "")), pairs((1, None)), ["key", "value"])
    ) == [(1, "")]


def test_update_from_writes_nulls_and_neither_adds_nor_drops_rows(pairs):
    updated_df = update_from(
        pairs((1, "a"), (1, "b"), (2, "c")), pairs((1, None), (3, "d")), "key"
    )
    assert collect_multiset(updated_df) == Counter([(1, None), (1, None), (2, "c")])


def test_update_where_evaluates_expressions_against_original_row(spark):
    df = create_df(spark, [(2, 1), (1, 2), (None, 1)], low="int", high="int")
    swapped_df = update_where(
        df, col("low") > col("high"), {"low": col("high"), "high": col("low")}
    )
    assert collect_rows(swapped_df) == [(1, 2), (1, 2), (None, 1)]


def test_only_missing_columns_are_added(pairs):
    result_df = add_missing_columns(pairs((1, "a")), {"value": "int", "day": "date"})
    assert result_df.dtypes == [("key", "int"), ("value", "string"), ("day", "date")]
    assert collect_rows(result_df) == [(1, "a", None)]
