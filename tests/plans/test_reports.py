"""Tests for report behaviour not covered by SQL comparisons: sort order, options, error bounds and physical plans."""

import re
from bisect import bisect_left, bisect_right

import pytest

from tests.support import get_physical_plan, collect_rows, query_duckdb_rows
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans.quality.constraints import quality_report
from tillhouse.plans.quality.profiles import JOIN_COLUMNS, approx_hot_join_keys
from tillhouse.plans.sales.baskets import QUANTILES, approx_order_value_quantiles
from tillhouse.plans.sales.customers import (
    customers_without_orders,
    top_customers_per_store,
)
from tillhouse.plans.sales.orders import (
    customer_orders,
    largest_orders,
    orders_with_store,
    store_period_orders,
)
from tillhouse.plans.sales.revenue import (
    daily_revenue_trend,
    monthly_growth,
    region_month_revenue,
    region_revenue,
)
from tillhouse.plans.storage.summaries import (
    approx_distinct_summary,
    monthly_region_summary,
)
from tillhouse.runtime.session import session_settings


@pytest.mark.parametrize(
    ("job", "columns", "descending"),
    [
        (region_revenue, ["revenue"], True),
        (daily_revenue_trend, ["day"], False),
        (monthly_growth, ["month"], False),
        (monthly_region_summary, ["month", "region"], False),
        (largest_orders, ["order_rank"], False),
        (top_customers_per_store, ["store_name", "rank_in_store"], False),
        (customers_without_orders, ["signup_date"], False),
        (quality_report, ["failed"], True),
    ],
)
def test_report_is_sorted(spark, mixed, job, columns, descending):
    sort_keys = collect_rows(job(spark, mixed.path), *columns)
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_preview_returns_requested_row_count(spark, mixed):
    assert orders_with_store(spark, mixed.path, preview=10).count() == 10


def test_quality_gate_passes_valid_data_and_raises_on_violations(spark, data, mixed):
    quality_report(spark, data.path, gate=True)
    with pytest.raises(ConstraintViolation) as exc_info:
        quality_report(spark, mixed.path, gate=True)
    assert len(exc_info.value.failures) == 4


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = """SELECT store_id, list(value ORDER BY value) FROM (
        SELECT store_id, order_id, sum(line_amount) AS value FROM store_orders JOIN order_lines USING (order_id)
        WHERE status = 'completed' GROUP BY ALL) GROUP BY ALL"""
    values_by_store = dict(query_duckdb_rows(folder, query))
    for store_id, order_count, *estimates in collect_rows(
        approx_order_value_quantiles(spark, folder)
    ):
        values = values_by_store.pop(store_id)
        assert order_count == len(values)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / order_count - 0.001
                <= quantile
                <= upper_rank / order_count + 0.001
            )
    assert values_by_store == {}


def test_approx_distinct_buyer_counts_are_within_tolerance_for_every_period(
    spark, folder
):
    query = """SELECT region, period, count(*), count(DISTINCT customer_id) FROM (
        SELECT *, strftime(order_ts AT TIME ZONE 'UTC', '%Y-%m') AS month, unnest([month, month[:4], 'all']) AS period
        FROM store_orders JOIN stores USING (store_id) WHERE status = 'completed') GROUP BY ALL"""
    exact = sorted(query_duckdb_rows(folder, query))
    estimated = sorted(collect_rows(approx_distinct_summary(spark, folder)))
    assert estimated == [(*row[:3], pytest.approx(row[3], rel=0.03)) for row in exact]


def test_all_hot_join_keys_are_reported_with_counts_within_tolerance(spark, folder):
    query = " UNION ALL ".join(
        f"SELECT '{table.name}.{key}', {key}, count(*), (sum(count(*)) OVER ())::BIGINT FROM {table.name} GROUP BY 2"
        for table, keys in JOIN_COLUMNS
        for key in keys
    )
    exact = {row[:2]: row[2:] for row in query_duckdb_rows(folder, query)}
    estimated = {
        row[:2]: row[2:] for row in collect_rows(approx_hot_join_keys(spark, folder))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        assert exact[key] == (pytest.approx(estimate, abs=0.0005 * total), total)
        assert estimate >= 0.0075 * total


def test_lookups_use_predicate_pushdown_and_column_pruning(spark, mixed):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(customer_id,42)" in get_physical_plan(
            customer_orders(spark, mixed.path)
        )
        plan = get_physical_plan(store_period_orders(spark, mixed.path))
    assert re.search(
        r"EqualTo\(store_id,3\), GreaterThanOrEqual\(order_ts,.*LessThan\(order_ts,",
        plan,
    )
    assert "ReadSchema: struct<store_id:bigint,order_ts:timestamp>" in plan


def test_orders_and_preaggregated_lines_are_each_shuffled_once(spark, mixed):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(region_month_revenue(spark, mixed.path))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == [
        "region",
        "order_id",
        "order_id",
    ]
    assert re.search(r"keys=\[order_id.*partial_sum\(.*line_amount", plan)


def test_top_customers_applies_partial_window_group_limit_before_shuffle(spark, mixed):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(top_customers_per_store(spark, mixed.path)),
    )
