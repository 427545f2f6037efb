"""Tests that jobs with equivalent SQL match its result and use a scalable physical plan."""

import inspect
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillhouse.jobs import get_all_jobs, get_equivalent_sql

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
JOBS = get_all_jobs()
BATCH_JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if not name.startswith("stream_")
    and (get_equivalent_sql(job) or get_equivalent_sql(job, without_keys=True))
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", BATCH_JOBS_WITH_SQL)
def test_result_matches_sql(spark, mixed, written_plans, name):
    result_df = JOBS[name](spark, mixed.path)
    assert_matches_sql(result_df, JOBS[name], mixed.path)
    plans = "".join([*written_plans, get_physical_plan(result_df)])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []


@pytest.mark.parametrize(
    "name",
    [
        "fact_version_repair",
        "orders_with_customer_at_sale",
        "price_drift_by_product",
        "star_revenue",
    ],
)
def test_result_matches_sql_with_broadcast_disabled(spark, mixed, no_broadcasts, name):
    assert_matches_sql(JOBS[name](spark, mixed.path), JOBS[name], mixed.path)


@pytest.mark.parametrize(
    "name",
    [
        "basket_size_distribution",
        "check_not_null",
        "customer_key_assignment",
        "dashboard_refresh_after_load",
        "fact_totals",
        "frequent_product_sets",
        "freshness_alert",
        "orders_with_customer_at_sale",
        "quality_report",
        "sales_report_pack",
        "sorted_copy_lookups",
        "staged_line_upsert",
        "store_calendar_trend",
        "summary_incremental_refresh",
        "warehouse_initial_load",
    ],
)
def test_result_matches_sql_on_empty_tables(spark, data, name):
    assert_matches_sql(JOBS[name](spark, data.path), JOBS[name], data.path)


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_is_documented_and_requires_only_spark_and_data_dir(job):
    required = [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
    assert required == ["spark", "data_dir"]
    assert inspect.getdoc(job)
    assert f"`{job.__name__}`" in README
