"""Tests that incremental runs match a full rebuild and keep write amplification low."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import (
    parse_utc,
    collect_multiset,
    customer,
    line,
    order,
    collect_rows,
    save,
    staged,
    list_table_files,
)
from tillhouse.plans.loads import sales, sources
from tillhouse.plans.quality.staging import dead_letter_capture, dead_letter_replay
from tillhouse.plans.storage.summaries import (
    MONTHLY_REGION,
    summary_incremental_refresh,
)
from tillhouse.sources.catalog import Catalog
from tillhouse.streaming.customers import VERSION_REVISIONS, stream_customer_versions
from tillhouse.warehouse.staging import CLEAN_SALES, DEAD_LETTERS

INITIAL_INPUT = {
    "customers": [customer(2)],
    "customer_updates": [save(1, 1, "2025-03-01", city="New")],
    "store_orders": [order(key, f"2025-0{key}-05") for key in (1, 2, 3)],
    "order_lines": [line(key, key) for key in (1, 2, 3)],
    "order_updates": [
        (1, 2, parse_utc("2025-03-01"), "returned"),
        (2, 6, parse_utc("2025-07-01"), "returned"),
    ],
    "staged_sales": [staged(1), staged(1), staged(2, received="2025-11-02")],
}
INCREMENTAL_INPUT = {
    "customers": [customer(3)],
    "customer_updates": [
        save(2, 1, "2025-02-01", city="Old"),
        save(3, 4, "2025-02-01"),
    ],
    "store_orders": [order(key, f"2025-0{key}-05") for key in (4, 5, 6)],
    "order_lines": [line(key, key) for key in (4, 5, 6)],
    "order_updates": [
        (3, 2, parse_utc("2025-03-02"), "completed"),
        (4, 3, parse_utc("2025-06-01"), "returned"),
        (5, 5, parse_utc("2025-06-01"), "returned"),
    ],
    "staged_sales": [
        staged(1),
        staged(2, quantity=2, received="2025-11-03"),
        staged(3, received="2025-10-01"),
    ],
}
# Maps each feed to a function that builds an update record for the given row's key.
CHANGES = {
    "customer_updates": lambda row: save(
        2**50, row["customer_id"], "2025-12-02", city="Far"
    ),
    "order_updates": lambda row: (
        2**50,
        row["order_id"],
        parse_utc("2026-06-01"),
        "cancelled",
    ),
    "staged_sales": lambda row: staged(row["order_line_id"], received="2026-06-01"),
}


@pytest.mark.parametrize(
    ("job", "table", "later_options"),
    [
        (sources.customer_feed_upsert, sources.CURRENT_CUSTOMERS, {}),
        (sources.order_status_merge, sources.CURRENT_ORDERS, {}),
        (
            sources.staged_line_upsert,
            sources.CURRENT_LINES,
            {"cut": parse_utc("2025-09-15")},
        ),
        (sales.fact_returns_merge, sales.SOLD_LINES, {}),
        (summary_incremental_refresh, MONTHLY_REGION, {}),
    ],
)
def test_incremental_run_matches_full_rebuild_and_rerun_is_noop(
    spark, data, root, job, table, later_options
):
    job(spark, data.add_shop().add(**INITIAL_INPUT).path, root)
    job(spark, data.add(**INCREMENTAL_INPUT).path, root, **later_options)
    job(spark, data.path, f"{root}-fresh")
    incremental_catalog = Catalog(spark, root)
    assert collect_multiset(incremental_catalog.read(table)) == collect_multiset(
        Catalog(spark, f"{root}-fresh").read(table)
    )
    job(spark, data.path, root)
    assert Catalog(spark, root).paths(table) == incremental_catalog.paths(table)


def test_incremental_refresh_does_not_rewrite_unchanged_months(spark, data, root):
    summary_incremental_refresh(spark, data.add_shop().add(**INITIAL_INPUT).path, root)
    january_path, _ = Catalog(spark, root).paths(MONTHLY_REGION)
    months = collect_rows(
        summary_incremental_refresh(spark, data.add(**INCREMENTAL_INPUT).path, root),
        "month",
    )
    assert sorted(month.month for (month,) in months) == [1, 2, 4]
    assert january_path in Catalog(spark, root).paths(MONTHLY_REGION)


def test_repeated_dead_letter_capture_and_replay_loads_each_line_once(
    spark, data, root
):
    recoverable_line = staged(1, ids=(2, 1, 1))
    invalid_line = staged(2, quantity=0)
    data.add_shop().add(
        staged_sales=[recoverable_line, invalid_line],
        customer_updates=[save(1, 2, "2025-08-01")],
    )
    for expected_count, next_batch in [(1, []), (1, [recoverable_line]), (2, [])]:
        dead_letter_capture(spark, data.path, root)
        dead_letter_replay(spark, data.path, root)
        catalog = Catalog(spark, root)
        assert collect_multiset(catalog.read(CLEAN_SALES), "order_line_id") == Counter(
            {(1,): expected_count}
        )
        assert collect_rows(catalog.read(DEAD_LETTERS), "order_line_id") == [(2,)]
        data.add(staged_sales=next_batch)


@pytest.mark.parametrize(
    ("job", "table", "inputs"),
    [
        (stream_customer_versions, VERSION_REVISIONS, ["customer_updates"]),
        (
            sources.order_status_merge,
            sources.CURRENT_ORDERS,
            ["store_orders", "order_updates"],
        ),
        (sources.staged_line_upsert, sources.CURRENT_LINES, ["staged_sales"]),
    ],
)
def test_single_row_batch_writes_small_fraction_of_table(
    spark, sample_dir, data, root, job, table, inputs
):
    def count_rows_by_file():
        return {
            file: pq.read_metadata(file).num_rows
            for file in list_table_files(spark, root, table)
        }

    for name in inputs:
        data.add_file(name, pq.read_table(f"{sample_dir('sf0.1')}/{name}.parquet"))
    job(spark, data.path, root)
    before = count_rows_by_file()
    (sample_row,), feed = data.table(inputs[0])[5000:5001].to_pylist(), inputs[-1]
    job(spark, data.add(**{feed: [CHANGES[feed](sample_row)]}).path, root)
    assert (
        0
        < sum(
            row_count
            for file, row_count in count_rows_by_file().items()
            if file not in before
        )
        < 0.05 * sum(before.values())
    )
