"""Tests for the nightly pipeline and its incremental backfill."""

import pytest

from tests.support import (
    parse_utc,
    collect_multiset,
    day,
    line,
    money,
    order,
    product,
    collect_rows,
    save,
    query_duckdb_rows,
    staged,
)
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans.loads.nightly import ALERTS, nightly_end_to_end
from tillhouse.plans.loads.replay import warehouse_nightly_replay
from tillhouse.plans.quality.monitoring import recent_runs
from tillhouse.plans.storage.summaries import DAILY_CATEGORY
from tillhouse.sources.catalog import Catalog
from tillhouse.warehouse.model import DIM_CUSTOMER, FACT_SALES, QUARANTINE
from tillhouse.warehouse.staging import CLEAN_SALES
from tillhouse.warehouse.star import StarSchema


def test_nightly_pipeline_can_be_rerun_after_quality_gate_failure(spark, data, root):
    def snapshot_tables():
        return [
            collect_multiset(Catalog(spark, root).read(table))
            for table in (DIM_CUSTOMER, FACT_SALES, CLEAN_SALES)
        ]

    data.add_shop().add(
        customer_updates=[save(1, 1, "2025-03-01 18:00", segment="Premium")],
        store_orders=[order(1, "2025-03-01 09:00")],
        order_lines=[line(1, 1, "2.49")],
        staged_sales=[staged(1), staged(2, quantity=0)],
    )
    with pytest.raises(ConstraintViolation, match="amount_consistency"):
        nightly_end_to_end(spark, data.path, root, gate=True)
    assert not Catalog(spark, root).exists(DAILY_CATEGORY)
    before = snapshot_tables()

    assert collect_rows(nightly_end_to_end(spark, data.path, root)) == [
        (2025, 3, "North", "Premium", money("2.49"), 1)
    ]
    assert snapshot_tables() == before
    catalog = Catalog(spark, root)
    assert collect_rows(catalog.read(DAILY_CATEGORY)) == [
        (day("2025-03-01"), 1, "Alder Quay", "Dairy", 1, money("2.49"))
    ]
    assert dict(collect_rows(catalog.read(ALERTS))) == {
        "freshness": False,
        "reject_rate": True,
    }
    steps = collect_rows(
        recent_runs(spark, data.path, warehouse=root, count=4), "step_name", "status"
    )
    assert steps[::-1] == [
        (step, "success")
        for step in (
            "load_fact_sales",
            "validate_staging",
            "check_quality",
            "refresh_summary",
        )
    ]


def test_resumed_backfill_matches_single_run(spark, data, tmp_path):
    data.add_shop().add(
        store_orders=[
            order(1, "2025-02-10"),
            order(2, "2025-02-11", status="pending"),
            order(3, "2025-02-12"),
            order(4, "2025-01-13", recorded="2025-03-01 12:00"),
            order(5, "2025-03-05", recorded="2025-02-14"),
            order(6, "2025-03-01 08:00", customer_id=2),
        ],
        order_lines=[*(line(key, key) for key in range(1, 7)), line(7, 3, quantity=0)],
        customer_updates=[
            save(1, 2, "2025-03-01 09:00", segment="Loyalty"),
            save(2, 1, "2025-03-04", segment="Premium"),
        ],
        order_updates=[
            (1, 1, parse_utc("2025-03-01 10:00"), "returned"),
            (2, 2, parse_utc("2025-03-03"), "completed"),
        ],
        staged_sales=[
            staged(
                7, order_id=3, quantity=2, amount="5.00", received="2025-03-01 11:00"
            ),
            staged(7, order_id=3, quantity=None, received="2025-03-03"),
        ],
    )
    expected = [
        (2, "Standard", money("2.50")),
        (3, "Standard", money("2.50")),
        (4, "Standard", money("2.50")),
        (5, "Premium", money("2.50")),
        (6, "Loyalty", money("2.50")),
        (7, "Standard", money("5.00")),
    ]

    def replay(warehouse_name, *dates):
        date_options = dict(
            zip(("first_night", "last_night", "catch_up_to"), map(day, dates))
        )
        return collect_rows(
            warehouse_nightly_replay(
                spark, data.path, str(tmp_path / warehouse_name), **date_options
            ),
            "night",
            "fact_rows",
        )

    assert replay("stepwise", "2025-03-01", "2025-03-01", "2025-03-01") == [
        (day("2025-03-01"), 3)
    ]
    resumed = replay("stepwise", "2025-03-01", "2025-03-02", "2025-03-05")
    assert resumed == [
        (day("2025-03-01"), 3),
        (day("2025-03-02"), 5),
        (day("2025-03-05"), 6),
    ]
    replay("at_once", "2025-03-05", "2025-03-05", "2025-03-05")

    for warehouse_name in ("stepwise", "at_once"):
        star = StarSchema.open(spark, data.path, str(tmp_path / warehouse_name))
        facts_df = star.describe(star.facts, customer=["segment"])
        assert (
            sorted(collect_rows(facts_df, "order_line_id", "segment", "line_amount"))
            == expected
        )
        assert star.read(QUARANTINE).isEmpty()

    data.add(order_updates=[(3, 2, parse_utc("2025-03-05 10:00"), "returned")])
    assert replay("at_once", "2025-03-06", "2025-03-06", "2025-03-06")[-1] == (
        day("2025-03-06"),
        5,
    )


def test_late_arriving_rows_are_applied_without_orphaning_facts(spark, data, root):
    def replay(warehouse_path, run_date):
        runs_df = warehouse_nightly_replay(
            spark,
            data.path,
            warehouse_path,
            first_night=day(run_date),
            last_night=day(run_date),
        )
        star = StarSchema.open(spark, data.path, warehouse_path)
        facts = sorted(
            collect_rows(
                star.describe(star.facts, customer=["segment"]),
                "order_line_id",
                "segment",
                "quantity",
            )
        )
        assert len(facts) == star.facts.count()
        return (
            facts,
            collect_multiset(star.customers.drop("customer_key")),
            collect_rows(runs_df, "night", "facts_written"),
        )

    data.add_shop().add(
        customer_updates=[save(1, 1, "2025-03-10", segment="Premium")],
        store_orders=[
            order(key, f"2025-{month_day}")
            for key, month_day in enumerate(
                ["01-20", "03-01", "03-07", "03-12", "02-01"]
            )
        ],
        order_lines=[*(line(key, key) for key in range(5)), line(5, 0, product_id=2)],
    )
    replay(root, "2025-03-15")
    january_path = Catalog(spark, root).paths(FACT_SALES)[0]
    data.add(
        customer_updates=[save(2, 1, "2025-03-05", segment="Premium")],
        order_updates=[(1, 1, parse_utc("2025-03-06"), "returned")],
        staged_sales=[staged(4, order_id=4, quantity=3, received="2025-02-02")],
        products=[product(2)],
    )
    facts, versions, runs = replay(root, "2025-03-16")
    assert facts == [
        (0, "Standard", 1),
        (2, "Premium", 1),
        (3, "Premium", 1),
        (4, "Standard", 3),
        (5, "Standard", 1),
    ]
    assert (facts, versions) == replay(f"{root}-fresh", "2025-03-16")[:2]
    assert runs[-1] == (day("2025-03-16"), 4) and january_path in Catalog(
        spark, root
    ).paths(FACT_SALES)
    assert replay(root, "2025-03-16")[2] == runs

    data.add(
        order_updates=[(2, 3, parse_utc("2025-03-13"), "returned")],
        order_update_arrivals=[(2, parse_utc("2027-05-01"))],
    )
    facts, _, runs = replay(root, "2025-03-16")
    assert [key for key, *_ in facts] == [0, 2, 4, 5] and runs[-1] == (
        day("2027-05-02"),
        0,
    )


def test_final_backfill_totals_reconcile_with_corrected_source(spark, mixed):
    query = """
        WITH people AS (FROM customer_updates UNION ALL BY NAME FROM customers),
        tills AS (
            SELECT DISTINCT ON (order_id, order_line_id) order_id, order_line_id, product_id, quantity, line_amount
            FROM staged_sales SEMI JOIN people USING (customer_id) SEMI JOIN products USING (product_id)
                SEMI JOIN stores USING (store_id) SEMI JOIN order_lines USING (order_id, order_line_id)
            WHERE quantity > 0 AND unit_price >= 0 AND line_amount >= 0
            ORDER BY received_at DESC, product_id DESC, quantity DESC, line_amount DESC
        ),
        lines AS (FROM tills UNION ALL BY NAME FROM order_lines ANTI JOIN tills USING (order_line_id)),
        changes AS (SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY changed_at DESC, update_id DESC)
        SELECT count(*), sum(line_amount)
        FROM lines JOIN store_orders o USING (order_id) LEFT JOIN changes c USING (order_id)
            JOIN products USING (product_id) JOIN stores USING (store_id)
        WHERE ifnull(c.status, o.status) = 'completed' AND quantity > 0 AND unit_price >= 0 AND line_amount >= 0
            AND year(order_ts AT TIME ZONE 'UTC') BETWEEN 2023 AND 2032
            AND EXISTS (
                FROM people p WHERE p.customer_id = o.customer_id AND (p.changed_at IS NULL
                    OR (p.changed_at AT TIME ZONE 'UTC')::DATE <= (order_ts AT TIME ZONE 'UTC')::DATE)
            )"""
    date_options = {
        "first_night": day("2025-07-01"),
        "last_night": day("2025-07-01"),
        "catch_up_to": day("2027-01-01"),
    }
    totals = collect_rows(
        warehouse_nightly_replay(spark, mixed.path, **date_options),
        "fact_rows",
        "fact_revenue",
    )
    assert totals[1:] == query_duckdb_rows(mixed.path, query)
