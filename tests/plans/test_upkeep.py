"""Tests for post-load jobs: sorted facts, dashboards, corrections, restarts and reconciliation."""

from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest

from tests.support import (
    parse_utc,
    collect_multiset,
    day,
    line,
    money,
    order,
    collect_rows,
    save,
    list_table_files,
)
from tillhouse.plans.loads import dashboard
from tillhouse.plans.loads.corrections import (
    StoreCorrection,
    warehouse_attribute_correction,
)
from tillhouse.plans.loads.runs import (
    load_reconciliation,
    warehouse_load_restart,
    warehouse_sorted_facts,
)
from tillhouse.sources.catalog import Catalog
from tillhouse.warehouse.audit import AUDIT
from tillhouse.warehouse.marks import read_watermark
from tillhouse.warehouse.model import DIM_CUSTOMER, FACT_SALES


def get_table_paths(spark, root):
    catalog = Catalog(spark, root)
    return {table.name: catalog.paths(table) for table in catalog.tables()}


def test_fact_files_are_sorted_and_non_overlapping_per_run(
    spark, mixed, root, no_broadcasts
):
    warehouse_sorted_facts(spark, mixed.path, root)
    files = list_table_files(spark, root, FACT_SALES)
    runs = [
        list(run_files)
        for _, run_files in groupby(files, key=lambda file: file.parents[1])
    ]
    assert len(runs) == 2 and len(files) > len({file.parent for file in files})
    for run_files in runs:
        tables = (
            pq.read_table(file, columns=["date_key", "store_key"]) for file in run_files
        )
        keys = [tuple(row.values()) for table in tables for row in table.to_pylist()]
        assert all(prev_key <= next_key for prev_key, next_key in pairwise(keys))
    warehouse_sorted_facts(spark, mixed.path, root)
    assert list_table_files(spark, root, FACT_SALES) == files


def test_dashboard_refresh_recovers_from_failure_and_updates_only_affected_days(
    spark, data, root, monkeypatch
):
    def run_refresh(run_date):
        summary_df = dashboard.dashboard_refresh_after_load(
            spark, data.path, root, run_days=[day(run_date)]
        )
        return {
            str(row.day): (row.units, str(row.refreshed_on))
            for row in summary_df.collect()
        }

    def get_summary_paths():
        catalog = Catalog(spark, root)
        return catalog.paths(dashboard.DASHBOARD_CATEGORIES) + catalog.paths(
            dashboard.DASHBOARD_PRODUCTS
        )

    def fail_on_clear(catalog, table):
        raise ConnectionError

    order_dates = {1: "2025-01-10", 2: "2025-02-01", 3: "2025-02-02", 4: "2025-02-02"}
    data.add_shop().add(
        store_orders=[
            order(key, time, recorded="2025-02-04" if key == 4 else None)
            for key, time in order_dates.items()
        ],
        order_lines=[line(key, key) for key in order_dates],
    )
    assert run_refresh("2025-02-03") == dict.fromkeys(
        order_dates.values(), (1, "2025-02-03")
    )
    initial_paths = get_summary_paths()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Catalog, "clear", fail_on_clear)
        run_refresh("2025-02-05")
    assert get_summary_paths() == initial_paths

    assert run_refresh("2025-02-06") == {
        **dict.fromkeys(order_dates.values(), (1, "2025-02-03")),
        "2025-02-02": (2, "2025-02-05"),
    }
    recovered_paths = get_summary_paths()
    assert [path[-6:] for path in initial_paths if path in recovered_paths] == [
        "202501",
        "202501",
    ]
    run_refresh("2025-02-07")
    assert get_summary_paths() == recovered_paths


def test_attribute_correction_preserves_versions_and_facts_and_is_idempotent(
    spark, data, root
):
    def get_versions():
        return collect_multiset(
            Catalog(spark, root).read(DIM_CUSTOMER).drop("full_name", "email")
        )

    data.add_shop().add(store_orders=[order(1, "2025-01-01")], order_lines=[line(1, 1)])
    data.add(
        customer_updates=[
            save(1, 1, "2025-03-01", email="ada@post.example", segment="Premium")
        ]
    )
    warehouse_attribute_correction(spark, data.path, root)
    initial_versions = get_versions()
    fact_paths = get_table_paths(spark, root)[FACT_SALES.name]

    data.add(
        customer_updates=[
            save(2, 1, "2025-04-01", name="Ada Lane", city="Far"),
            save(3, 9, "2025-04-01"),
        ]
    )
    store_corrections = [StoreCorrection.parse("1,Quay, East Side,East")]
    assert collect_rows(
        warehouse_attribute_correction(spark, data.path, root, stores=store_corrections)
    ) == [
        (
            1,
            "Ashmere",
            "Standard",
            1,
            "Ada Lane",
            None,
            "Quay, East Side",
            "East",
            1,
            money("2.50"),
        )
    ]
    corrected_paths = get_table_paths(spark, root)
    assert (get_versions(), corrected_paths[FACT_SALES.name]) == (
        initial_versions,
        fact_paths,
    )
    warehouse_attribute_correction(spark, data.path, root, stores=store_corrections)
    assert get_table_paths(spark, root) == corrected_paths


def test_load_restart_audits_failure_and_advances_watermark_to_latest_sale(
    spark, data, root
):
    data.add_shop().add(store_orders=[order(1, "2025-01-01"), order(2, "2025-08-01")])
    data.add(order_lines=[line(1, 1), line(2, 2)])
    warehouse_load_restart(spark, data.path, root)
    catalog = Catalog(spark, root)
    assert sorted(collect_rows(catalog.read(AUDIT), "run_id", "status")) == [
        (1, "success"),
        (2, "failed"),
        (3, "success"),
    ]
    assert read_watermark(catalog, FACT_SALES) == parse_utc("2025-08-01")


def test_reconciliation_flags_sales_outside_calendar_or_behind_watermark(
    spark, data, root
):
    def reconcile():
        return dict(
            collect_rows(
                load_reconciliation(spark, data.path, root), "sale_month", "outcome"
            )
        )

    data.add_shop().add(store_orders=[order(1, "1900-01-01"), order(2, "2025-08-01")])
    data.add(order_lines=[line(1, 1), line(2, 2)])
    assert reconcile() == {190001: "outside_calendar", 202508: "loaded"}
    data.add(store_orders=[order(3, "2025-07-01")], order_lines=[line(3, 3)])
    assert reconcile() == {
        190001: "outside_calendar",
        202507: "unaccounted",
        202508: "loaded",
    }
