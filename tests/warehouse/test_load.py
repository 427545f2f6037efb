"""Tests for the warehouse load, using a dataset small enough to verify by hand."""

import re
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import (
    DataFolder,
    parse_utc,
    collect_multiset,
    customer,
    day,
    line,
    money,
    order,
    product,
    collect_rows,
    list_table_files,
)
from tillhouse.functions.dates import OPEN_END
from tillhouse.operators.temporal import attach_version
from tillhouse.plans.quality.constraints import quality_report
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.audit import AUDIT
from tillhouse.warehouse.load import RUN_LOG, load_warehouse
from tillhouse.warehouse.marks import ETL_CONTROL, read_watermark
from tillhouse.warehouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_PROMOTION,
    FACT_SALES,
    QUARANTINE,
)
from tillhouse.warehouse.star import StarSchema

MAY = parse_utc("2025-05-01")
JUNE = parse_utc("2025-06-01")

SALES_UNTIL_MAY = {
    "stores": [(1, "Alder Quay", "North")],
    "store_orders": [
        order(1, "2025-01-15 12:00", status="cancelled"),
        order(2, "2025-02-01", customer_id=2),
        order(3, "2025-04-10 08:00"),
        order(4, "2025-04-30"),
    ],
    "order_lines": [line(1, 1), line(2, 2), line(3, 3), line(4, 3, product_id=99)],
}


def create_may_extracts(spark, path):
    customers = [
        customer(1, signup="2024-12-01"),
        customer(2, "Bo", signup="2025-03-01"),
    ]
    folder = DataFolder(path / "may").add(
        **SALES_UNTIL_MAY, customers=customers, products=[product(1), product(2)]
    )
    return Extracts(spark, folder.path)


def create_june_extracts(spark, path):
    """Create extracts where Ada is now Premium, Bo has an email, milk costs more and order 7 arrives late."""
    customers = [
        customer(1, "Ada Lane", segment="Premium"),
        customer(2, "Bo", "bo@post.example"),
    ]
    folder = DataFolder(path / "june").add(
        **SALES_UNTIL_MAY, customers=customers, products=[product(1, "3.00")]
    )
    folder.add(
        store_orders=[
            order(5, "2025-05-31 23:59:59"),
            order(6, "2025-06-01"),
            order(7, "2025-04-10 08:00"),
        ],
        order_lines=[
            line(5, 5),
            line(6, 6, "3.00"),
            line(7, 7),
            line(8, 6, quantity=0),
        ],
    )
    return Extracts(spark, folder.path)


def get_segments_at_sale(catalog):
    star = StarSchema(catalog)
    return sorted(
        collect_rows(
            star.describe(star.facts, customer=["segment"]), "order_line_id", "segment"
        )
    )


SEGMENTS_IN_JUNE = [(2, "Standard"), (3, "Standard"), (5, "Standard"), (6, "Premium")]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a shared warehouse catalog after the May and June loads. Tests must not load more data into it."""
    path = tmp_path_factory.mktemp("shop")
    catalog = Catalog(spark, str(path / "warehouse"))
    load_warehouse(catalog, create_may_extracts(spark, path), MAY)
    load_warehouse(catalog, create_june_extracts(spark, path), JUNE)
    return catalog


def test_only_tracked_changes_create_scd2_version_and_update_contact_details(loaded):
    columns = (
        "customer_id",
        "full_name",
        "email",
        "segment",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert set(collect_rows(loaded.read(DIM_CUSTOMER), *columns)) == {
        (1, "Ada Lane", None, "Standard", day("2024-12-01"), day("2025-06-01"), False),
        (1, "Ada Lane", None, "Premium", day("2025-06-01"), OPEN_END, True),
        (2, "Bo", None, "Standard", day("2025-02-01"), OPEN_END, True),
    }


def test_products_are_insert_only_and_valid_from_first_order_of_any_status(loaded):
    assert set(
        collect_rows(loaded.read(DIM_PRODUCT), "product_id", "unit_price", "valid_from")
    ) == {
        (1, money("2.50"), day("2025-01-15")),
        (2, money("2.50"), day("2025-05-01")),
    }


def test_facts_reference_point_in_time_version_and_default_promotion(loaded):
    assert get_segments_at_sale(loaded) == SEGMENTS_IN_JUNE
    joined_df = loaded.read(FACT_SALES).join(
        loaded.read(DIM_PROMOTION), "promotion_key"
    )
    assert collect_multiset(joined_df, "promotion_key", "promotion_name") == {
        (-1, "No Promotion"): 4
    }


def test_invalid_lines_are_quarantined_with_reason(loaded):
    quarantined = collect_rows(loaded.read(QUARANTINE), "order_line_id", "reason")
    assert sorted(quarantined) == [(4, "unknown_product"), (8, "quantity_not_positive")]


def test_runs_are_audited_and_logged_and_watermark_ignores_orders_without_lines(loaded):
    audit_rows = collect_rows(
        loaded.read(AUDIT),
        "run_id",
        "status",
        "rows_read",
        "rows_loaded",
        "rows_rejected",
    )
    assert sorted(audit_rows) == [(1, "success", 3, 2, 1), (2, "success", 3, 2, 1)]
    log_rows = collect_rows(
        loaded.read(RUN_LOG), "run_id", "rows_loaded", "fact_revenue", "high_water_mark"
    )
    assert sorted(log_rows) == [
        (1, 2, money("5.00"), parse_utc("2025-04-10 08:00")),
        (2, 4, money("10.50"), JUNE),
    ]


def test_quality_report_detects_stale_price(spark, data, loaded):
    report = collect_rows(quality_report(spark, data.path, warehouse=loaded.root))
    assert report[0] == ("fact_sales.amount_consistency", 1, "FAIL")
    assert [status for *_, status in report[1:]] == ["PASS"] * 3


def test_load_rejects_run_time_before_previous_load(spark, data, loaded):
    with pytest.raises(ValueError, match="already at"):
        load_warehouse(loaded, Extracts(spark, data.path), MAY)


def test_initial_load_scans_order_lines_once_across_writes(
    spark, tmp_path, root, written_plans
):
    load_warehouse(Catalog(spark, root), create_may_extracts(spark, tmp_path), MAY)
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*order_id#\d+L,product_id#",
                "".join(written_plans),
            )
        )
        == 1
    )


def test_incremental_load_reads_only_affected_partitions_and_versions(
    spark, data, root, monkeypatch
):
    def spy_attach_version(df, versions_df, **kwargs):
        lookup_ids.extend(collect_rows(versions_df, "customer_id"))
        return attach_version(df, versions_df, **kwargs)

    data.add_shop().add(
        customers=[customer(2)],
        store_orders=[order(1, "2025-01-15")],
        order_lines=[line(1, 1)],
    )
    load_warehouse(Catalog(spark, root), Extracts(spark, data.path), MAY)
    # Corrupt the January fact files so that any attempt to read them fails.
    for file in list_table_files(spark, root, FACT_SALES):
        file.write_bytes(b"not Parquet")
    audit_files = list_table_files(spark, root, AUDIT)
    lookup_ids = []
    monkeypatch.setattr("tillhouse.warehouse.facts.attach_version", spy_attach_version)

    data.add(
        store_orders=[order(2, "2025-05-15", customer_id=2)], order_lines=[line(2, 2)]
    )
    load_warehouse(Catalog(spark, root), Extracts(spark, data.path), JUNE)
    assert (
        collect_rows(Catalog(spark, root).read(FACT_SALES, ["202505"]), "order_line_id")
        == lookup_ids
        == [(2,)]
    )
    assert {*audit_files} < {*list_table_files(spark, root, AUDIT)}


def test_load_is_restartable_and_idempotent_after_failure_at_any_write(
    spark, tmp_path, root
):
    def get_table_paths():
        catalog = Catalog(spark, root)
        return {
            table.name: catalog.paths(table)
            for table in catalog.tables()
            if table.name not in log_tables
        }

    def fail_after(target_table):
        def hook(table):
            if table is target_table:
                raise ConnectionError(table.name)

        return hook

    log_tables = AUDIT.name, RUN_LOG.name
    load_warehouse(Catalog(spark, root), create_may_extracts(spark, tmp_path), MAY)
    june_extracts = create_june_extracts(spark, tmp_path)
    may_paths = get_table_paths()
    may_keys = set(
        collect_rows(
            Catalog(spark, root).read(DIM_CUSTOMER),
            "customer_key",
            "customer_id",
            "valid_from",
        )
    )
    failure_points = [DIM_CUSTOMER, FACT_SALES, ETL_CONTROL, RUN_LOG]
    for table in failure_points:
        with pytest.raises(ConnectionError, match=table.name):
            load_warehouse(
                Catalog(spark, root, after_write=fail_after(table)), june_extracts, JUNE
            )
        assert get_table_paths() == may_paths

    catalog = Catalog(spark, root)
    load_warehouse(catalog, june_extracts, JUNE)
    assert get_segments_at_sale(catalog) == SEGMENTS_IN_JUNE
    assert may_keys < set(
        collect_rows(
            catalog.read(DIM_CUSTOMER), "customer_key", "customer_id", "valid_from"
        )
    )

    june_paths = get_table_paths()
    load_warehouse(catalog, june_extracts, JUNE)
    assert get_table_paths() == june_paths
    assert collect_multiset(catalog.read(AUDIT), "status") == {
        ("success",): 3,
        ("failed",): len(failure_points),
    }

    load_warehouse(catalog, june_extracts, JUNE, lookback=timedelta(days=365))
    assert collect_multiset(
        catalog.read(FACT_SALES), "order_line_id", "recovered"
    ) == Counter([(2, False), (3, False), (5, False), (6, False), (7, True)])
    assert catalog.read(QUARANTINE).count() == 2
    assert read_watermark(catalog, FACT_SALES) == JUNE
