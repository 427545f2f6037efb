"""Tests for load job reruns, incremental input and rejection of invalid data."""

from collections import Counter

import pyarrow as pa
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
    save,
    query_duckdb_rows,
    staged,
)
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans.loads import archive, customers, dimensions, sales, sources
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import ARCHIVE_SALES, ORDER_LINES, ORDERS, Extracts
from tillhouse.sources.table import SchemaMismatchError


def stored(spark, root):
    catalog = Catalog(spark, root)
    return {
        table.name: collect_multiset(catalog.read(table)) for table in catalog.tables()
    }


@pytest.mark.parametrize(
    "job",
    [
        dimensions.dim_customer_load,
        dimensions.dim_product_load,
        customers.customer_scd2_merge,
        sales.fact_returns_merge,
        sources.staged_line_upsert,
    ],
)
def test_load_is_idempotent(spark, mixed, root, job):
    job(spark, mixed.path, root)
    before = stored(spark, root)
    job(spark, mixed.path, root)
    assert stored(spark, root) == before


def test_date_dimension_reports_uncovered_days_and_can_be_extended(spark, data, root):
    data.add(
        store_orders=[
            order(1, "2032-12-31 23:59:59"),
            order(2, "2033-01-01"),
            order(3, "2033-01-01"),
        ]
    )
    dimensions.dim_date_build(spark, data.path, root)
    assert collect_rows(Catalog(spark, root).read(dimensions.UNCOVERED_DAYS)) == [
        (day("2033-01-01"), 2)
    ]
    assert (
        dimensions.dim_date_build(
            spark, data.path, root, last=day("2033-01-01")
        ).count()
        == 3653 + 1
    )
    assert Catalog(spark, root).read(dimensions.UNCOVERED_DAYS).isEmpty()


def test_late_arriving_members_get_new_surrogate_keys_and_are_valid_from_first_order(
    spark, data, root
):
    def load_dimension(job, entity):
        return sorted(
            collect_rows(
                job(spark, data.path, root),
                f"{entity}_key",
                f"{entity}_id",
                "valid_from",
            )
        )

    loads = [
        (dimensions.dim_product_load, "product"),
        (dimensions.dim_customer_load, "customer"),
    ]
    data.add_shop()
    before = [load_dimension(*load_args) for load_args in loads]
    data.add(
        products=[product(2)],
        customers=[customer(2, signup="2025-05-01")],
        store_orders=[
            order(1, "2025-04-02", 2),
            order(2, "2025-04-01", 2, status="cancelled"),
        ],
        order_lines=[line(1, 1, product_id=2), line(2, 2, product_id=2)],
    )
    for load_args, initial_members in zip(loads, before):
        *existing_members, (_, *new_member) = load_dimension(*load_args)
        assert (existing_members, new_member) == (
            initial_members,
            [2, day("2025-04-01")],
        )


def test_promotion_upsert_preserves_surrogate_keys(spark, tmp_path, root):
    def load_promotions(folder, names):
        promotions = [
            (key, name, "Percent off", None, None, None, True)
            for key, name in names.items()
        ]
        result = dimensions.dim_promotion_load(
            spark, DataFolder(tmp_path / folder).add(promotions=promotions).path, root
        )
        return dict(collect_rows(result, "promotion_name", "promotion_key"))

    before = load_promotions("before", {1: "Spring", 2: "Summer"})
    after = load_promotions("after", {1: "Easter", 3: "Autumn"})
    assert after.pop("Autumn") > max(before.values())
    assert after == {
        "No Promotion": -1,
        "Easter": before["Spring"],
        "Summer": before["Summer"],
    }


def test_out_of_order_update_does_not_overwrite_newer_record(spark, data, root):
    def run_merges():
        customer_cities = collect_rows(
            sources.customer_feed_upsert(spark, data.path, root), "customer_id", "city"
        )
        return dict(customer_cities), dict(
            collect_rows(
                sources.order_status_merge(spark, data.path, root), "order_id", "status"
            )
        )

    data.add(
        customers=[customer(1), customer(2)],
        store_orders=[order(1, "2025-01-01"), order(2, "2025-01-01")],
    )
    data.add(customer_updates=[save(1, 1, "2025-03-01", city="New")])
    data.add(order_updates=[(1, 1, parse_utc("2025-03-01"), "returned")])
    assert run_merges() == ({1: "New", 2: "Ashmere"}, {1: "returned", 2: "completed"})
    data.add(
        customer_updates=[
            save(1 + key, key, "2025-02-01", city="Old") for key in (1, 2)
        ],
        order_updates=[
            (1 + key, key, parse_utc("2025-02-01"), "cancelled") for key in (1, 2)
        ],
    )
    assert run_merges() == ({1: "New", 2: "Old"}, {1: "returned", 2: "cancelled"})


def test_line_upsert_handles_out_of_order_and_overlapping_batches(spark, data, root):
    latest_line = staged(1, quantity=2, received="2025-09-03")
    lines_df = Extracts(
        spark, data.add(staged_sales=[staged(1), staged(1), latest_line]).path
    ).staged_sales
    catalog = Catalog(spark, root)
    for batch_df in (
        lines_df.filter("quantity = 2"),
        lines_df.filter("quantity = 1"),
        lines_df,
    ):
        sources.upsert_lines(catalog, batch_df)
    assert collect_rows(catalog.read(sources.CURRENT_LINES)) == [(*latest_line, 3)]


def test_reversed_return_reinserts_order_lines(spark, data, root):
    def merge_returns():
        return collect_rows(
            sales.fact_returns_merge(spark, data.path, root),
            "order_line_id",
            "action",
            "revenue_delta",
        )

    data.add(
        store_orders=[order(1, "2025-01-05"), order(2, "2025-02-05")],
        order_lines=[line(1, 1), line(2, 2)],
    )
    data.add(order_updates=[(1, 2, parse_utc("2025-03-01"), "returned")])
    assert merge_returns() == [(2, "delete", money("-2.50"))]
    (january_path,) = Catalog(spark, root).paths(sales.SOLD_LINES)
    data.add(order_updates=[(2, 2, parse_utc("2025-03-02"), "completed")])
    assert merge_returns() == [(2, "insert", money("2.50"))]
    assert january_path in Catalog(spark, root).paths(sales.SOLD_LINES)


def test_incremental_extract_resumes_from_stored_watermark(spark, data, root):
    data.add(
        store_orders=[order(1, "2025-01-01"), order(2, "2025-01-02")],
        order_lines=[line(1, 1), line(2, 2)],
    )
    sales.incremental_extract(
        spark, data.path, root, first_mark=parse_utc("2025-01-01")
    )
    assert collect_rows(
        sales.incremental_extract(spark, data.path, root), "order_line_id"
    ) == [(2,)]


def test_archive_jobs_can_be_chained_and_are_idempotent(spark, mixed, root):
    def read_facts():
        return Catalog(spark, root).read(ARCHIVE_SALES)

    [(initial_count,)] = query_duckdb_rows(
        mixed.path, "SELECT count(*) FROM archive_fact_sales"
    )
    archive.fact_schema_backfill(spark, mixed.path, root)
    added = archive.fact_insert_if_absent(spark, mixed.path, root).count()
    removed = archive.fact_duplicate_removal(spark, mixed.path, root).count()
    archive.fact_version_repair(spark, mixed.path, root)
    archive.fact_schema_backfill(spark, mixed.path, root)

    assert (
        len(collect_multiset(read_facts(), "sales_key"))
        == len(collect_multiset(read_facts(), "order_line_id"))
        == initial_count + added - removed
    )
    assert (
        read_facts()
        .filter("date_key = 20250901 AND fiscal_quarter IS DISTINCT FROM 3")
        .isEmpty()
    )
    assert archive.fact_insert_if_absent(spark, mixed.path, root).isEmpty()
    assert archive.fact_version_repair(spark, mixed.path, root).dropna().isEmpty()
    assert read_facts().count() == initial_count + added - removed


def test_order_rejection_cascades_to_order_lines(spark, data, root):
    data.add_shop().add(
        store_orders=[order(1, "2025-01-01"), order(2, "2025-01-01", store_id=99)],
        order_lines=[line(1, 1), line(2, 2), line(3, 1, quantity=0)],
    )
    sources.source_reload(spark, data.path, root)
    catalog = Catalog(spark, root)
    assert collect_rows(catalog.read(ORDER_LINES)) == [line(1, 1)]
    assert collect_rows(
        catalog.read(sources.get_rejects_table(ORDERS)), "broken_constraint"
    ) == [("store_id_exists",)]
    violations = collect_multiset(
        catalog.read(sources.get_rejects_table(ORDER_LINES)), "broken_constraint"
    )
    assert violations == Counter([("order_id_exists",), ("quantity_positive",)])


@pytest.mark.parametrize(
    ("rows", "fault"),
    [
        ({"products": [product(1), product(1)]}, "unique product_id"),
        ({"customers": [customer(1, None)]}, "full_name"),
    ],
)
def test_reload_writes_nothing_on_unique_or_not_null_violation(
    spark, data, root, rows, fault
):
    with pytest.raises(ConstraintViolation, match=fault):
        sources.source_reload(spark, data.add(**rows).path, root)
    assert Catalog(spark, root).tables() == []


def test_reload_raises_on_schema_mismatch(spark, tmp_path, root):
    spark.createDataFrame(pa.table({"customer_id": ["one"]})).write.parquet(
        str(tmp_path / "customers.parquet")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="customer_id is string, expected bigint; full_name is missing",
    ):
        sources.source_reload(spark, str(tmp_path), root)
