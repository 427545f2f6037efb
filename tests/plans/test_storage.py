"""Tests for the files written by summary, layout and export jobs."""

import csv
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name

from tests.support import (
    collect_multiset,
    customer,
    day,
    line,
    money,
    order,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
    list_table_files,
)
from tillhouse.plans.sales.orders import customer_orders, store_period_orders
from tillhouse.plans.storage import exports
from tillhouse.plans.storage.layouts import write_partitioned_copy
from tillhouse.plans.storage.lookups import sorted_copy_lookups
from tillhouse.plans.storage.summaries import (
    MONTHLY_REGION,
    refresh_monthly_summary,
    refresh_months,
)
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.copies import LINE_COPIES, ORDER_COPIES


def test_month_refresh_preserves_other_partitions_and_drops_empty_groups(
    spark, data, root
):
    data.add_shop().add(store_orders=[order(1, "2025-01-31"), order(2, "2025-02-01")])
    data.add(order_lines=[line(1, 1), line(2, 2)])
    extracts = Extracts(spark, data.path)
    catalog = Catalog(spark, root)
    january_path, _ = refresh_monthly_summary(catalog, extracts).folders

    refresh_months(
        catalog,
        extracts.replacing(orders=extracts.orders.replace("completed", "returned")),
        [day("2025-02-01")],
    )
    assert catalog.paths(MONTHLY_REGION) == [january_path]
    assert collect_rows(catalog.read(MONTHLY_REGION)) == [
        ("North", day("2025-01-01"), money("2.50"), 1)
    ]


def test_partitioned_copy_preserves_rows_splits_skewed_partition_and_supports_pruning(
    spark, mixed, root, no_broadcasts
):
    facts_df = Extracts(spark, mixed.path).archive_sales
    partitioned_df = write_partitioned_copy(Catalog(spark, root), facts_df, "quantity")
    assert collect_multiset(partitioned_df) == collect_multiset(facts_df)
    assert (
        max(collect_multiset(partitioned_df, input_file_name()).values())
        < facts_df.count() / 5
        < facts_df.filter("quantity = 1").count()
    )
    assert "PartitionFilters: [isnotnull(quantity" in get_physical_plan(
        partitioned_df.filter("quantity = 2")
    )


def test_sorted_copies_are_globally_ordered_and_have_min_max_statistics(
    spark, mixed, root, no_broadcasts
):
    sorted_copy_lookups(spark, mixed.path, root)
    for table in ORDER_COPIES + LINE_COPIES:
        files, sort_keys = list_table_files(spark, root, table), list(table.sort_by)
        rows = [
            tuple(row.values())
            for file in files
            for row in pq.read_table(file, columns=sort_keys).to_pylist()
        ]
        assert len(files) > 1
        assert (
            len(rows)
            == mixed.table(
                "store_orders" if table in ORDER_COPIES else "order_lines"
            ).num_rows
        )
        assert all(previous <= current for previous, current in pairwise(rows))
        footer = pq.read_metadata(files[0])
        assert all(
            footer.row_group(0)
            .column(footer.schema.names.index(key))
            .statistics.has_min_max
            for key in sort_keys
        )


def test_sorted_copy_lookups_return_same_results_and_scan_fewer_rows(
    spark, data, root, no_broadcasts
):
    keys = [key * 37 % 800 for key in range(800)]
    data.add(
        store_orders=[order(key, "2025-01-05", key % 400, key % 40) for key in keys]
    )
    data.add(order_lines=[line(key, key, product_id=key) for key in keys])
    with pytest.raises(LookupError, match="not been written"):
        sorted_copy_lookups(spark, data.path, root, rebuild=False)
    all_lookups_df = sorted_copy_lookups(spark, data.path, root)

    for job in (customer_orders, store_period_orders):
        baseline_df = job(spark, data.path)
        sorted_copy_df = job(spark, "no data folder", copies=root)
        assert 3 * count_scanned_rows(sorted_copy_df) < count_scanned_rows(baseline_df)
        assert collect_multiset(sorted_copy_df) == collect_multiset(baseline_df)
    for name in ("customer", "product"):
        lookup_df = sorted_copy_lookups(
            spark, "no data folder", root, rebuild=False, lookups=[name]
        )
        assert count_scanned_rows(lookup_df) < 500
        assert collect_multiset(lookup_df) == collect_multiset(
            all_lookups_df.filter(col("lookup") == name)
        )


def test_csv_export_round_trips_special_characters(spark, data, root):
    # Build adversarial names from every short combination of characters that are special to a CSV parser.
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "ë",
    ]
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ] + ["null", "x" * 50_000]
    customers = [customer(key, text, text) for key, text in enumerate(texts)] + [
        customer(-1, email=None)
    ]

    result = exports.export_customers_csv(
        spark, data.add(customers=customers).path, root
    )
    assert collect_multiset(result) == Counter(customers)


def test_csv_export_is_readable_by_standard_parser_and_overwritten_on_rerun(
    spark, data, root
):
    data.add(customers=[customer(1, ' Bo "B",\nJr.\\')])
    for _ in range(2):
        exports.export_customers_csv(spark, data.path, root)
    names = []
    for file in list_table_files(spark, root, exports.CUSTOMER_EXPORT):
        with file.open(newline="", encoding="utf-8") as csv_file:
            names += [row["full_name"] for row in csv.DictReader(csv_file)]
    assert names == [' Bo "B",\nJr.\\']


def test_report_pack_aborts_without_publishing_when_export_fails(
    spark, data, root, monkeypatch
):
    attempted_reports = []

    def fail_on_second_export(catalog, name, df):
        attempted_reports.append(name)
        if len(attempted_reports) == 2:
            raise OSError("disk full")
        return original_export_csv(catalog, name, df)

    original_export_csv = exports.export_csv
    monkeypatch.setattr(exports, "export_csv", fail_on_second_export)
    with pytest.raises(OSError, match="disk full"):
        exports.sales_report_pack(spark, data.path, root)
    assert attempted_reports == ["region_revenue", "monthly_revenue"]
    assert Catalog(spark, root).tables() == []
