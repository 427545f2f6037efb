"""Tests that load steps affecting a few rows of a large table avoid a full-table shuffle."""

from datetime import timedelta

import pytest

from tests.support import (
    collect_multiset,
    day,
    line,
    money,
    order,
    product,
    collect_rows,
    count_shuffled_rows,
    staged,
)
from tillhouse.plans.loads.replay import apply_line_corrections
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import BROADCAST_LIMIT_SETTING, session_settings
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.files import write_folder
from tillhouse.sources.table import Partitioning, Table
from tillhouse.warehouse.dimensions import load_products
from tillhouse.warehouse.model import DIM_PRODUCT


@pytest.fixture
def shuffled(monkeypatch):
    """Return a list that records the shuffled row count of each catalog write."""
    shuffle_counts = []

    def spy_write_folder(table, df, *args):
        shuffle_counts.append(count_shuffled_rows(df))
        return write_folder(table, df, *args)

    monkeypatch.setattr("tillhouse.sources.catalog.write_folder", spy_write_folder)
    return shuffle_counts


def test_line_corrections_avoid_full_shuffle(spark, data, no_broadcasts):
    def spy_materialize(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return materialize(df)

    def make_staged_row(key, quantity, received):
        return staged(
            key, order_id=key, quantity=quantity, amount="2.50", received=received
        )

    corrected_reverted_and_invalid_rows = [
        make_staged_row(1, 2, "2025-09-02"),
        make_staged_row(1, None, "2025-09-03"),
        make_staged_row(2, 2, "2025-09-02"),
        make_staged_row(2, 1, "2025-09-03"),
        make_staged_row(3, 0, "2025-09-02"),
    ]
    data.add_shop().add(
        order_lines=[line(key, key) for key in range(5000)],
        staged_sales=[
            *(make_staged_row(key, 1, "2025-09-01") for key in range(50)),
            *corrected_reverted_and_invalid_rows,
        ],
    )
    shuffle_counts = []
    lines_df = apply_line_corrections(Extracts(spark, data.path), spy_materialize)
    assert collect_multiset(lines_df) == {
        (key, key, 1, 2 if key == 1 else 1, money("2.50")): 1 for key in range(5000)
    }
    assert sum(shuffle_counts) < 500


def test_product_valid_from_is_derived_without_full_shuffle(
    spark, data, root, no_broadcasts, shuffled
):
    dates = [day("2025-01-01") + timedelta(days=key * 37 % 100) for key in range(1000)]
    lines = [
        line(key, key % 1000, product_id=2 if key in (58, 99) else 1)
        for key in range(10_000)
    ]
    data.add(
        products=[product(key) for key in (1, 2, 3)],
        store_orders=[
            order(key, str(order_date)) for key, order_date in enumerate(dates)
        ],
        order_lines=[*lines, line(-1, -1, product_id=3)],
    )
    catalog = Catalog(spark, root)
    load_date = day("2025-12-01")
    load_products(catalog, Extracts(spark, data.path), load_date)
    assert dict(
        collect_rows(catalog.read(DIM_PRODUCT), "product_id", "valid_from")
    ) == {1: dates[0], 2: dates[58], 3: load_date}
    assert sum(shuffled) < 2000


def test_partition_rewrite_does_not_shuffle_unchanged_rows(spark, root, shuffled):
    table = Table(
        "numbers",
        {"id": "bigint"},
        partitioning=Partitioning("thousand", "id div 1000"),
    )
    catalog = Catalog(spark, root)
    catalog.replace(table, spark.range(3000))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        catalog.replace_rows(
            table, "id", spark.range(999, 1001), spark.range(3000, 3002)
        )
    assert collect_multiset(catalog.read(table)) == {
        (key,): 1 for key in range(3002) if key not in (999, 1000)
    }
    assert sum(shuffled) == 2
