from collections import defaultdict

import pytest

from tests.support import (
    parse_utc,
    collect_multiset,
    day,
    money,
    order,
    product,
    collect_rows,
    query_duckdb_rows,
)
from tillhouse.plans.storage.synthetic import synthetic_order_lines
from tillhouse.runtime.session import session_settings
from tillhouse.sources.generator import Generator


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a function that runs SQL in DuckDB against a generated dataset."""
    data_dir = str(tmp_path_factory.mktemp("generated"))
    Generator(spark, order_count=20_000).write(data_dir)
    return lambda query: query_duckdb_rows(data_dir, query)


def test_foreign_keys_resolve_and_amounts_match_prices(ask):
    [(line_count, distinct_id_count)] = ask(
        "SELECT count(*), count(DISTINCT order_line_id) FROM order_lines"
    )
    assert line_count == distinct_id_count == pytest.approx(3 * 20_000, rel=0.02)
    assert (
        ask(
            """SELECT count(*), count(DISTINCT order_id), count(DISTINCT store_id), count(DISTINCT product_id),
            min(quantity), max(quantity), bool_and(line_amount = quantity * unit_price AND unit_price BETWEEN 2 AND 50)
        FROM order_lines NATURAL JOIN store_orders NATURAL JOIN products NATURAL JOIN stores NATURAL JOIN customers"""
        )
        == [(line_count, 20_000, 8, 25, 1, 4, True)]
    )


def test_distributions_and_date_ranges_match_documentation(ask):
    status_shares = dict(
        ask("SELECT status, count(*) / 20000 FROM store_orders GROUP BY ALL")
    )
    assert status_shares == pytest.approx(
        {"completed": 0.9024, "returned": 0.0576, "cancelled": 0.04}, abs=0.01
    )
    segment_shares = dict(
        ask("SELECT segment, count(*) / 2000 FROM customers GROUP BY ALL")
    )
    assert segment_shares == pytest.approx(
        {"Premium": 0.10, "Loyalty": 0.36, "Standard": 0.54}, abs=0.03
    )

    [(email_count, earliest, latest)] = ask(
        "SELECT count(email), min(signup_date), max(signup_date) FROM customers"
    )
    assert email_count == pytest.approx(1700, abs=60)
    assert (
        day("2023-01-01")
        <= earliest
        < day("2023-01-10")
        < day("2025-06-10")
        < latest
        <= day("2025-06-19")
    )
    [(earliest, latest)] = ask(
        "SELECT min(order_ts)::TIMESTAMPTZ, max(order_ts)::TIMESTAMPTZ FROM store_orders"
    )
    assert (
        parse_utc("2024-06-01")
        <= earliest
        < parse_utc("2024-06-02")
        < parse_utc("2025-11-23")
        < latest
        < parse_utc("2025-11-24")
    )


def test_output_depends_on_seed_not_partitioning(spark):
    orders = collect_multiset(Generator(spark, order_count=100).orders())
    with session_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        assert collect_multiset(Generator(spark, order_count=100).orders()) == orders
    assert (
        collect_multiset(Generator(spark, order_count=100, seed=1).orders()) != orders
    )


def test_synthetic_lines_are_numbered_per_order_and_use_existing_products(spark, data):
    prices = {-5: "0.00", 7: "2.50", 9_000_000_000: "1.10"}
    data.add(products=[product(*entry) for entry in prices.items()])
    data.add(store_orders=[order(key, "2025-01-01") for key in range(200)])
    line_numbers = defaultdict(list)
    for order_id, line_number, product_id, quantity, amount in sorted(
        collect_rows(synthetic_order_lines(spark, data.path))
    ):
        assert amount == quantity * money(prices[product_id])
        line_numbers[order_id].append(line_number)
    assert list(line_numbers) == list(range(200))
    assert set(map(tuple, line_numbers.values())) == {
        tuple(range(1, length + 1)) for length in range(1, 6)
    }
