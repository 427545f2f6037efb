"""Helpers for building test tables and comparing results with SQL. All people and addresses are fictional."""

from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.jobs import get_equivalent_sql
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import ALL_EXTRACTS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (5, 10, 12, 22)
    },
}
_EXTRACT_TYPES = {table.name: table.types for table in ALL_EXTRACTS}

day = date.fromisoformat


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def money(text):
    return None if text is None else Decimal(text)


def customer(
    key, name="Ada", email=None, city="Ashmere", segment="Standard", signup="2024-01-01"
):
    return key, name, email, city, segment, day(signup)


def save(update_id, key, time, **values):
    return update_id, key, parse_utc(time), *customer(key, **values)[1:]


def product(key, price="2.50", name="Milk", category="Dairy"):
    return key, name, category, money(price)


def order(key, time, customer_id=1, store_id=1, status="completed", recorded=None):
    return (
        key,
        customer_id,
        store_id,
        parse_utc(time),
        status,
        parse_utc(recorded or time),
    )


def line(key, order_id, amount="2.50", product_id=1, quantity=1):
    return key, order_id, product_id, quantity, money(amount)


def staged(
    key,
    order_id=1,
    ids=(1, 1, 1),
    quantity=1,
    price="2.50",
    amount="2.50",
    received="2025-09-01",
):
    """Build a ``staged_sales`` row. ``ids`` is ``(customer_id, product_id, store_id)``."""
    return (
        order_id,
        key,
        parse_utc("2025-09-01 00:00:00.000001"),
        *ids,
        quantity,
        money(price),
        money(amount),
        parse_utc(received),
    )


def _to_arrow_table(rows, column_types):
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )


def create_df(spark, rows, /, **column_types):
    """Create a DataFrame from tuples. Keyword arguments map column names to Spark types."""
    return spark.createDataFrame(_to_arrow_table(rows, column_types))


def collect_rows(df, *columns):
    """Collect rows as an ordered list of tuples, with timezone-aware timestamps."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_multiset(df, *columns):
    """Collect rows into a Counter for order-independent comparison."""
    return Counter(collect_rows(df, *columns))


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute ``df`` and count the rows scanned from Parquet after statistics-based data skipping."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def count_shuffled_rows(df):
    """Execute ``df`` and count the shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def _sum_plan_metric(df, operator, metric):
    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def list_table_files(spark, root, table):
    return sorted(
        file
        for folder in Catalog(spark, root).paths(table)
        for file in Path(folder).glob("part-*")
    )


class DataFolder:
    """A directory of initially empty source tables. Data is appended as new files, as in production."""

    def __init__(self, path):
        self.path = str(path)
        self.add(**dict.fromkeys(_EXTRACT_TYPES, ()))

    def add(self, **tables):
        """Append the given tuples to each named table as a new Parquet file."""
        for name, rows in tables.items():
            self.add_file(name, _to_arrow_table(rows, _EXTRACT_TYPES[name]))
        return self

    def add_shop(self):
        """Add the default store, product and customer referenced by the row builders."""
        return self.add(
            stores=[(1, "Alder Quay", "North")],
            products=[product(1)],
            customers=[customer(1)],
        )

    def add_file(self, name, rows):
        table_dir = Path(self.path, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores names with a leading underscore, so a running stream never reads a partially written file.
        pq.write_table(rows, table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"{uuid4().hex}.parquet")

    def table(self, name):
        return pq.read_table(
            Path(self.path, f"{name}.parquet"),
            schema=_to_arrow_table([], _EXTRACT_TYPES[name]).schema,
        )


def query_duckdb_table(data_dir, query):
    """Run a DuckDB query against the source tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in _EXTRACT_TYPES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def query_duckdb_rows(data_dir, query):
    return _to_tuples(query_duckdb_table(data_dir, query))


def assert_matches_sql(df, job, data_dir):
    """Assert that ``df`` has the columns, types and rows of the job's SQL, ignoring any leading surrogate key."""
    full_sql = get_equivalent_sql(job)
    expected = query_duckdb_table(
        data_dir, full_sql or get_equivalent_sql(job, without_keys=True)
    )
    actual = (df if full_sql else df.drop(df.columns[0])).toArrow()
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(actual.schema.types, expected.schema.types):
        assert actual_type == expected_type or (
            pa.types.is_timestamp(actual_type) and pa.types.is_timestamp(expected_type)
        )
    assert Counter(_to_tuples(actual)) == Counter(_to_tuples(expected))
