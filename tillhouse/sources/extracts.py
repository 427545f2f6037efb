"""Operational source tables for all jobs, each stored as a Parquet file or directory in one data directory."""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.filesystem import HadoopPath
from tillhouse.sources.table import SchemaMismatchError, Table, UniqueConstraint

# Check constraints that apply to sales lines in any table.
SALE_CHECKS = {
    "quantity_positive": "quantity > 0",
    "unit_price_non_negative": "unit_price >= 0",
    "line_amount_non_negative": "line_amount >= 0",
}

ORDER_CHECKS = {"status_allowed": "status IN ('completed', 'cancelled', 'returned')"}
RUN_CHECKS = {"status_allowed": "status IN ('running', 'success', 'failed')"}

CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "bigint not null",
        "full_name": "string not null",
        "email": "string",
        "city": "string not null",
        "segment": "string not null",
        "signup_date": "date not null",
    },
    unique=[UniqueConstraint(["customer_id"])],
    defaults={"segment": "Standard"},
)

# Change feed with the full customer row after each update. May contain duplicates and late-arriving rows.
CUSTOMER_UPDATES = Table(
    "customer_updates",
    {
        "update_id": "bigint not null",
        "customer_id": "bigint not null",
        "changed_at": "timestamp not null",
        "full_name": "string not null",
        "email": "string",
        "city": "string not null",
        "segment": "string not null",
        "signup_date": "date not null",
    },
)

STORES = Table(
    "stores",
    {
        "store_id": "bigint not null",
        "store_name": "string not null",
        "region": "string not null",
    },
    unique=[UniqueConstraint(["store_id"])],
)

PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint not null",
        "product_name": "string not null",
        "category": "string not null",
        "unit_price": "decimal(10,2) not null",
    },
    unique=[UniqueConstraint(["product_id"])],
)

PROMOTIONS = Table(
    "promotions",
    {
        "promotion_id": "bigint not null",
        "promotion_name": "string not null",
        "promotion_type": "string not null",
        "discount_percent": "decimal(5,2)",
        "start_date": "date",
        "end_date": "date",
        "is_active": "boolean not null",
    },
    unique=[UniqueConstraint(["promotion_id"])],
)

# order_ts is the time of sale; recorded_at is when the order and its lines became available for ingestion.
ORDERS = Table(
    "store_orders",
    {
        "order_id": "bigint not null",
        "customer_id": "bigint not null",
        "store_id": "bigint not null",
        "order_ts": "timestamp not null",
        "status": "string not null",
        "recorded_at": "timestamp not null",
    },
    unique=[UniqueConstraint(["order_id"])],
    defaults={"status": "completed"},
)

ORDER_LINES = Table(
    "order_lines",
    {
        "order_line_id": "bigint not null",
        "order_id": "bigint not null",
        "product_id": "bigint not null",
        "quantity": "int not null",
        "line_amount": "decimal(12,2) not null",
    },
    unique=[UniqueConstraint(["order_line_id"])],
)

# Order status changes from the returns desk. May contain duplicates and late-arriving rows.
ORDER_UPDATES = Table(
    "order_updates",
    {
        "update_id": "bigint not null",
        "order_id": "bigint not null",
        "changed_at": "timestamp not null",
        "status": "string not null",
    },
)

# First arrival time of each update in its feed. These logs are optional and may be incomplete.
_ARRIVAL_COLUMNS = {"update_id": "bigint not null", "arrived_at": "timestamp not null"}
CUSTOMER_UPDATE_ARRIVALS = Table(
    "customer_update_arrivals",
    _ARRIVAL_COLUMNS,
    unique=[UniqueConstraint(["update_id"])],
)
ORDER_UPDATE_ARRIVALS = Table(
    "order_update_arrivals", _ARRIVAL_COLUMNS, unique=[UniqueConstraint(["update_id"])]
)

# A reporting copy of the orders, loaded from one file per store and day. Files may be missing or loaded twice.
LOADED_ORDERS = Table(
    "loaded_orders",
    {
        name: ORDERS.columns[name]
        for name in ("order_id", "store_id", "order_ts", "status")
    },
)

# Unvalidated point-of-sale lines. A line may be redelivered, or corrected under the same ID.
STAGED_SALES = Table(
    "staged_sales",
    {
        "order_id": "bigint not null",
        "order_line_id": "bigint not null",
        "sale_ts": "timestamp not null",
        "customer_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "line_amount": "decimal(12,2)",
        "received_at": "timestamp not null",
    },
)

RUN_AUDIT = Table(
    "run_audit",
    {
        "run_id": "bigint not null",
        "step_name": "string not null",
        "started_at": "timestamp not null",
        "finished_at": "timestamp",
        "rows_read": "bigint",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
        "status": "string not null",
    },
    unique=[UniqueConstraint(["run_id"])],
)

# Customer dimension and sales fact tables from a legacy warehouse, including any data quality issues.
ARCHIVE_CUSTOMERS = Table(
    "archive_dim_customer",
    {
        "customer_key": "bigint not null",
        "customer_id": "bigint not null",
        "full_name": "string not null",
        "email": "string",
        "city": "string not null",
        "segment": "string not null",
        "valid_from": "date not null",
        "valid_to": "date not null",
        "is_current": "boolean not null",
    },
    unique=[UniqueConstraint(["customer_key"])],
)

ARCHIVE_SALES = Table(
    "archive_fact_sales",
    {
        "sales_key": "bigint not null",
        "date_key": "int not null",
        "customer_key": "bigint not null",
        "product_key": "bigint not null",
        "store_key": "bigint not null",
        "promotion_key": "bigint",
        "order_id": "bigint not null",
        "order_line_id": "bigint not null",
        "quantity": "int not null",
        "unit_price": "decimal(10,2) not null",
        "line_amount": "decimal(12,2) not null",
    },
    unique=[UniqueConstraint(["sales_key"])],
)

# Order system tables in dependency order (parents before children).
ORDER_SYSTEM_TABLES = (CUSTOMERS, STORES, PRODUCTS, ORDERS, ORDER_LINES)

ALL_EXTRACTS = (
    *ORDER_SYSTEM_TABLES,
    PROMOTIONS,
    CUSTOMER_UPDATES,
    ORDER_UPDATES,
    CUSTOMER_UPDATE_ARRIVALS,
    ORDER_UPDATE_ARRIVALS,
    LOADED_ORDERS,
    STAGED_SALES,
    RUN_AUDIT,
    ARCHIVE_CUSTOMERS,
    ARCHIVE_SALES,
)


def _lazy_extract(table: Table) -> cached_property[DataFrame]:
    return cached_property(lambda extracts: extracts.read(table))


class Extracts:
    """The tables in a data directory as DataFrames. Each is loaded lazily, so unused tables need not exist."""

    customers = _lazy_extract(CUSTOMERS)
    customer_updates = _lazy_extract(CUSTOMER_UPDATES)
    stores = _lazy_extract(STORES)
    products = _lazy_extract(PRODUCTS)
    promotions = _lazy_extract(PROMOTIONS)
    orders = _lazy_extract(ORDERS)
    lines = _lazy_extract(ORDER_LINES)
    order_updates = _lazy_extract(ORDER_UPDATES)
    loaded_orders = _lazy_extract(LOADED_ORDERS)
    staged_sales = _lazy_extract(STAGED_SALES)
    run_audit = _lazy_extract(RUN_AUDIT)
    archive_customers = _lazy_extract(ARCHIVE_CUSTOMERS)
    archive_sales = _lazy_extract(ARCHIVE_SALES)

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def tables(self) -> list[Table]:
        """Return the declared tables that exist in the data directory."""
        file_names = HadoopPath(self.spark, self.data_dir).children()
        return [
            table for table in ALL_EXTRACTS if f"{table.name}.parquet" in file_names
        ]

    def path(self, table: Table) -> str:
        """Return the path to the table's file or directory."""
        return f"{self.data_dir}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def read_strictly(self, table: Table) -> DataFrame:
        """Like ``read``, but raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type."""
        actual_types = dict(
            self.spark.read.option("mergeSchema", "true")
            .parquet(self.path(table))
            .dtypes
        )
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
            for name, expected_type in table.types.items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
        return self.read(table)

    def stream(self, table: Table, max_batch_bytes: int = 2**38) -> DataFrame:
        """Read a table as a file stream. Backlogs are split into micro-batches to limit reprocessing on restart."""
        reader = self.spark.readStream.schema(table.schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # A streaming source must be a directory or a glob; the braces turn even a single file path into a glob.
        return reader.parquet(f"{self.data_dir}/{{{table.name}.parquet}}")

    def replacing(self, **tables: DataFrame) -> Extracts:
        """Return a copy with the given tables overridden, e.g. with a point-in-time snapshot of ``orders``."""
        unknown = [
            name
            for name in tables
            if not isinstance(getattr(Extracts, name, None), cached_property)
        ]
        if unknown:
            raise ValueError(f"no such extract: {', '.join(unknown)}")
        extracts = copy(self)
        vars(extracts).update(tables)
        return extracts
