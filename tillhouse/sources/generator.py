"""Generate synthetic order system data at any scale, for demos and load tests.

Every value is derived from its row ID and a seed, so tasks share no state and the same seed produces the
same tables on any cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    element_at,
    explode,
    floor,
    format_string,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from tillhouse.functions.dates import MICROSECOND, to_micros, utc_datetime
from tillhouse.functions.draws import rounded_uniform, uniform
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import assign_row_numbers
from tillhouse.sources.extracts import (
    ALL_EXTRACTS,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    STORES,
    Extracts,
)

STORE_REGIONS = {
    "Alder Quay": "North",
    "Birch Cross": "North",
    "Cedar Parade": "South",
    "Damson Yard": "South",
    "Elm Arcade": "East",
    "Fern Gate": "East",
    "Gorse Square": "West",
    "Hazel Row": "West",
}
CATEGORIES = ("Produce", "Dairy", "Bakery", "Beverages", "Household")
CITIES = ("Ashmere", "Brackwell", "Cinderford Vale", "Dunholt", "Eversley Sands")

FIRST_SIGNUP_DATE = date(2023, 1, 1)
SIGNUP_DAYS = 900
FIRST_ORDER_TS = utc_datetime(2024, 6, 1)
ORDER_PERIOD = timedelta(days=541)
MAX_LINES_PER_ORDER = 5
MAX_UNITS_PER_LINE = 4


def _pick_round_robin(choices: tuple[str, ...], row_id: Column) -> Column:
    return element_at(lit(list(choices)), (row_id % len(choices) + 1).cast("int"))


def generate_order_lines(
    orders_df: DataFrame, products_df: DataFrame, seed: int
) -> DataFrame:
    """Generate numbered lines for each order, with random products and quantities at list price."""
    prices_df = assign_row_numbers(
        products_df.select("product_id", "unit_price"), "place", order_by=["product_id"]
    )
    line_count = rounded_uniform(
        col("order_id"), f"{seed}:lines", 1, MAX_LINES_PER_ORDER
    ).cast("int")
    line_key = struct("order_id", "line_number")
    df = orders_df.select(
        "order_id", explode(sequence(lit(1), line_count)).alias("line_number")
    ).withColumns(
        {
            "place": rounded_uniform(line_key, f"{seed}:product", 1, prices_df.count()),
            "quantity": rounded_uniform(
                line_key, f"{seed}:quantity", 1, MAX_UNITS_PER_LINE
            ).cast("int"),
        }
    )
    amount = (
        (col("quantity") * col("unit_price")).cast("decimal(12,2)").alias("line_amount")
    )
    return lookup(df, prices_df, "place", "inner").select(
        "order_id", "line_number", "product_id", "quantity", amount
    )


@dataclass(frozen=True)
class Generator:
    """Generates synthetic order system tables from row counts and a seed. IDs start at 1."""

    spark: SparkSession
    product_count: int = 25
    customer_count: int = 2_000
    order_count: int = 50_000
    seed: int = 42

    def stores(self) -> DataFrame:
        """Generate eight stores, two per region."""
        rows = ", ".join(
            f"({n}, '{name}', '{region}')"
            for n, (name, region) in enumerate(STORE_REGIONS.items(), 1)
        )
        return STORES.conform(self.spark.sql(f"VALUES {rows}").toDF(*STORES.columns))

    def products(self) -> DataFrame:
        """Generate products with round-robin categories and unit prices from 2 to 50."""
        key = col("product_id")
        columns = {
            "product_name": concat(lit("Product "), key),
            "category": _pick_round_robin(CATEGORIES, key),
            "unit_price": 2 + 48 * self._chance(key, "price"),
        }
        return PRODUCTS.conform(
            self._ids("product_id", self.product_count).withColumns(columns)
        )

    def customers(self) -> DataFrame:
        """Generate customers: 10% Premium, 36% Loyalty and the rest Standard; 15% have a null email."""
        key = col("customer_id")
        sample = self._chance(key, "segment")
        signup_offset_days = rounded_uniform(
            key, f"{self.seed}:signup", 0, SIGNUP_DAYS
        ).cast("int")
        columns = {
            "full_name": concat(lit("Customer "), key),
            "email": when(
                self._chance(key, "email") >= 0.15,
                format_string("customer%d@example.com", key),
            ),
            "city": _pick_round_robin(CITIES, key),
            "segment": when(sample < 0.10, "Premium")
            .when(sample < 0.46, "Loyalty")
            .otherwise("Standard"),
            "signup_date": date_add(lit(FIRST_SIGNUP_DATE), signup_offset_days),
        }
        return CUSTOMERS.conform(
            self._ids("customer_id", self.customer_count).withColumns(columns)
        )

    def orders(self) -> DataFrame:
        """Generate 18 months of orders with no ingestion delay; 4% are cancelled and 5.76% returned."""
        key = col("order_id")
        sample = self._chance(key, "status")
        offset_micros = floor(self._chance(key, "time") * (ORDER_PERIOD // MICROSECOND))
        order_ts = timestamp_micros(offset_micros + to_micros(FIRST_ORDER_TS))
        columns = {
            "customer_id": rounded_uniform(
                key, f"{self.seed}:customer", 1, self.customer_count
            ),
            "store_id": rounded_uniform(
                key, f"{self.seed}:store", 1, len(STORE_REGIONS)
            ),
            "order_ts": order_ts,
            "status": when(sample < 0.04, "cancelled")
            .when(sample < 0.0976, "returned")
            .otherwise("completed"),
            "recorded_at": order_ts,
        }
        return ORDERS.conform(
            self._ids("order_id", self.order_count).withColumns(columns)
        )

    def order_lines(self) -> DataFrame:
        """Generate one to five lines per order."""
        line_id = (col("order_id") - 1) * MAX_LINES_PER_ORDER + col("line_number")
        lines_df = generate_order_lines(self.orders(), self.products(), self.seed)
        return ORDER_LINES.conform(lines_df.withColumn("order_line_id", line_id))

    def write(self, data_dir: str) -> None:
        """Write a new data directory that every job can read. The feed and archive tables are empty."""
        generated_dfs = {
            STORES.name: self.stores(),
            PRODUCTS.name: self.products(),
            CUSTOMERS.name: self.customers(),
            ORDERS.name: self.orders(),
            ORDER_LINES.name: self.order_lines(),
        }
        for table in ALL_EXTRACTS:
            df = (
                generated_dfs[table.name]
                if table.name in generated_dfs
                else table.empty(self.spark)
            )
            df.write.parquet(Extracts(self.spark, data_dir).path(table))

    def _ids(self, id_col: str, count: int) -> DataFrame:
        return self.spark.range(1, count + 1).toDF(id_col)

    def _chance(self, row_id: Column, salt: str) -> Column:
        return uniform(row_id, f"{self.seed}:{salt}")
