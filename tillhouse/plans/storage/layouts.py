"""Partitioned and clustered copies of large tables that enable data skipping for common filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit

from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.frequency import count_distinct_in_block, id_block
from tillhouse.operators.layout import cluster_by_keys
from tillhouse.operators.merge import union_all
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.table import Partitioning, Table
from tillhouse.warehouse.copies import ORDER_COPIES, write_sorted_copies
from tillhouse.warehouse.model import DIM_STORE
from tillhouse.warehouse.star import StarSchema


def write_partitioned_copy(
    catalog: Catalog, facts: DataFrame, partition_column: str
) -> DataFrame:
    """Write the facts to ``fact_sales_by_<partition_column>``, sorted by date within each partition.

    Range partitioning balances rows across tasks, so large partitions are written in parallel and small ones
    produce a single file.
    """
    table = Table.like(
        f"fact_sales_by_{partition_column}",
        facts,
        partitioning=Partitioning(partition_column),
    )
    return catalog.replace(
        table, cluster_by_keys(facts, [partition_column, "date_key"], "sales_key")
    ).read()


@job
def fact_partition_by_year(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    warehouse: str | None = None,
) -> DataFrame:
    """Copy the fact table partitioned by year to enable partition pruning, and return totals per partition."""
    facts = StarSchema.open(spark, data_dir, warehouse).facts
    facts_with_year = facts.withColumn(
        "year", floor(col("date_key") / 10000).cast("int")
    )
    return (
        write_partitioned_copy(Catalog(spark, root), facts_with_year, "year")
        .groupBy("year", id_block("order_line_id"))
        .agg(
            count("*").alias("fact_rows"),
            count_distinct_in_block("order_line_id").alias("distinct_lines"),
            total("line_amount").alias("revenue"),
            F.min("date_key").alias("first_date_key"),
            F.max("date_key").alias("last_date_key"),
        )
        .groupBy("year")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("distinct_lines").alias("distinct_lines"),
            total("revenue").alias("revenue"),
            F.min("first_date_key").alias("first_date_key"),
            F.max("last_date_key").alias("last_date_key"),
        )
    )


@job
def fact_partition_by_store(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    warehouse: str | None = None,
) -> DataFrame:
    """Copy the fact table partitioned by store to enable partition pruning, and return totals per partition."""
    star = StarSchema.open(spark, data_dir, warehouse)
    return (
        write_partitioned_copy(Catalog(spark, root), star.facts, "store_key")
        .groupBy("store_key")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("quantity").alias("units"),
            total("line_amount").alias("revenue"),
        )
        .join(star.read(DIM_STORE), "store_key", "left")
        .select("store_key", "store_name", "fact_rows", "units", "revenue")
    )


@job
def orders_clustered_layout(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write two sorted copies of the orders that act as indexes: one by customer, one by store and time.

    Returns per-store metrics from each copy, which match if both copies are complete.
    """
    catalog = Catalog(spark, root)
    write_sorted_copies(catalog, Extracts(spark, data_dir), ORDER_COPIES)
    layouts = {
        table.name.removeprefix("orders_"): catalog.read(table)
        for table in ORDER_COPIES
    }
    return (
        union_all(
            df.withColumn("layout", lit(layout)) for layout, df in layouts.items()
        )
        .groupBy("layout", "store_id")
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )
