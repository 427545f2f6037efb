"""Database-style constraint checks for tables that do not enforce constraints on write."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from tillhouse.functions.dates import date_key
from tillhouse.functions.money import zero_if_null
from tillhouse.jobs import TODAY, job
from tillhouse.operators.constraints import (
    broken_rules,
    find_orphan_keys,
    count_nulls,
    find_duplicate_keys,
    assert_checks_pass,
    with_check_status,
)
from tillhouse.operators.merge import union_all
from tillhouse.operators.temporal import count_gaps_and_overlaps
from tillhouse.sources.extracts import (
    ARCHIVE_SALES,
    ORDER_CHECKS,
    ORDER_LINES,
    ORDERS,
    RUN_AUDIT,
    RUN_CHECKS,
    SALE_CHECKS,
    STAGED_SALES,
    Extracts,
)
from tillhouse.warehouse.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_STORE,
    UNIQUE_CURRENT_CUSTOMER,
)
from tillhouse.warehouse.star import ArchiveCatalog, StarSchema


def _union_with_labels(
    label_column: str, results: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, prepending a column that holds each one's key in ``results``."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in results.items()
    )


def run_warehouse_checks(star: StarSchema, today: date) -> DataFrame:
    """Run the four star schema checks and return their failure counts in descending order."""
    orphans = find_orphan_keys(
        star.facts, "customer_key", star.customers.select("customer_key")
    )
    is_future_date = col("date_key") > date_key(lit(today))
    failures = {
        "fact_sales.no_orphan_customers": orphans.agg(
            zero_if_null(F.sum("child_rows"))
        ),
        "dim_customer.one_current_per_id": UNIQUE_CURRENT_CUSTOMER.violations(
            star.customers
        ).agg(count("*")),
        "fact_sales.amount_consistency": star.facts.selectExpr(
            "count_if(quantity * unit_price != line_amount)"
        ),
        "fact_sales.no_future_dates": star.facts.filter(is_future_date).agg(count("*")),
    }
    checks = _union_with_labels(
        "check_name", {name: df.toDF("failed") for name, df in failures.items()}
    )
    return with_check_status(checks).orderBy(desc("failed"), "check_name")


@job
def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    today: date = TODAY,
    gate: bool = False,
) -> DataFrame:
    """Check a star schema for orphaned facts, duplicate current customers, inconsistent amounts and future dates.

    If ``gate`` is set, any failure raises ``ConstraintViolation``, which blocks the publish step.
    """
    report = run_warehouse_checks(StarSchema.open(spark, data_dir, warehouse), today)
    if gate:
        assert_checks_pass(
            {row.check_name: row.failed for row in report.collect()}, "the quality gate"
        )
    return report


@job
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the staged lines and archived facts. All fact columns are required."""
    data = Extracts(spark, data_dir)
    results = {
        table.name: count_nulls(data.read(table), table.columns)
        for table in (STAGED_SALES, ARCHIVE_SALES)
    }
    return with_check_status(
        _union_with_labels("table_name", results)
    ).withColumnRenamed("check_name", "column_name")


@job
def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range quantities, prices, amounts and statuses. Nulls are checked separately."""
    data = Extracts(spark, data_dir)
    table_rules = [
        (STAGED_SALES, SALE_CHECKS),
        (ARCHIVE_SALES, SALE_CHECKS),
        (ORDERS, ORDER_CHECKS),
        (RUN_AUDIT, RUN_CHECKS),
    ]
    results = {
        table.name: broken_rules(data.read(table), rules)
        for table, rules in table_rules
    }
    return with_check_status(
        _union_with_labels("table_name", results)
    ).withColumnRenamed("check_name", "rule")


@job
def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that violate a uniqueness constraint, with their row counts."""
    data = Extracts(spark, data_dir)
    duplicates = {
        "fact_sales.sales_key": find_duplicate_keys(data.archive_sales, ["sales_key"]),
        "fact_sales.order_line_id": find_duplicate_keys(
            data.archive_sales, ["order_line_id"]
        ),
        "dim_customer.customer_key": find_duplicate_keys(
            data.archive_customers, ["customer_key"]
        ),
        "dim_customer.current_customer_id": UNIQUE_CURRENT_CUSTOMER.violations(
            data.archive_customers
        ),
        "staged_sales.order_line_id": find_duplicate_keys(
            data.staged_sales, ["order_line_id"]
        ),
    }
    return _union_with_labels(
        "check_name",
        {name: df.toDF("key_value", "copies") for name, df in duplicates.items()},
    )


@job
def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys in orders, lines and archived facts. Inner joins drop these rows."""
    data = Extracts(spark, data_dir)
    archive = ArchiveCatalog(data)
    foreign_keys = [
        (ORDERS, "customer_id", data.customers),
        (ORDERS, "store_id", data.stores),
        (ORDER_LINES, "order_id", data.orders),
        (ORDER_LINES, "product_id", data.products),
        (ARCHIVE_SALES, "date_key", archive.read(DIM_DATE)),
        (ARCHIVE_SALES, "customer_key", archive.read(DIM_CUSTOMER)),
        (ARCHIVE_SALES, "product_key", archive.read(DIM_PRODUCT)),
        (ARCHIVE_SALES, "store_key", archive.read(DIM_STORE)),
        (ARCHIVE_SALES, "promotion_key", archive.read(DIM_PROMOTION)),
    ]
    orphans = {
        f"{child.name}.{key}": find_orphan_keys(
            data.read(child), key, parent.select(key)
        )
        for child, key, parent in foreign_keys
    }
    return _union_with_labels("check_name", orphans)


@job
def customer_version_integrity(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """List customers with invalid SCD2 history. In point-in-time joins, overlaps duplicate sales and gaps drop them."""
    versions = StarSchema.open(spark, data_dir, warehouse).customers
    counts = versions.groupBy("customer_id").agg(
        count("*").alias("versions"),
        count_if("is_current").alias("current_versions"),
        count_if(col("valid_to") < col("valid_from")).alias("reversed_versions"),
    )
    return (
        counts.join(
            count_gaps_and_overlaps(versions, "customer_id"), "customer_id", "left"
        )
        .fillna(0, ["overlap_days", "gap_days"])
        .filter(
            "current_versions != 1 OR reversed_versions > 0 OR overlap_days > 0 OR gap_days > 0"
        )
    )
