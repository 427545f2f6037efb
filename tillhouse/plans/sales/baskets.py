"""Market basket analysis and order value quantiles."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lit,
    percentile_approx,
    size,
    try_divide,
)

from tillhouse.jobs import job
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.orders import COMPLETED_CONDITION, completed_orders

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@job
def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: Fraction = Fraction(1, 500),
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent product itemsets in completed orders, for shelf planning and bundling.

    A product on fewer lines than the minimum support count cannot be in a frequent itemset. Pruning these
    products leaves the counts unchanged and bounds basket size by the small number of frequent products.
    """
    data = Extracts(spark, data_dir)
    total_baskets = completed_orders(data.orders, data.lines).count()
    min_count = max(min_baskets, ceil(min_support * total_baskets))
    candidates = materialize(
        data.lines.groupBy("product_id")
        .count()
        .filter(col("count") >= min_count)
        .drop("count")
    )
    baskets = (
        lookup(data.lines, candidates, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("items"))
        .join(data.orders.filter(COMPLETED_CONDITION), "order_id")
    )
    return find_frequent_itemsets(
        baskets.withColumnRenamed("order_id", "basket"), min_count, max_size
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )


@job
def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value for each store.

    Each estimate is an actual order value, with a relative rank error of at most ``1 / accuracy``.
    Tasks shuffle compact sketches, which avoids sorting all of a store's orders in one partition.
    """
    data = Extracts(spark, data_dir)
    estimates = percentile_approx("order_total", list(QUANTILES.values()), accuracy)
    quantiles = (estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    return (
        completed_orders(data.orders, data.lines)
        .groupBy("store_id")
        .agg(count("*").alias("orders"), *quantiles)
    )
