"""Product recommendations based on clusters of customers with similar preferences.

Scoring every product for every customer, or every pair of products in a customer's history, is quadratic.
Instead, customers are clustered by purchase history, products are ranked once per cluster, and each customer
is recommended the top-ranked products they have not bought. The cost is linear in the number of purchases.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
)

from tillhouse.functions.dates import utc_datetime, in_time_range
from tillhouse.functions.money import zero_if_null
from tillhouse.jobs import job
from tillhouse.operators.clustering import with_sparse_cluster
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.orders import completed_lines

# Number of feature hashing buckets for products. Bounds the model size regardless of catalogue size.
NUM_PREFERENCE_FEATURES = 2**13

# Smoothing prior: rank each cluster as if it had this many extra average customers, to stabilize small clusters.
PRIOR_CUSTOMERS = 20


def build_purchase_histories(data: Extracts, train_until: datetime) -> DataFrame:
    """Return the products each customer bought before ``train_until`` (``owned``) and from then on (``later``).

    Unknown customers and products are excluded, as are customers with no purchases before the cutoff.
    Both arrays are deduplicated, so even the walk-in account's are bounded by the catalogue size.
    """
    orders = data.orders.withColumn(
        "early", in_time_range("order_ts", None, train_until)
    )
    lines = lookup(
        data.lines, data.products.select("product_id"), "product_id", "left_semi"
    )
    return (
        completed_lines(orders, lines, "customer_id", "early")
        .groupBy("customer_id")
        .agg(
            expr("collect_set(product_id) FILTER (WHERE early) AS owned"),
            expr("collect_set(product_id) FILTER (WHERE NOT early) AS later"),
        )
        .filter("size(owned) > 0")
        .join(data.customers.select("customer_id"), "customer_id")
    )


def cluster_by_preference(histories: DataFrame, groups: int, seed: int) -> DataFrame:
    """Add a ``taste`` cluster ID based on each customer's ``owned`` products, using IDF to upweight rare products."""
    if histories.isEmpty():
        return histories.withColumn("taste", lit(0))
    stages = [
        HashingTF(
            inputCol="owned",
            outputCol="slots",
            numFeatures=NUM_PREFERENCE_FEATURES,
            binary=True,
        ),
        IDF(inputCol="slots", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    features = Pipeline(stages=stages).fit(histories).transform(histories)
    clustered = with_sparse_cluster(
        features, "taste", clusters=groups, seed=seed, passes=10
    )
    return clustered.select(*histories.columns, "taste")


def rank_products_by_cluster(customers: DataFrame, groups: int) -> DataFrame:
    """Rank all purchased products for each cluster by smoothed buyer count, returning the rank as ``place``."""
    buyer_counts = (
        customers.select("taste", explode("owned").alias("product_id"))
        .groupBy("product_id", "taste")
        .count()
    )
    products = buyer_counts.groupBy("product_id").agg(
        map_from_entries(collect_list(struct("taste", "count"))).alias("owners"),
        (F.sum("count") / customers.count()).alias("reach"),
    )
    score = zero_if_null(try_element_at("owners", "taste")) + PRIOR_CUSTOMERS * col(
        "reach"
    )
    rank = row_number().over(
        Window.partitionBy("taste").orderBy(score.desc(), "product_id")
    )
    product_cluster_pairs = products.withColumn(
        "taste", explode(sequence(lit(0), lit(groups - 1)))
    )
    return product_cluster_pairs.select("taste", rank.alias("place"), "product_id")


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = utc_datetime(2025, 9, 1),
    count: int = 10,
    groups: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Recommend products each customer has not bought, ranked by popularity among similar customers.

    Training uses only purchases before ``train_until``; ``bought_later`` flags recommendations purchased afterwards.
    """
    histories = materialize(
        build_purchase_histories(Extracts(spark, data_dir), train_until)
    )
    customers = materialize(cluster_by_preference(histories, groups, seed))
    cluster_rankings = (
        rank_products_by_cluster(customers, groups)
        .groupBy("taste")
        .agg(
            sort_array(collect_list(struct("place", "product_id")))["product_id"].alias(
                "shelf"
            )
        )
    )
    # Take the top size(owned) + count products so that enough remain after excluding those already purchased.
    candidates = array_except(F.slice("shelf", 1, size("owned") + count), "owned")
    return (
        lookup(customers, materialize(cluster_rankings), "taste", "inner")
        .select(
            "customer_id",
            "later",
            posexplode(F.slice(candidates, 1, count)).alias("index", "product_id"),
        )
        .withColumns(
            {
                "position": col("index") + 1,
                "bought_later": array_contains("later", col("product_id")),
            }
        )
        .select("customer_id", "position", "product_id", "bought_later")
    )
