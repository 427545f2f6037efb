"""Customer segmentation by purchasing behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
)

from tillhouse.functions.dates import OPEN_START, fixed_day, utc_day
from tillhouse.functions.money import total
from tillhouse.jobs import job
from tillhouse.operators.clustering import with_cluster
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.orders import completed_orders

RFM_MEASURES = ("recency_days", "orders", "revenue")


def _log_standardize_measures(df: DataFrame) -> dict[str, Column]:
    """Log-transform the measures and scale them to zero mean and unit variance, so no measure or outlier dominates."""
    log_measures = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_MEASURES
    ]
    moments = df.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_measures)
    ).first()
    scaled = (
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_measures, moments)
    )
    # Round for determinism: the last digits of a floating-point mean depend on row order.
    return {
        f"scaled_{name}": rint(value * 1e6) / 1e6
        for name, value in zip(RFM_MEASURES, scaled)
    }


@job
def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers with k-means on recency, frequency and monetary value (RFM) to validate the assigned segments.

    Recency is measured relative to the latest purchase date of any customer in the customer extract.
    """
    data = Extracts(spark, data_dir)
    customer_stats = materialize(
        completed_orders(data.orders, data.lines)
        .groupBy("customer_id")
        .agg(
            utc_day(F.max("order_ts")).alias("last_day"),
            count("*").alias("orders"),
            total("order_total").alias("revenue"),
        )
        .join(data.customers.select("customer_id", "segment"), "customer_id")
    )
    (latest_order_date,) = customer_stats.agg(F.max("last_day")).first()
    recency = datediff(fixed_day(latest_order_date or OPEN_START), "last_day")
    profiles = customer_stats.withColumn("recency_days", recency).select(
        "customer_id", "segment", *RFM_MEASURES
    )
    if latest_order_date is None:
        return profiles.withColumn("cluster", lit(0))
    features = _log_standardize_measures(profiles)
    clustered = with_cluster(
        profiles.withColumns(features),
        "cluster",
        list(features),
        clusters=clusters,
        seed=seed,
        passes=40,
    )
    return clustered.drop(*features)
