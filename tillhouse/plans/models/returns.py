"""Order return prediction."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit, log, log1p

from tillhouse.functions.dates import utc_datetime, in_time_range
from tillhouse.functions.money import zero_if_null
from tillhouse.jobs import job
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.orders import order_totals

# Smoothing prior: each store's or customer's return rate includes this many pseudo-orders at the global rate.
PRIOR_ORDERS = {"store_id": 50, "customer_id": 20}

FEATURES = ("length", *(f"{key}_odds" for key in PRIOR_ORDERS))


def _with_return_log_odds(
    orders: DataFrame, training: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Add a leave-one-out target encoding of ``key``: the smoothed log odds of a return among its training orders."""
    return_stats = training.groupBy(key).agg(
        count("*").alias("seen"), count_if("was_returned").alias("returned")
    )
    is_training = col("is_training")
    order_count = zero_if_null("seen") - is_training.cast("int")
    return_count = zero_if_null("returned") - (is_training & col("was_returned")).cast(
        "int"
    )
    rate = (return_count + PRIOR_ORDERS[key] * base_rate) / (
        order_count + PRIOR_ORDERS[key]
    )
    log_odds = log(rate / (1 - rate)).alias(f"{key}_odds")
    return lookup(orders, materialize(return_stats), key).select(
        *orders.columns, log_odds
    )


def _fit_return_probability(training: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over the features.

    Orders with the same label and rounded features are aggregated into one weighted example, so training
    iterates over a few thousand rows regardless of the number of orders.
    """
    rounded_features = (F.round(name, 1).alias(name) for name in FEATURES)
    examples = materialize(
        training.groupBy(
            col("was_returned").cast("double").alias("label"), *rounded_features
        ).count()
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=20, tol=1e-5
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    terms = (
        col(name) * weight
        for name, weight in zip(FEATURES, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


@job
def order_return_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = utc_datetime(2025, 9, 1),
) -> DataFrame:
    """Predict the return probability of each order from ``train_until`` onwards, training on earlier orders.

    The features are the order's line count and the historical return rates of its store and customer. Unseen
    stores and customers use the base rate. The output's ``was_returned`` is for evaluation and does not affect scores.
    """
    data = Extracts(spark, data_dir)
    orders = materialize(
        data.orders.filter("status IN ('completed', 'returned')")
        .join(order_totals(data.lines), "order_id", "left")
        .select(
            "order_id",
            *PRIOR_ORDERS,
            log1p(zero_if_null("line_count")).alias("length"),
            in_time_range("order_ts", None, train_until).alias("is_training"),
            (col("status") == "returned").alias("was_returned"),
        )
    )
    training = orders.filter("is_training")
    base_rate = training.agg(avg(col("was_returned").cast("double"))).first()[0] or 0.0
    probability = lit(base_rate)
    if 0 < base_rate < 1:
        for key in PRIOR_ORDERS:
            orders = _with_return_log_odds(orders, training, key, base_rate)
        probability = _fit_return_probability(orders.filter("is_training"))
    return orders.filter("NOT is_training").select(
        "order_id", "was_returned", probability.alias("return_probability")
    )
