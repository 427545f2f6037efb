"""K-means clustering that handles duplicate points and inputs with fewer points than clusters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from tillhouse.runtime.scratch import materialize

# K-means has converged once no centroid moves further than this in an iteration. Assumes roughly unit-scale points.
_CONVERGENCE_TOLERANCE = 0.02

Centroids = list[list[float]]


def with_cluster(
    points: DataFrame,
    output_col: str,
    feature_cols: Sequence[str],
    *,
    clusters: int,
    seed: int,
    passes: int,
    n_init: int = 4,
) -> DataFrame:
    """Add a zero-based cluster id to each row, using Euclidean distance over a few numeric columns.

    Runs ``n_init`` k-means++ initializations together and keeps the lowest-cost result. Random draws are hashes of
    the points, so initialization is independent of partitioning and uses the same method at any data size.
    """
    weighted_points = materialize(points.groupBy(*feature_cols).count())
    point_sql = f"array({', '.join(feature_cols)})"
    trials: list[Centroids] = [[] for _ in range(n_init)]
    for step in range(clusters):
        # Weighted sampling: a point has the smallest exponential draw with probability proportional to its rate.
        rates = (
            (
                f"count * {_nearest_centroid_sql(feature_cols, centroids)}.distance"
                if centroids
                else "count"
            )
            for centroids in trials
        )
        draws = (
            f"shiftrightunsigned(xxhash64({seed}, {trial}, {step}, {point_sql}), 12) + 0.5"
            for trial in range(n_init)
        )
        sample_exprs = (
            f"min_by({point_sql}, try_divide(ln(pow(2, 52) / ({draw})), {rate}))"
            for draw, rate in zip(draws, rates)
        )
        for centroids, sampled_point in zip(
            trials, weighted_points.selectExpr(*sample_exprs).first()
        ):
            centroids += [sampled_point] if sampled_point else []
    if not trials[0]:
        return points.withColumn(output_col, lit(0))

    means = array(
        *(F.sum(col(name) * col("count")) / F.sum("count") for name in feature_cols)
    )
    costs = np.zeros(n_init)
    for _ in range(passes):
        nearest_sql = f"posexplode(array({', '.join(_nearest_centroid_sql(feature_cols, centroids) for centroids in trials)})) AS (trial, nearest)"
        by_cluster = weighted_points.selectExpr("*", nearest_sql).groupBy(
            "trial", "nearest.cluster"
        )
        previous_centroids = np.array(trials)
        costs = np.zeros(n_init)
        for trial, cluster, mean, cost in by_cluster.agg(
            means, expr("sum(count * nearest.distance)")
        ).collect():
            trials[trial][cluster] = mean
            costs[trial] += cost
        if (
            np.linalg.norm(np.array(trials) - previous_centroids, axis=2).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            break
    return points.withColumn(
        output_col,
        expr(f"{_nearest_centroid_sql(feature_cols, trials[costs.argmin()])}.cluster"),
    )


def _nearest_centroid_sql(feature_cols: Sequence[str], centroids: Centroids) -> str:
    """Build SQL for a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` id."""
    distances = (
        " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    candidates = (
        f"struct({distance} AS distance, {index} AS cluster)"
        for index, distance in enumerate(distances)
    )
    return f"array_min(array({', '.join(candidates)}))"


def with_sparse_cluster(
    points: DataFrame, output_col: str, *, clusters: int, seed: int, passes: int
) -> DataFrame:
    """Add a cluster id for high-dimensional ML vectors in ``features``, using MLlib with random initialization."""
    weighted_points = materialize(points.groupBy("features").count())
    k = min(clusters, weighted_points.count())
    if k < 2:
        return points.withColumn(output_col, lit(0))
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=passes,
        tol=_CONVERGENCE_TOLERANCE,
        initMode="random",
        weightCol="count",
    )
    return kmeans.setPredictionCol(output_col).fit(weighted_points).transform(points)
