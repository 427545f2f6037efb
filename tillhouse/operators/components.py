"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves the length of a path and never increases the edge count. Adjacency lists are never collected:
each node's neighbours are aggregated to their minimum, which is then joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import Materializer, materialize


def connected_components(
    edge_list: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node reachable from it.

    Component roots are omitted. Edges with a null endpoint are ignored. ``materializer`` stores each iteration's edges.
    """
    endpoint_cols = edge_list.columns
    oriented = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materializer(oriented.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materializer(_small_star(materializer(_large_star(edges))))
    return edges.toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(edges, _find_min_neighbours(edges).toDF("low", "lowest"), "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _find_min_neighbours(edges), "high", "inner")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
