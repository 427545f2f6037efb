"""Approximate nearest neighbours by inner product: cross-polytope LSH generates candidates, and exact scores rank them.

The number of buckets a query must probe depends on how much closer its neighbours are than other vectors, so it is
calibrated: a bounded sample of queries is searched by brute force, and the fewest probes that reach the target recall
on it are used for all queries. Clustered embeddings need few; on unstructured ones any index scans much of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import to_list_array, concat_ranges
from tillhouse.llm.polytope import CrossPolytopeLSH
from tillhouse.llm.workers import (
    Columns,
    map_batches,
    slice_batches,
    distribute_library,
)
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import Materializer, materialize, working_tables

# Buckets are split into blocks of roughly this many vectors and queries, so skew does not increase the block size.
_BLOCK_VECTORS = 2048
_BLOCK_QUERIES = 512
_SHORTLIST_BATCH_SIZE = 8192


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The result ``rows``, the number of buckets probed per hash table, and the recall measured on the sample."""

    rows: DataFrame
    probes: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.96,
    tables: int = 16,
    bucket_size: int = 512,
    sample_queries: int = 256,
    seed: int = 0,
) -> NeighbourSearchResult:
    """Find each query's approximate ``k`` nearest neighbours, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id.
    Scores are double-precision inner products of the original vectors, with ties broken by the lower id. A query
    with fewer than ``k`` candidates in its buckets falls back to brute-force search.

    Rows with a null id, or a vector that is null, empty, zero or has a null or non-finite component, are skipped.
    Shorter vectors are zero-padded. For duplicate ids, the lexicographically smallest vector is used. Empty inputs
    return no rows.
    """
    distribute_library(vectors.sparkSession)
    with working_tables(vectors.sparkSession) as materializer:
        # Duplicate vectors tie, so a query can only return the k with the lowest ids, excluding its own.
        duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
        candidates = materializer(
            _get_valid_vectors(vectors)
            .withColumn("copy", duplicate_rank)
            .filter(col("copy") <= k + 1)
            .drop("copy")
        )
        valid_queries = materializer(_get_valid_vectors(queries))
        all_vectors = candidates.withColumn("rows", lit(1)).union(
            valid_queries.withColumn("rows", lit(0))
        )
        n_candidates, dimension = all_vectors.selectExpr(
            "greatest(sum(rows), 1)", "greatest(max(size(vector)), 1)"
        ).first()
        search = _NeighbourSearch(dimension, k, materializer)

        index = CrossPolytopeLSH(
            dimension, tables, round(math.log2(n_candidates / bucket_size)), seed
        )
        sample = materializer(
            valid_queries.orderBy(xxhash64("id"), "id").limit(sample_queries)
        )
        probes, measured_recall = search.calibrate(index, candidates, sample, recall)
        neighbours = materializer(
            search.compare(
                search.hashed(candidates, index, 1),
                search.hashed(valid_queries, index, probes),
            )
        )

        fallback_queries = materializer(
            valid_queries.join(
                neighbours.filter(col("rank") == k).selectExpr("query_id AS id"),
                "id",
                "left_anti",
            )
        )
        if not fallback_queries.isEmpty():
            neighbours = neighbours.join(
                fallback_queries.selectExpr("id AS query_id"), "query_id", "left_anti"
            )
            neighbours = neighbours.unionByName(
                search.exact(candidates, fallback_queries)
            )
        return NeighbourSearchResult(materialize(neighbours), probes, measured_recall)


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_rows.groupBy(col("vec_id").cast("long").alias("id")).agg(
        F.min("embedding").alias("vector")
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """Nearest-neighbour search steps for DataFrames with ``id`` and ``vector`` columns."""

    dimension: int
    k: int
    store: Materializer

    def hashed(
        self, rows: DataFrame, index: CrossPolytopeLSH, probes: int
    ) -> DataFrame:
        """Add a ``buckets`` column with each row's nearest LSH buckets."""
        dimension = self.dimension

        def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches, "vector", 2**18 // probes):
                buckets = index.nearest_buckets(
                    _to_matrix(batch["vector"], dimension), probes
                )
                yield *batch.columns, to_list_array(
                    buckets.ravel(), buckets.shape[1] * np.arange(len(buckets) + 1)
                )

        schema = StructType([*rows.schema, *StructType.fromDDL("buckets array<long>")])
        return self.store(map_batches(rows, assign_buckets, schema))

    def exact(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        """Find the exact neighbours by brute force, assigning all rows to a single bucket."""
        return self.compare(
            *(
                rows.withColumn("buckets", array(lit(0)))
                for rows in (candidates, queries)
            )
        )

    def compare(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        """Return each query's top ``k`` among the candidates that share a bucket with it."""
        dimension, k = self.dimension, self.k
        bucket = explode("buckets").alias("bucket")
        candidate_buckets, query_buckets = (
            rows.select("id", "vector", bucket) for rows in (candidates, queries)
        )
        grid_height = candidate_buckets.groupBy("bucket").agg(
            ceil(count("*") / _BLOCK_VECTORS).alias("height")
        )
        grid_width = query_buckets.groupBy("bucket").agg(
            ceil(count("*") / _BLOCK_QUERIES).alias("width")
        )
        block_grid = self.store(grid_height.join(grid_width, "bucket"))

        def salt_and_replicate(
            rows: DataFrame, salt_col: str, replica_col: str, is_query: bool
        ) -> DataFrame:
            block_cols: dict[str, Column] = {
                salt_col: pmod(xxhash64("id"), salt_col) + 1,
                "is_query": lit(is_query),
            }
            salted = lookup(rows, block_grid, "bucket", "inner").withColumns(block_cols)
            return salted.withColumn(
                replica_col, explode(sequence(lit(1), replica_col))
            )

        blocks = salt_and_replicate(
            candidate_buckets, "height", "width", False
        ).unionByName(salt_and_replicate(query_buckets, "width", "height", True))
        block_top_k = blocks.groupBy("bucket", "height", "width").applyInArrow(
            lambda block: _top_k_in_block(block, dimension, k),
            "query_id long, vec_id long, score double",
        )
        rank = dense_rank().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return (
            block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
            .distinct()
        )

    def calibrate(
        self,
        index: CrossPolytopeLSH,
        candidates: DataFrame,
        sample: DataFrame,
        recall: float,
    ) -> tuple[int, float]:
        """Return the probes per hash table needed for the target ``recall`` on the sample, and the measured recall."""
        ground_truth = self.store(
            self.exact(candidates, sample).selectExpr("vec_id AS id", "query_id")
        )
        pairs = candidates.join(ground_truth, "id").toArrow()
        queries = sample.toArrow().sort_by("id")
        if not len(pairs):
            return 1, 1.0
        neighbour_buckets = index.nearest_buckets(
            _to_matrix(pairs["vector"], self.dimension), 1
        )
        pair_query_ids = pairs["query_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"], self.dimension)
        probes = 1
        while True:
            query_buckets = zip(
                queries["id"].to_numpy(), index.nearest_buckets(query_vectors, probes)
            )
            hits = sum(
                np.isin(neighbour_buckets[pair_query_ids == query_id], buckets)
                .any(axis=1)
                .sum()
                for query_id, buckets in query_buckets
            )
            if hits >= recall * len(pairs) or probes >= index.buckets:
                return probes, hits / len(pairs)
            probes += max(probes // 4, 1)


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(column), dimension))
    matrix[np.arange(dimension) < pc.list_value_length(column).to_numpy()[:, None]] = (
        pc.list_flatten(column).to_numpy()
    )
    return matrix


def _top_k_in_block(block: pa.Table, dimension: int, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates within one block of a bucket.

    Matrix multiplication rounds differently across blocks, so it is only used to build a shortlist, with a tolerance
    for rounding error. Final scores are summed left to right, so a pair gets the same score in every block.
    """
    is_query = block["is_query"].to_numpy()
    ids = block["id"].to_numpy()
    matrix = _to_matrix(block["vector"], dimension)
    queries = matrix[is_query]
    query_ids = ids[is_query]
    vectors = matrix[~is_query]
    vector_ids = ids[~is_query]
    not_self = query_ids[:, None] != vector_ids
    approx_scores = np.where(not_self, queries @ vectors.T, -np.inf)
    kth = max(len(vectors) - k, 0)
    tolerance = (
        4
        * dimension
        * np.finfo(float).eps
        * (np.abs(queries) @ np.abs(vectors).max(axis=0))
    )
    query_idx, vector_idx = np.nonzero(
        not_self
        & ~(
            approx_scores
            < (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
    )
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _SHORTLIST_BATCH_SIZE):
        batch = slice(start, start + _SHORTLIST_BATCH_SIZE)
        scores[batch] = np.cumsum(
            queries[query_idx[batch]] * vectors[vector_idx[batch]], axis=1
        )[:, -1]
    top_k = np.lexsort((vector_ids[vector_idx], -scores, query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vector_ids[vector_idx[top_k]],
            "score": scores[top_k],
        }
    )
