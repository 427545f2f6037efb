from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_rows
from tillhouse.llm import neighbours
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.polytope import CrossPolytopeLSH, hadamard_transform
from tillhouse.llm.queries import embedding_neighbours


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    conflicting_columns = dict.fromkeys(
        ("id", "vector", "rank", "score"), columns["vec_id"]
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def compute_recall(rows, ids, matrix, query_ids, k):
    """Return recall@k against brute-force search, asserting that ``rows`` are ranked by exact score."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    assert {row[0] for row in rows} == {*query_ids}
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[index_by_id[query_id]], axis=1)[:, -1]
        exact_ranking = [
            ids[i] for i in np.lexsort((ids, -scores)) if ids[i] != query_id
        ]
        query_rows = sorted(row for row in rows if row[0] == query_id)
        retrieved_ids = {row[2] for row in query_rows}
        ranked_ids = [vec_id for vec_id in exact_ranking if vec_id in retrieved_ids]
        assert (
            query_rows
            == [
                (query_id, rank, vec_id, scores[index_by_id[vec_id]])
                for rank, vec_id in enumerate(ranked_ids, 1)
            ]
            and len(query_rows) == k
        )
        hits += len(retrieved_ids & {*exact_ranking[:k]})
    return hits / (k * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(np.kron(h2, h2), h2) / 8**0.5
    )


def test_multiprobe_expands_from_primary_bucket_to_all_buckets():
    index = CrossPolytopeLSH(5, 2, 10, 0)
    vectors = np.random.default_rng(0).normal(size=(30, 5))
    buckets = [index.nearest_buckets(vectors, n_probes) for n_probes in (1, 9, 1024)]
    assert np.array_equal(index.nearest_buckets(vectors * 2.0**600, 1), buckets[0])
    assert all(
        {*primary} < {*nearby} < {*full} and len({*full}) == 2048
        for primary, nearby, full in zip(*buckets)
    )


def test_clustered_vectors_need_few_probes_and_ties_break_by_id(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_VECTORS", 40)
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 10)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 24))[np.arange(1500) % 30] + rng.normal(
        0, 0.2, (1500, 24)
    )
    matrix *= rng.uniform(0.9, 1, (1500, 1))
    matrix[1000:] = matrix[0]
    vectors_df = embeddings(spark, list(enumerate(matrix)))
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 23 = 0"), 10, tables=8
    )
    assert (
        result.probes <= 4
        and compute_recall(
            collect_rows(result.rows), range(1500), matrix, range(0, 1500, 23), 10
        )
        >= 0.9
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid = [None, [], [0, 0], [1, None], [1, nan], [1, inf], [-inf, 1]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-3, 1]),
        (4, [2]),
        (3, [2, 5]),
        (None, [9, 9]),
        *enumerate(invalid, 10),
    ]
    vectors_df = embeddings(spark, rows)
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"),
        20,
        recall=0,
        tables=1,
    )
    assert sorted(collect_rows(result.rows)) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -3.0),
    ]


def test_empty_table(spark):
    assert (
        find_nearest_neighbours(
            embeddings(spark, []), embeddings(spark, []), 20
        ).rows.count()
        == 0
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    arrow_table = pq.read_table(f"{sample_dir('sf0.1')}/embeddings.parquet")
    ids = arrow_table["vec_id"].to_pylist()
    matrix = np.array(arrow_table["embedding"].to_pylist())
    rows = collect_rows(embedding_neighbours(spark, sample_dir("sf0.1")))
    assert (
        rows == sorted(rows)
        and compute_recall(
            rows, ids, matrix, [vec_id for vec_id in ids if vec_id % 20 == 0], 20
        )
        >= 0.9
    )
