"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures and exact verification.

Two documents are linked if the weighted Jaccard similarity of their word shingle counts meets a threshold, and
clusters are the connected components. Three stages narrow the search so that only candidate texts are shuffled:

1. Deduplicate documents with identical shingles, keeping one representative.
2. Form candidate groups of documents that share a band and most of their signature. Each cluster lies in one group.
3. Compare the texts exactly within each candidate group.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    min_by,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import lengths_to_bounds, hash_columns, concat_ranges
from tillhouse.llm.darts import build_weighted_shingles, compute_dart_signatures
from tillhouse.llm.similar_sets import build_similarity_edges
from tillhouse.llm.texts import Texts, binary_column
from tillhouse.llm.workers import Columns, add_text_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import Materializer, materialize, working_tables

# Probability that two documents exactly at the threshold match in too few signature coordinates to be compared.
_SIGNATURE_MISS_PROBABILITY = 1e-5
_COORDINATE_BYTES = 4
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``: by default 5 in
    100,000 at the threshold, and 2 in 10 billion at 0.9. ``crowded`` and ``chunk_members`` only affect how the work
    is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    crowded: int = 8192
    chunk_members: int = 512

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching coordinates, which near duplicates reach with very high probability."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            sum(miss_prob <= _SIGNATURE_MISS_PROBABILITY for miss_prob in binomial_cdf),
            1,
        )

    def sign(self, texts: pa.Array) -> Columns:
        """Compute a 128-bit digest and a DartMinHash signature of each text's weighted shingles."""
        sets = build_weighted_shingles(texts, self.shingle_words)
        hash_inputs = [sets.elements, sets.weights], [sets.weights, sets.elements]
        digests = np.stack(
            [
                np.add.reduceat(hash_columns(cols), sets.bounds[:-1])
                for cols in hash_inputs
            ],
            axis=1,
        )
        return [
            _rows_to_binary(digests),
            _rows_to_binary(
                compute_dart_signatures(sets, self.coordinates).astype("<u4")
            ),
        ]

    def coordinate_sets(self, signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert signatures to sets of hashed (coordinate, value) pairs."""
        values = Texts(signatures).data.view("<u4")
        elements = hash_columns([np.arange(len(values)) % self.coordinates, values])
        return elements, self.coordinates * np.arange(len(signatures) + 1)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert texts to sets with one element per shingle occurrence, so plain Jaccard equals weighted Jaccard."""
        shingles, counts, bounds = build_weighted_shingles(texts, self.shingle_words)
        return (
            hash_columns([np.repeat(shingles, counts), concat_ranges(0, counts)]),
            lengths_to_bounds(counts)[bounds],
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its cluster of transitive near duplicates.

    Texts are compared in full, and the threshold is inclusive. Texts shorter than a shingle match only if all their
    words do; null, empty and blank texts form one cluster. Rows that share an id are treated as one document, linked
    through any of its texts. Rows with a null id are not compared and get a null ``class_id``. Empty input returns
    no rows, and other columns are ignored.
    """
    clustered_df = lookup(
        docs.select("doc_id"), _find_duplicate_members(docs, config), "doc_id"
    )
    return clustered_df.select(
        "doc_id", coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the lowest id per ``cluster_near_duplicates`` cluster, plus all rows with a null id."""
    retained_df = lookup(
        docs,
        _find_duplicate_members(docs, config).select("doc_id"),
        "doc_id",
        "left_anti",
    )
    if (
        docs.groupBy("doc_id")
        .agg(count("doc_id").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return retained_df
    deduped_df = (
        retained_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(min_by(struct("*"), xxhash64("text")))
    )
    return (
        deduped_df.toDF("id", "document")
        .select("document.*")
        .union(retained_df.filter("doc_id IS NULL"))
    )


def _find_duplicate_members(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the one with the lowest id in each cluster."""
    texts_df = docs.select(col("doc_id").cast("long").alias("id"), "text").filter(
        "id IS NOT NULL"
    )
    with working_tables(docs.sparkSession) as store:
        hashed_df = store(
            add_text_columns(
                texts_df,
                ["id"],
                config.sign,
                "digest binary, signature binary",
                _SLICE_BYTES,
            )
        )
        unique_df = store(
            hashed_df.groupBy("digest").agg(
                F.min("id").alias("id"), first("signature").alias("signature")
            )
        )
        exact_edges_df = lookup(
            hashed_df.select("id", "digest"),
            unique_df.selectExpr("digest", "id AS other"),
            "digest",
            "inner",
        )
        candidates_df = _find_candidate_groups(
            unique_df.select("id", "signature"), config, store
        )

        payloads_df = store(
            lookup(texts_df, candidates_df.select("id"), "id", "left_semi").toDF(
                "id", "payload"
            )
        )
        sizes_df = payloads_df.groupBy("id").agg(
            F.sum(octet_length("payload")).alias("bytes")
        )
        members_df = store(candidates_df.join(sizes_df, "id"))
        chunk_size = config.chunk_members
        edges_df = build_similarity_edges(
            members_df,
            payloads_df,
            config.shingle_sets,
            config.threshold,
            chunk_size,
            store,
        )
        clusters_df = connected_components(
            edges_df.union(exact_edges_df.select("id", "other")), store
        )
        return materialize(clusters_df.toDF("doc_id", "class_id"))


def _find_candidate_groups(
    signatures_df: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return the ``id``, ``group`` and group ``pivot`` of each document whose signature is similar to another's."""
    members_df = store(
        _find_shared_buckets(
            _keys(signatures_df, config.bands, config.band_size), store
        )
    )
    hot_bucket_ids_df = members_df.filter(col("members") > config.crowded).select("id")
    if not hot_bucket_ids_df.isEmpty():
        rebucketed_df = _rebucket_by_rare_coordinates(
            signatures_df.join(hot_bucket_ids_df, "id", "left_semi"), config, store
        )
        members_df = store(
            members_df.filter(col("members") <= config.crowded).unionByName(
                rebucketed_df
            )
        )
    bucket_counts_df = store(members_df.groupBy("id").agg(count("*").alias("buckets")))
    payloads_df = store(
        lookup(signatures_df, bucket_counts_df.select("id"), "id", "left_semi").toDF(
            "id", "payload"
        )
    )
    members_df = members_df.withColumn(
        "bytes", lit(_COORDINATE_BYTES * config.coordinates)
    )
    min_jaccard = config.least_agreement / (
        2 * config.coordinates - config.least_agreement
    )
    edges_df = build_similarity_edges(
        members_df,
        payloads_df,
        config.coordinate_sets,
        min_jaccard,
        config.chunk_members,
        store,
    )

    non_roots_df = connected_components(edges_df, store).toDF("id", "group")
    candidates_df = store(
        non_roots_df.union(
            non_roots_df.selectExpr("group AS id", "group").distinct()
        ).join(bucket_counts_df, "id")
    )
    # Use the document that shares the most bands as the pivot, since the others were likely copied from it.
    pivots_df = candidates_df.groupBy("group").agg(
        F.max(struct("buckets", "id"))["id"].alias("pivot")
    )
    return store(lookup(candidates_df.drop("buckets"), store(pivots_df), "group"))


def _keys(signatures_df: DataFrame, n_bands: int, band_size: int) -> DataFrame:
    """Explode each signature into one row per band, with the band's hash as the bucket key ``group``."""
    band_bytes = _COORDINATE_BYTES * band_size
    key_exprs = [
        f"xxhash64({band}, substring(signature, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(n_bands)
    ]
    return signatures_df.selectExpr(
        "id", f"explode(array({', '.join(key_exprs)})) AS group"
    )


def _find_shared_buckets(keyed_df: DataFrame, store: Materializer) -> DataFrame:
    """Return rows in buckets with multiple ``members``, using each bucket's lowest id as the ``pivot``."""
    buckets_df = keyed_df.groupBy("group").agg(
        F.min("id").alias("pivot"), count("*").alias("members")
    )
    return lookup(keyed_df, store(buckets_df.filter("members > 1")), "group", "inner")


def _rebucket_by_rare_coordinates(
    signatures_df: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Use prefix filtering to rebucket documents from oversized LSH buckets, typically caused by a shared passage.

    Two signatures that match in ``m`` of ``k`` coordinates must match in one of the ``k - m + 1`` rarest of each. No
    similar pair is lost, and the shared passage's frequent coordinates no longer generate candidates.
    """
    shared_df = _find_shared_buckets(_keys(signatures_df, config.coordinates, 1), store)
    frequency_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("members"), "group")
    )
    rare_df = shared_df.withColumn("place", frequency_rank).filter(
        col("place") >= config.least_agreement
    )
    return _find_shared_buckets(store(rare_df.select("id", "group")), store)


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    bounds = matrix[:1].nbytes * np.arange(len(matrix) + 1)
    return binary_column(matrix.ravel().view(np.uint8), bounds).cast(pa.binary())
