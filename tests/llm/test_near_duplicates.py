import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_own_columns,
    generate_text,
)
from tests.support import collect_multiset, collect_rows
from tillhouse.llm.arrays import mix64
from tillhouse.llm.darts import WeightedSets, compute_dart_signatures
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillhouse.llm.queries import near_duplicates


def mutate_text(text, n_changes, seed):
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_changes):
        words[i] = f"new{seed}"
    return " ".join(words)


def shingle_occurrences(text):
    words = (text or "").encode().lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {
        (shingle, occurrence)
        for shingle, count in counts.items()
        for occurrence in range(count)
    }


def brute_force_clusters(rows):
    shingles = {doc_id: shingle_occurrences(text) for doc_id, text in rows}
    clusters = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if 9 * len(shingles[left] & shingles[right]) >= 4 * (
            len(shingles[left]) + len(shingles[right])
        ):
            min_id, max_id = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in clusters.items()
            }
    return clusters


@pytest.mark.parametrize("elements", [1, 5, 3000])
def test_signature_match_rate_estimates_weighted_jaccard(elements):
    weights_a, weights_b = np.random.default_rng(elements).lognormal(
        0.5, 1, (2, elements)
    )
    element_hashes = np.tile(mix64(np.arange(elements)), 2)
    sets = WeightedSets(
        element_hashes,
        np.append(weights_a, weights_b),
        elements * np.array([0, 1, 2, 2]),
    )
    signatures = compute_dart_signatures(sets, 4000)
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (
        np.mean(signatures[0] == signatures[1]) == pytest.approx(jaccard, abs=0.03)
        and not signatures[2].any()
    )
    single_set = WeightedSets(
        sets.elements[:elements], weights_b, np.array([0, elements])
    )
    assert np.array_equal(compute_dart_signatures(single_set, 4000)[0], signatures[1])


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(crowded=5, chunk_members=7)],
    ids=["default", "tiny tiles"],
)
def test_clusters_match_brute_force(spark, likeness):
    chain = [generate_text(1, 100)]
    for seed in range(12):
        chain.append(mutate_text(chain[-1], 2, seed))
    near_threshold = [
        mutate_text(generate_text(2, 150), 1 + seed % 4, seed) for seed in range(60)
    ]
    shared_prefix = [
        f"{generate_text(3, 100)} {generate_text(100 + seed, 5 + seed)}"
        for seed in range(40)
    ]
    at_threshold = [
        generate_text(4, 44),
        generate_text(4, 36),
        generate_text(5, 44),
        generate_text(5, 35),
    ]
    repetitive = ["a b c d e " * repeats for repeats in (2, 20, 22)]
    texts = [
        *chain,
        *near_threshold,
        *shared_prefix,
        *at_threshold,
        *repetitive,
        *[generate_text(6, 9)] * 30,
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    assert dict(
        collect_rows(cluster_near_duplicates(documents(spark, rows), likeness))
    ) == brute_force_clusters(rows)


def test_deduplicates_edge_case_rows(spark, no_broadcasts):
    long_text = generate_text(0, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ONE "),
        (21, long_text),
        (22, mutate_text(long_text, 50, 1)),
        (23, long_text[:90_000]),
    ]
    rows += [(30, "same row"), (30, "same row"), (None, "one"), (None, "one")]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    expected_ids = [0, *range(3, len(EDGE_CASE_TEXTS)), 21, 23, 30, None, None]
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    ) and keeps_own_columns(deduped_df)


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet").to_pylist()
    expected = brute_force_clusters([(row["doc_id"], row["text"]) for row in docs])
    result_df = near_duplicates(spark, sample_dir("sf0.001"))
    assert collect_multiset(result_df) == {
        (doc_id, min_id, doc_id == min_id): 1 for doc_id, min_id in expected.items()
    }
