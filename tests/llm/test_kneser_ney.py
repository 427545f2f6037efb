from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    run_reference_sql,
)
from tillhouse.llm import tallies
from tillhouse.llm.arrays import hash_columns
from tillhouse.llm.hash_arrays import HashTable, get_shard_ids
from tillhouse.llm.kneser_ney import LanguageModel, score_texts, train_language_model
from tillhouse.llm.queries import language_model_scores


def generate_zipf_text(seed, n_words):
    return " ".join(
        f"W{rank}" for rank in np.random.default_rng(seed).zipf(1.3, n_words)
    )


def ngrams(text, order):
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def build_reference_scorer(texts, order):
    """Build a pure-Python reference scorer using interpolated modified Kneser-Ney smoothing."""
    counts = {order: Counter(gram for text in texts for gram in ngrams(text, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts = {}
    totals = Counter()
    backoff_mass = defaultdict(float)
    for n, gram_counts in counts.items():
        count_freqs, discounts[n] = Counter(gram_counts.values()), [0, 0.5, 1, 1.5]
        if all(count_freqs[count] for count in range(1, 5)):
            scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            estimates = [
                k - (k + 1) * scale * count_freqs[k + 1] / count_freqs[k]
                for k in (1, 2, 3)
            ]
            discounts[n] = [0, *estimates] if min(estimates) > 0 else discounts[n]
        for gram, count in gram_counts.items():
            totals[gram[:-1]] += count
            backoff_mass[gram[:-1]] += discounts[n][min(count, 3)]

    def compute_probability(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        count = counts[len(gram)][gram]
        context = gram[:-1]
        lower_prob = compute_probability(gram[1:])
        discounted = count - discounts[len(gram)][min(count, 3)]
        return (
            (discounted + backoff_mass[context] * lower_prob) / totals[context]
            if totals[context]
            else lower_prob
        )

    return lambda text: sum(
        log10(compute_probability(gram)) for gram in ngrams(text, order)
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_and_probabilities_sum_to_one(spark, root, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "twice over",
        "twice over",
        generate_zipf_text(0, 30_000),
    ]
    train_texts += [generate_zipf_text(seed, 40) for seed in range(60)]
    docs = documents(spark, [(None, text) for text in train_texts])
    model = train_language_model(docs, root, order=order, shard_bytes=30_000)
    assert LanguageModel.load(spark, root) == model and model.shards > 3
    texts = [*train_texts, "never seen before", "é É", generate_zipf_text(99, 500)]
    scored = collect_by_doc_id(score_texts(documents(spark, enumerate(texts)), model))
    reference_scorer = build_reference_scorer(train_texts, order)
    for doc_id, text in enumerate(texts):
        assert scored[doc_id]["score"] == pytest.approx(
            reference_scorer(text), rel=1e-9
        )

    ids = np.arange(2 * model.n_distinct)
    vocab_ids = [0, *ids[model.table(1).find(hash_columns([ids]))[0] > 0]]
    for context in ([], [2], [2, 3], [0, 2]):
        sequences = np.array([[*context, word_id] for word_id in vocab_ids])
        offsets = sequences.shape[1] * np.arange(len(sequences) + 1)
        counts = (
            model.table(n).find(keys)
            for n, keys in enumerate(model.keys(sequences.ravel(), offsets), 1)
        )
        assert model.probabilities(counts, offsets).reshape(sequences.shape)[
            :, -1
        ].sum() == pytest.approx(1)


def test_scores_match_reference_with_multi_hop_exchange_and_no_mapped_shards(
    spark, root, monkeypatch
):
    monkeypatch.setattr(tallies, "FAN_OUT", 3)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_zipf_text(seed % 20, 40) for seed in range(30)),
    ]
    docs = documents(spark, enumerate(train_texts))
    model = train_language_model(docs, root, order=2, shard_bytes=1000, mapped_shards=0)
    assert len(tallies.Exchange.among(model.shards).spans) == 3
    texts = [*train_texts, "never seen before"]
    scored = collect_by_doc_id(
        score_texts(documents(spark, enumerate(texts)), model, mapped_shards=0)
    )
    expected = map(build_reference_scorer(train_texts, 2), texts)
    assert [scored[doc_id]["score"] for doc_id in range(len(texts))] == pytest.approx(
        list(expected), rel=1e-9
    )


@pytest.mark.parametrize("size", [0, 1, 17, 50_000])
def test_hash_table_returns_stored_counts_and_zero_for_missing_keys(tmp_path, size):
    rng = np.random.default_rng(size)
    table = HashTable(f"file:{tmp_path}/counts", 3, 2)
    keys = rng.integers(0, 2**64, 2 * size + 9, np.uint64)
    counts = rng.integers(1, [[2**40], [3]], (2, 2 * size + 9))
    counts[:, size:] = 0
    for shard in (0, 1, 2, 2):
        indices = np.flatnonzero(get_shard_ids(keys[:size], 3) == shard)
        table.write(shard, keys[indices], counts[:, indices])
    assert np.array_equal(table.find(keys), counts)


def test_model_on_non_local_filesystem_is_copied_to_workers(spark, tmp_path):
    docs = documents(spark, [(1, "a b a"), (2, "b a")])
    model = train_language_model(docs, f"{tmp_path}/model", order=2)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./shelf", tmp_path.as_uri()
    )
    assert collect_by_doc_id(
        score_texts(docs, LanguageModel.load(spark, "viewfs://models/shelf/model"))
    ) == collect_by_doc_id(score_texts(docs, model))


def test_empty_tables(spark, root):
    model = train_language_model(documents(spark, []), root)
    assert score_texts(documents(spark, []), model).count() == 0
    assert tuple(
        score_texts(documents(spark, [(1, "all unknown")]), model).first()
    ) == (1, 3, 0, 0.0, 0.0, 1.0)


def test_sample_corpus(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet")
    train_ids = [
        doc_id
        for doc_id in docs["doc_id"].to_pylist()
        if crc32(str(doc_id).encode()) % 5 != 1
    ]
    expected = run_reference_sql(
        "unigram_scores", documents=docs, training=pa.table({"doc_id": train_ids})
    )
    scored = collect_by_doc_id(language_model_scores(spark, sample_dir("sf0.01")))
    assert {doc_id for doc_id, row in scored.items() if not row["held_out"]} == {
        *train_ids
    }
    for doc_id, row in expected.items():
        assert {name: scored[doc_id][name] for name in row} == pytest.approx(row)
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in scored.values()
            if row["held_out"]
        )
        > 0
    )
