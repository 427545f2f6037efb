from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import collect_multiset
from tillhouse.llm import pieces
from tillhouse.llm.pieces import PieceModel, decode_pieces, sample_pieces
from tillhouse.llm.queries import PIECE_MODEL, read_table, sampled_pieces
from tillhouse.llm.workers import get_tokenizer_path


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


def enumerate_segmentations(text, vocab):
    if not text:
        return [()]
    prefixes = (
        text[:length] for length in range(1, len(text) + 1) if text[:length] in vocab
    )
    return [
        (vocab[prefix], *rest)
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :], vocab)
    ]


@pytest.mark.parametrize(
    ("text", "alpha"),
    [("nation", 0.3), ("été", 0.1), ("an an", 0.1), ("a,  b", 0), ("the", 1)],
)
def test_sampled_segmentations_match_exact_distribution(model, text, alpha):
    segmentations = enumerate_segmentations(f" {text}".encode(), model.pieces)
    weights = np.array(
        [
            np.exp(alpha * model.log_probabilities[list(ids)].sum())
            for ids in segmentations
        ]
    )
    sample_counts = Counter(
        map(
            tuple,
            model.sample(
                pa.array([text] * 40_000), np.arange(40_000), alpha
            ).to_pylist(),
        )
    )
    assert sample_counts.keys() <= {*segmentations}
    assert [sample_counts[ids] / 40_000 for ids in segmentations] == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@given(
    st.lists(st.none() | st.text() | st.text(" ▁\r\nab;é漢🙂"), min_size=1, max_size=5)
)
@settings(deadline=None, database=None)
def test_encoding_round_trips_and_is_independent_of_batching(model, texts):
    column = pa.array(texts, pa.string())
    seeds = np.arange(len(texts))
    ids = model.sample(column, seeds, 0.2)
    assert model.decode(ids).to_pylist() == texts
    assert ids.to_pylist() == [
        model.sample(column[i : i + 1], seeds[i:], 0.2)[0].as_py() for i in seeds
    ]


def test_splitting_long_text_across_lattices_preserves_output(model, monkeypatch):
    column = pa.array([*EDGE_CASE_TEXTS, generate_text(0, 2000)], pa.string())
    expected = model.sample(column, np.arange(len(column)), 0.3)
    monkeypatch.setattr(pieces, "_LATTICE_BYTES", 100)
    assert model.sample(column, np.arange(len(column)), 0.3) == expected


def test_decode_handles_null_special_and_invalid_ids(model):
    id_lists = pa.array(
        [None, [], [1, 2, None, -1, 10**6], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert model.decode(id_lists).to_pylist() == [None, "", "", "�"]


def test_edge_case_rows_round_trip_and_are_deterministic_per_key_and_seed(spark, path):
    text = generate_text(1, 200)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]),
        (None, text),
        (-1, text),
        (-1, text),
        (-2, text),
    ]
    encoded_df = sample_pieces(documents(spark, rows), path)
    assert collect_multiset(decode_pieces(encoded_df, path)) == Counter(rows)
    samples = collect_by_doc_id(encoded_df)
    assert (
        collect_by_doc_id(sample_pieces(documents(spark, rows[::-1], 5), path))
        == samples
    )
    assert samples[-1]["piece_ids"] != samples[-2]["piece_ids"]
    assert (
        collect_by_doc_id(sample_pieces(documents(spark, rows[-1:]), path, seed=1))[-2]
        != samples[-2]
    )
    assert collect_multiset(
        sample_pieces(documents(spark, rows), path, verify=True), "lossless"
    ) == {(True,): len(rows)}


def test_empty_table(spark, path):
    assert decode_pieces(sample_pieces(documents(spark, []), path), path).count() == 0


def test_sentencepiece_decodes_sample_corpus(spark, sample_dir, path):
    processor = SentencePieceProcessor(model_file=path)
    docs = collect_by_doc_id(read_table(spark, sample_dir("sf0.001"), "documents"))
    encoded = collect_by_doc_id(sampled_pieces(spark, sample_dir("sf0.001")))
    assert encoded.keys() == docs.keys()
    assert all(
        processor.decode(row["piece_ids"]) == row["decoded"] == docs[doc_id]["text"]
        for doc_id, row in encoded.items()
    )
