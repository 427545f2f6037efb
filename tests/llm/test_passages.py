import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    keeps_own_columns,
    generate_text,
)
from tests.support import collect_multiset, count_shuffled_rows
from tillhouse.llm.chunking import GEAR_TABLE, chunk_texts, compute_gear_hashes
from tillhouse.llm.passages import remove_passages_from_texts, drop_repeated_passages
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.texts import Texts
from tillhouse.runtime.scratch import materialize


def get_chunks(*values):
    texts = Texts(pa.array(values, pa.string()))
    starts, ends, offsets = chunk_texts(texts, 20)
    chunks = [texts.data[start:end].tobytes() for start, end in zip(starts, ends)]
    return [chunks[start:end] for start, end in zip(offsets, offsets[1:])]


def remove_passages_brute_force(texts, min_words=50):
    """Remove word windows seen in earlier texts and return ``(remaining text, removed word count)`` for each text."""
    seen, results = set(), []
    for text in map(str.encode, texts):
        spans, mask = [match.span() for match in re.finditer(rb"\S+", text)], np.zeros(
            len(text), bool
        )
        windows = [
            slice(first[0], last[1])
            for first, last in zip(spans, spans[min_words - 1 :])
        ]
        for window in windows:
            mask[window] |= text[window] in seen
        seen.update(text[window] for window in windows)
        results.append(
            (
                np.frombuffer(text, np.uint8)[~mask].tobytes().decode(),
                sum(mask[start] for start, _ in spans),
            )
        )
    return results


def run_passage_removal(spark, texts, **options):
    results = collect_by_doc_id(
        remove_passages_from_texts(documents(spark, enumerate(texts)), **options)
    )
    return [
        (results[doc_id]["text"], results[doc_id]["removed_words"])
        for doc_id in range(len(texts))
    ]


def test_gear_hashes_match_rolling_hash_reference():
    text_bytes = np.frombuffer(generate_text(0, 50).encode(), np.uint8)
    expected = [0]
    for byte in text_bytes:
        expected.append((2 * expected[-1] + int(GEAR_TABLE[byte])) % 2**16)
    assert compute_gear_hashes(text_bytes).tolist() == expected[1:]


def test_chunking_is_lossless_and_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n_words, n_words) for n_words in range(60)),
    ]
    batched_chunks = get_chunks(*texts)
    assert batched_chunks == [get_chunks(text)[0] for text in texts]
    assert [b"".join(chunks).decode() for chunks in batched_chunks] == [
        text or "" for text in texts
    ]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(0, 2000)
    before, after = get_chunks(text, f"{text[:500]}inserted{text[500:]}")
    assert len(before) > 200 and len({*before} - {*after}) <= 3


def test_removes_passages_of_at_least_fifty_words_and_keeps_first_occurrence(spark):
    rows, expected = [], {}
    for seed in range(120):
        n_words = (49, 50, 51, 400)[seed % 4]
        passage = generate_text(seed, n_words)
        for i in range(3):
            doc_id = 10 * seed + i
            prefix = f"{generate_text(1000 + doc_id, seed)}{i} "
            suffix = f" {i}{generate_text(5000 + doc_id, 30)}"
            rows.append((doc_id, prefix + passage + suffix))
            expected[doc_id] = (
                (prefix + suffix, n_words) if i and n_words >= 50 else (rows[-1][1], 0)
            )
    results = collect_by_doc_id(
        remove_passages_from_texts(documents(spark, rows[::-1]))
    )
    assert {
        doc_id: (row["text"], row["removed_words"]) for doc_id, row in results.items()
    } == expected
    (span,) = results[11]["passages"]
    assert dict(rows)[11].encode()[
        span["start"] : span["end"]
    ].decode() == generate_text(1, 50)


def test_earlier_partial_match_does_not_mask_duplicate_passage(spark):
    texts = []
    for seed in range(30):
        words = generate_text(seed, 52).split()
        for i, excerpt in enumerate((words[:48], words, words)):
            texts.append(
                f"{generate_text(100 + len(texts), 20)}{i} {' '.join(excerpt)} {i}{generate_text(200 + len(texts), 20)}"
            )
    results = run_passage_removal(spark, texts)
    assert [n_removed for _, n_removed in results] == [
        0,
        0,
        52,
    ] * 30 and results == remove_passages_brute_force(texts)


@pytest.mark.parametrize("min_words, radius", [(50, 20), (50, 4), (7, 20)])
def test_removes_periodic_and_short_word_passages(spark, min_words, radius):
    rng = np.random.default_rng(0)
    passages = [
        "and " * 69,
        "a " * 50,
        "b " * 49,
        "to and fro " * 40,
        "é\n" * 3000,
        "é " * 60,
    ]
    passages += [" ".join(rng.choice(list("cdefghij"), 50)) + " " for _ in range(40)]
    texts = [
        f"{generate_text(i, 20)}{i} {passage}{i}{generate_text(100 + i, 20)}"
        for i, passage in enumerate(passages * 2)
    ]
    assert run_passage_removal(
        spark, texts, min_words=min_words, radius=radius
    ) == remove_passages_brute_force(texts, min_words)


def test_handles_edge_case_rows_and_high_frequency_passage(spark, no_broadcasts):
    passage = generate_text(0, 70)
    long_text = generate_text(1, 30_000)
    intra_doc_passage = generate_text(2, 60)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (None, passage),
    ]
    unchanged_rows += [(21, f"{intra_doc_passage}\n{intra_doc_passage}"), (23, "other")]
    skewed_rows = [(doc_id, f"{doc_id}\n{passage}") for doc_id in range(100, 200)]
    affected_rows = [
        (22, f"{long_text} {passage} + {passage}"),
        (23, f"{passage} x"),
        (23, f"{passage} x"),
        (24, passage),
    ]
    deduped_df = drop_repeated_passages(
        documents(spark, unchanged_rows + skewed_rows + affected_rows)
    )
    expected = [
        *unchanged_rows,
        *((doc_id, f"{doc_id}\n") for doc_id, _ in skewed_rows),
        (22, f"{long_text}  + "),
        (23, " x"),
        (23, " x"),
    ]
    assert collect_multiset(deduped_df, "doc_id", "text") == {
        row: expected.count(row) for row in expected
    } and keeps_own_columns(deduped_df)


def test_unchanged_texts_are_not_shuffled(spark, no_broadcasts):
    texts = [generate_text(seed % 490, 60) for seed in range(500)]
    deduped_df = remove_passages_from_texts(
        materialize(documents(spark, enumerate(texts)))
    )
    assert count_shuffled_rows(deduped_df) < 100
    assert collect_multiset(deduped_df, "doc_id", "removed_words") == {
        (doc_id, 60 * (doc_id >= 490)): 1 for doc_id in range(500)
    }


def test_empty_table(spark):
    assert remove_passages_from_texts(documents(spark, [])).count() == 0


def test_removes_all_fifty_word_duplicates_and_keeps_unique_text_in_sample_corpus(
    spark, sample_dir
):
    results = collect_by_doc_id(repeated_passages(spark, sample_dir("sf0.01")))
    seen_windows = set()
    seen_shingles = set()
    min_chunk_bytes = 21
    for row in (
        pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        text, passages = row["text"].encode(), results[row["doc_id"]]["passages"]
        removed_mask, seen_mask = np.zeros((2, len(text)), bool)
        for passage in passages:
            removed_mask[passage["start"] : passage["end"]] = True
            assert len(text[passage["start"] : passage["end"]].split()) >= 50
        assert (
            results[row["doc_id"]]["text"].encode()
            == np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        )

        spans = [match.span() for match in re.finditer(rb"\S+", text)]
        windows = [slice(first[0], last[1]) for first, last in zip(spans, spans[49:])]
        assert all(
            removed_mask[window].all()
            for window in windows
            if hash(text[window]) in seen_windows
        )
        shingles = [
            hash(text[start : start + min_chunk_bytes])
            for start in range(len(text) - min_chunk_bytes + 1)
        ]
        for start in (
            start for start, shingle in enumerate(shingles) if shingle in seen_shingles
        ):
            seen_mask[start : start + min_chunk_bytes] = True
        assert seen_mask[removed_mask].all()
        seen_windows.update(hash(text[window]) for window in windows)
        seen_shingles.update(shingles)
