import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    keeps_own_columns,
    generate_text,
    run_reference_sql,
    table,
)
from tests.support import collect_multiset
from tillhouse.llm.quality import (
    RELATIVE_ERROR,
    filter_quality,
    evaluate_quality,
    learn_thresholds,
    compute_quality_signals,
    sketch_ratios,
)
from tillhouse.llm.queries import quality_verdicts


def generate_symbol_heavy_text(seed):
    """Generate text with a high symbol-to-word ratio."""
    return generate_text(seed, 80).replace(" ", "* ")


def assert_same_signals(actual, expected):
    assert {
        doc_id: {name: actual[doc_id][name] for name in expected[doc_id]}
        for doc_id in actual
    } == expected


def test_edge_case_signals_match_reference_sql(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d a b c",
        "a a a a",
        "a b a",
        "b a b",
        generate_text(1, 30) * 2,
        generate_text(2, 30_000),
    ]
    rows = list(enumerate(texts))
    results = collect_by_doc_id(evaluate_quality(documents(spark, rows, 1)))
    assert_same_signals(
        results, run_reference_sql("text_signals", documents=table(rows))
    )


def test_thresholds_are_learned_per_source_with_fallback_for_small_groups(spark):
    rows = [(doc_id, generate_text(doc_id, 80), "en", None) for doc_id in range(300)]
    rows += [
        (doc_id, generate_symbol_heavy_text(doc_id), None, "markdown")
        for doc_id in range(300, 360)
    ]
    edge_cases = [
        (-1, "en", None),
        (-2, None, "tiny"),
        (-3, "en", "tiny"),
        (-4, "rare", "tiny"),
    ]
    docs_df = documents(
        spark,
        rows
        + [
            (doc_id, generate_symbol_heavy_text(doc_id), *group)
            for doc_id, *group in edge_cases
        ],
    )
    results = collect_by_doc_id(evaluate_quality(docs_df))
    assert {
        doc_id: row["broken_rules"]
        for doc_id, row in results.items()
        if not row["kept"]
    } == dict.fromkeys((-1, -3, -4), ["symbols"])
    assert collect_by_doc_id(filter_quality(docs_df)).keys() == results.keys() - {
        -1,
        -3,
        -4,
    }


def test_thresholds_use_distribution_tail_when_quartiles_are_equal(spark):
    def generate_text_with_duplicate_lines(seed, num_duplicates):
        lines = [" ".join(generate_text(20 * seed + i, 8).split()) for i in range(20)]
        lines[: 2 * num_duplicates + 1 : 2] = ["again"] * (num_duplicates + 1)
        return "\n".join(lines)

    duplicate_counts = {
        "tidy": [0] * 300 + [1, 9],
        "lists": [0] * 270 + [4] * 30 + [1, 9],
    }
    cases = [
        (source, count)
        for source, counts in duplicate_counts.items()
        for count in counts
    ]
    rows = [
        (doc_id, generate_text_with_duplicate_lines(doc_id, count), "en", source)
        for doc_id, (source, count) in enumerate(cases)
    ]
    results = collect_by_doc_id(evaluate_quality(documents(spark, rows)))
    rejected = {
        cases[doc_id]: row["broken_rules"]
        for doc_id, row in results.items()
        if not row["kept"]
    }
    assert rejected == {("tidy", 9): ["duplicate_lines"]}


def test_sketches_are_mergeable_and_accurate(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60).replace(" ", "s" * doc_id + " "))
        for doc_id in range(99)
    ]
    signals_df = compute_quality_signals(documents(spark, rows))
    merged_df = sketch_ratios(signals_df.filter("doc_id < 30")).union(
        sketch_ratios(signals_df.filter("doc_id >= 30"))
    )
    (actual,), (expected,) = (
        learn_thresholds(sketch_df, reach=0).collect()
        for sketch_df in (merged_df, sketch_ratios(signals_df))
    )
    ratios = [row.word_chars / row.n_words for row in signals_df.collect()]
    assert actual == expected
    quartiles = np.quantile(ratios, [0.25, 0.75], method="inverted_cdf")
    assert list(actual.limits["word_length"]) == pytest.approx(
        quartiles, rel=RELATIVE_ERROR
    )


def test_filter_applies_same_rules_to_duplicates_and_null_ids(spark):
    rows = [
        (None, generate_text(0, 50)),
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (1, generate_text(2, 49)),
    ]
    filtered_df = filter_quality(documents(spark, rows))
    assert collect_multiset(filtered_df, "doc_id") == {
        (None,): 1,
        (1,): 2,
    } and keeps_own_columns(filtered_df)


def test_empty_table(spark):
    assert (
        evaluate_quality(documents(spark, [])).count()
        == filter_quality(documents(spark, [])).count()
        == 0
    )


def test_sample_corpus(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    results = collect_by_doc_id(quality_verdicts(spark, data_dir))
    assert_same_signals(
        results,
        run_reference_sql(
            "text_signals", documents=pq.read_table(f"{data_dir}/documents.parquet")
        ),
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labels = [row for row in labels if not results[row["doc_id"]]["base_failed"]]
    assert (
        np.mean([results[row["doc_id"]]["kept"] == row["quality"] for row in labels])
        > 0.99
    )
