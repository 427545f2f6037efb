from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_REGEX,
    documents,
    keeps_own_columns,
    generate_text,
)
from tests.support import collect_multiset, get_physical_plan, collect_rows
from tillhouse.llm.mixing import named_weights, plan_mix, cyclic_weights
from tillhouse.llm.queries import source_mix


def compute_reference_targets(sizes, weights):
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in sizes.keys() - capped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return {name: capped.get(name, scale * weights[name]) for name in sizes}
        capped |= over_cap


def assert_meets_targets(allocation, rows):
    """Assert that the allocation of ``(doc_id, text, lang, source)`` rows meets targets for cyclic weights 5, 2, 1."""
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, _, source in rows:
        assert (
            allocation[doc_id].size == len(WORD_REGEX.findall(text or ""))
            and 0 <= allocation[doc_id].copies <= 3
        )
        sizes[source] += allocation[doc_id].size
        sampled_sizes[source] += allocation[doc_id].size * allocation[doc_id].copies
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = compute_reference_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)}
    )
    for doc_id, *_, source in rows:
        assert (allocation[doc_id].source_size, allocation[doc_id].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
    for name in sizes:
        max_doc_size = max(allocation[row[0]].size for row in rows if row[3] == name)
        assert abs(sampled_sizes[name] - targets[name]) <= max_doc_size / 2 + 1e-6


def test_edge_case_sources_meet_capped_targets(spark):
    counts = {"Z": 2, "a": 300, "b": 20, "é": 45, "￿": 60, "🙂": 60, None: 80}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 40), "en", name)
        for doc_id, name in enumerate(sources)
    ]
    rows += [(-1 - i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, None, "wordless")
    ]
    allocation = plan_mix(
        documents(spark, rows), cyclic_weights([5, 2, 1])
    ).allocation()
    assert_meets_targets({row.doc_id: row for row in allocation.collect()}, rows)
    assert collect_multiset(
        plan_mix(
            documents(spark, rows[::-1], 7), cyclic_weights([5, 2, 1])
        ).allocation()
    ) == collect_multiset(allocation)


def test_sampling_is_weighted_by_importance_with_fixed_sample_size(spark):
    docs = spark.range(20_100).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        "'web' AS source",
        "IF(id >= 20000, 100, 1 + id % 2 * 4) AS merit",
    )
    mix = plan_mix(docs, lit(1.0), share=1.4, importance=lambda size: col("merit"))
    counts = Counter(merit for (merit,) in collect_rows(mix.documents(), "merit"))
    assert counts.total() == 28_140 and counts[100] == 200
    assert (counts[1] - 10_000, counts[5] - 10_000) == pytest.approx(
        (7940 / 6, 7940 * 5 / 6), abs=250
    )


def test_sampling_selects_lowest_odds_ratios(spark):
    docs = documents(
        spark,
        [(doc_id, generate_text(doc_id, 1 + doc_id % 9)) for doc_id in range(400)],
    )
    uniform_expr = "shiftrightunsigned(xxhash64(0, doc_id, text), 12) / pow(2, 52)"
    rows = collect_rows(docs.selectExpr("doc_id", "1 + doc_id % 9", uniform_expr))
    target_size = 0.3 * sum(size for _, size, _ in rows)
    total_mass = sum(size * size for _, size, _ in rows)
    ranked = sorted(
        (u / (1 - u) * (total_mass / (target_size * size) - 1), doc_id, size)
        for doc_id, size, u in rows
    )
    n_sampled = min(
        range(400),
        key=lambda n: abs(sum(size for *_, size in ranked[:n]) - target_size),
    )
    mixed_df = plan_mix(
        docs, lit(1.0), share=0.3, importance=lambda size: size
    ).documents()
    assert collect_multiset(mixed_df, "doc_id") == Counter(
        (doc_id,) for _, doc_id, _ in ranked[:n_sampled]
    )


def test_mixing_preserves_columns_and_avoids_python_udfs(spark):
    rows = [(1, "a b", "en", "x")] * 2 + [
        (2, "c d e", "en", None),
        (3, generate_text(0, 30_000), "en", "unwanted"),
    ]
    mixed_df = plan_mix(
        documents(spark, rows), named_weights({"x": 1, None: 1})
    ).documents()
    assert collect_multiset(mixed_df, "doc_id") == {
        (1,): 6,
        (2,): 3,
    } and keeps_own_columns(mixed_df)
    assert not any(
        operator in get_physical_plan(mixed_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_empty_table(spark):
    mix = plan_mix(documents(spark, []), cyclic_weights([1]))
    assert mix.allocation().count() == mix.documents().count() == 0


def test_sample_corpus(spark, sample_dir):
    docs = pq.read_table(
        f"{sample_dir('sf0.01')}/documents.parquet",
        columns=["doc_id", "text", "lang", "source"],
    )
    allocation = {
        row.doc_id: row for row in source_mix(spark, sample_dir("sf0.01")).collect()
    }
    assert_meets_targets(allocation, [tuple(row.values()) for row in docs.to_pylist()])
    assert all(row.taken == row.size * row.copies for row in allocation.values())
