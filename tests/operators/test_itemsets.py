from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.support import create_df, collect_rows
from tillhouse.operators import itemsets


@pytest.mark.parametrize(
    ("wide_baskets", "per_task"),
    [(4, 50), (5, itemsets.BASKETS_PER_TASK)],
    ids=["in many tasks", "with a frequent set of forty"],
)
def test_frequent_itemsets_match_brute_force_counts(
    spark, monkeypatch, wide_baskets, per_task
):
    rng = Random(2)
    baskets = [rng.sample(range(35, 47), rng.randint(1, 6)) for _ in range(400)]
    baskets += [list(range(40))] * wide_baskets
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3)
        for items in combinations(sorted(basket), size)
    )

    monkeypatch.setattr(itemsets, "BASKETS_PER_TASK", per_task)
    monkeypatch.setattr(itemsets, "CANDIDATES_PER_TASK", per_task)
    result_df = itemsets.find_frequent_itemsets(
        create_df(spark, enumerate(baskets), basket="bigint", items="array<bigint>"),
        5,
        3,
    )
    assert sorted(collect_rows(result_df)) == sorted(
        (list(items), count) for items, count in counts.items() if count >= 5
    )


def test_no_itemsets_when_frequent_items_never_cooccur(spark):
    baskets_df = create_df(
        spark,
        [(n, [n % 2, 10 + n]) for n in range(20)],
        basket="bigint",
        items="array<bigint>",
    )
    assert itemsets.find_frequent_itemsets(baskets_df, 5, 4).isEmpty()


def test_prunes_candidates_with_infrequent_subsets(spark):
    pairs_df = create_df(
        spark, [([1, 2],), ([1, 3],), ([1, 4],), ([2, 3],)], items="array<bigint>"
    )
    assert collect_rows(itemsets.generate_candidate_itemsets(pairs_df, 3)) == [
        ([1, 2, 3],)
    ]
