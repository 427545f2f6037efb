from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import collect_multiset, collect_rows
from tillhouse.llm.queries import balanced_shards
from tillhouse.llm.resharding import ShardLayout, read_shards, reshard
from tillhouse.llm.transport import min_cost_flow


def stored(table_dir, *rows_per_file):
    table_dir.mkdir()
    for file_index, rows in enumerate(rows_per_file):
        pq.write_table(
            table(rows),
            table_dir / f"part {file_index}%[x].parquet",
            row_group_size=100,
        )
    return str(table_dir)


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 4, 6)
    sinks = rng.integers(0, 4, 7)
    costs = rng.integers(0, 9, (4, 4))
    supplies = np.bincount(sources, minlength=4)
    capacities = np.bincount(sinks, minlength=4)
    flow = min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) == supplies).all()
        and (flow.sum(0) <= capacities).all()
    )
    assert (flow * costs).sum() == costs[sources, list(permutations(sinks, 6))].sum(
        1
    ).min()


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="hold 4 of 5"):
        min_cost_flow([5], [4], np.zeros((1, 1), int))


def test_reshard_moves_only_excess_rows_and_rewrites_only_affected_files(
    spark, tmp_path, root
):
    row_counts = [1000, 300, 1000, 300]
    rows_per_file = [
        [(10_000 * file_index + i, "nine long") for i in range(num_rows)]
        for file_index, num_rows in enumerate(row_counts)
    ]
    old_layout = ShardLayout.of_table(
        spark, stored(tmp_path / "old", *rows_per_file), 2
    )
    assert old_layout.sizes == [20_000, 6_000]
    new_layout = reshard(spark, old_layout, [13_000, 7_000, 6_000], root)
    assert (
        new_layout.sizes == [13_000, 7_000, 6_000]
        and ShardLayout.load(spark, root) == new_layout
    )
    assert {*sum(old_layout.shards, [])} - {*sum(new_layout.shards, [])} == {
        old_layout.shards[0][1]
    }
    before, after = (
        dict(collect_rows(read_shards(spark, layout), "doc_id", "shard"))
        for layout in (old_layout, new_layout)
    )
    assert Counter((before[doc_id], after[doc_id]) for doc_id in before) == {
        (0, 0): 1300,
        (1, 1): 600,
        (0, 1): 100,
        (0, 2): 600,
    }
    assert reshard(spark, new_layout, new_layout.sizes, f"{root}-again") == new_layout
    assert reshard(
        spark, new_layout, new_layout.capacities([1]), f"{root}-one"
    ).sizes == [26_000]


def test_reshard_prefers_lowest_cost_destination(spark, tmp_path, root):
    old_layout = ShardLayout.of_table(
        spark,
        stored(tmp_path / "old", [(doc_id, "nine long") for doc_id in range(10)]),
        1,
    )
    assert reshard(
        spark, old_layout, [50, 50, 50], root, costs=np.array([[0, 5, 1]])
    ).sizes == [50, 0, 50]


def test_reshard_preserves_edge_case_rows(spark, tmp_path, root):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000), "last"]),
    ]
    old_layout = ShardLayout.of_table(spark, stored(tmp_path / "old", rows, []), 2)
    resharded_df = read_shards(
        spark, reshard(spark, old_layout, old_layout.capacities([1] * 5), root)
    )
    assert collect_multiset(
        resharded_df, "doc_id", "text", "`a.b`", "_metadata"
    ) == Counter((*row, "mine", "mine") for row in rows)


def test_empty_table(spark, tmp_path, root):
    old_layout = ShardLayout.of_table(spark, stored(tmp_path / "old", []), 2)
    new_layout = reshard(spark, old_layout, old_layout.capacities([1, 1, 1]), root)
    assert new_layout.sizes == [0, 0, 0] and read_shards(spark, new_layout).count() == 0


def test_sample_corpus(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pandas()
    texts = docs.set_index("doc_id").text.str.encode("utf-8")
    assignments = balanced_shards(spark, sample_dir("sf0.01")).toArrow().to_pandas()
    assert sorted(
        zip(assignments.doc_id, assignments["size"], assignments.text_crc32)
    ) == sorted((doc_id, len(text) + 1, crc32(text)) for doc_id, text in texts.items())
    assert {*assignments.shard} == {*range(16)}
    for _, shard in assignments.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert (
            abs(shard["size"].sum() - assignments["size"].sum() / 16)
            <= assignments["size"].max()
        )
