"""Exact frequent itemset mining, using Apriori with bitmap support counting.

Candidates stay in a DataFrame, and only those whose subsets are all frequent are counted. Item combinations
within a basket are never enumerated, so large baskets cause no combinatorial explosion. Each task holds one block
of baskets and one chunk of candidates, whereas FP-growth trees would grow with the data.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tillhouse.operators.merge import union_all
from tillhouse.runtime.scratch import materialize

BASKETS_PER_TASK = 2**17
CANDIDATES_PER_TASK = 2**18

# Bitmaps are intersected in batches of about this many 64-bit words.
_WORDS_PER_BATCH = 2**18


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return sorted sets of 2 to ``max_size`` ``items`` whose support count, ``baskets``, is at least ``min_baskets``.

    Each input row must have a unique ``basket`` id and an array of distinct integer ``items``.
    """
    multi_item_baskets = materialize(
        baskets.select("basket", "items").filter(F.size("items") > 1)
    )
    n_blocks = ceil(multi_item_baskets.count() / BASKETS_PER_TASK)

    def filter_by_support(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("items").agg(F.sum("baskets").alias("baskets"))
        return materialize(totals.filter(col("baskets") >= min_baskets))

    item_counts = (
        multi_item_baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .count()
    )
    frequent_itemsets = filter_by_support(
        item_counts.selectExpr("array(item) AS items", "count AS baskets")
    )
    results = [frequent_itemsets.limit(0)]
    for size in range(2, max_size + 1):
        candidates = materialize(
            generate_candidate_itemsets(frequent_itemsets.select("items"), size)
        )
        n_chunks = ceil(candidates.count() / CANDIDATES_PER_TASK)
        if not n_chunks:
            break
        frequent_itemsets = filter_by_support(
            _counts(multi_item_baskets, n_blocks, candidates, n_chunks)
        )
        results.append(frequent_itemsets)
    return union_all(results)


def generate_candidate_itemsets(frequent_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate sorted sets of ``size`` ``items`` whose subsets of ``size - 1`` are all in ``frequent_itemsets``."""
    prefix_groups = frequent_itemsets.groupBy(
        F.slice("items", 1, size - 2).alias("stem")
    )
    prefix_groups = prefix_groups.agg(
        sort_array(collect_list(element_at("items", -1))).alias("ends")
    )
    parents = prefix_groups.select(
        "stem", "ends", posexplode("ends").alias("place", "end")
    )
    extended = parents.withColumn(
        "added", explode(F.slice("ends", col("place") + 2, F.size("ends")))
    )
    candidates = extended.select(concat("stem", array("end", "added")).alias("items"))
    for omitted_idx in range(size - 2):
        subset = array_remove("items", get("items", omitted_idx))
        candidates = candidates.join(
            frequent_itemsets.toDF("subset"), subset == col("subset"), "left_semi"
        )
    return candidates


def _counts(
    baskets: DataFrame, n_blocks: int, candidates: DataFrame, n_chunks: int
) -> DataFrame:
    """Count the ``baskets`` in each block that contain all of each candidate's ``items``."""

    def count_support(block: pa.Table, chunk: pa.Table) -> pa.Table:
        basket_items = block["items"].combine_chunks()
        itemsets = chunk["items"].combine_chunks()
        candidate_items, item_idx = np.unique(itemsets.flatten(), return_inverse=True)
        values = basket_items.flatten().to_numpy()
        basket_idx = basket_items.value_parent_indices().to_numpy().astype(np.uint64)
        is_candidate = np.isin(values, candidate_items)
        # One bitmap per item, with one bit per basket in the block.
        bitmaps = np.zeros(
            (len(candidate_items), len(basket_items) // 64 + 1), np.uint64
        )
        word_indices = (
            np.searchsorted(candidate_items, values[is_candidate]),
            basket_idx[is_candidate] // 64,
        )
        np.bitwise_or.at(bitmaps, word_indices, 1 << basket_idx[is_candidate] % 64)
        support = np.zeros(len(itemsets), np.int64)
        batch_size = max(_WORDS_PER_BATCH // bitmaps.shape[1], 1)
        for start in range(0, len(itemsets), batch_size):
            intersection = np.bitwise_and.reduce(
                bitmaps[
                    item_idx.reshape(len(itemsets), -1)[start : start + batch_size].T
                ]
            )
            support[start : start + batch_size] = np.bitwise_count(intersection).sum(
                axis=1
            )
        return pa.table({"items": itemsets, "baskets": support}).filter(support > 0)

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(n - 1)))

    items = col("items").cast("array<bigint>").alias("items")
    left = baskets.select(
        pmod(xxhash64("basket"), n_blocks).alias("block"),
        explode_range(n_chunks).alias("chunk"),
        items,
    )
    right = candidates.select(
        explode_range(n_blocks).alias("block"),
        pmod(xxhash64("items"), n_chunks).alias("chunk"),
        items,
    )
    cogrouped = left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk"))
    return cogrouped.applyInArrow(count_support, "items array<bigint>, baskets bigint")
