"""Build similarity edges within groups of any size, without enumerating all pairs in a group.

Every member is first compared with its group's pivot. Matching members are connected through the pivot, so a
large group of duplicates costs one comparison per member. Only unmatched members are compared with all other
members, in tiles of bounded size. Each tile emits just enough edges to connect its similar sets. No comparison
that could change the connected components is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import GOLDEN_GAMMA, find_run_bounds, owners, concat_ranges
from tillhouse.llm.workers import Columns, map_batches, slice_batches
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import Materializer

# Converts a payload column to lists of distinct 64-bit elements and their bounds.
ToSetsFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Approximate chunk size in bytes; ``chunk_size`` also limits its member count. A tile pairs two chunks of a group.
_CHUNK_BYTES = 2**21
# Elements in more than this many sets of a tile are counted by matrix multiplication, in blocks of _BLOCK_ELEMENTS.
_SMALL_GROUP_SIZE = 12
_BLOCK_ELEMENTS = 2048


def build_similarity_edges(
    members_df: DataFrame,
    payloads_df: DataFrame,
    to_sets: ToSetsFn,
    threshold: float,
    chunk_size: int,
    materialize: Materializer,
) -> DataFrame:
    """Return edges (``id``, ``other``) connecting all group members with Jaccard similarity of at least ``threshold``.

    ``members_df`` has ``id``, ``group``, the group's ``pivot`` and the payload size in ``bytes``. ``payloads_df``
    has ``id`` and ``payload``. Every edge is a pair from the same group that meets the threshold.
    """

    def match_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(slice_batches(batches, "payload"), "pivot_payload"):
            is_similar = (
                _paired_jaccard(
                    to_sets(batch["payload"]), to_sets(batch["pivot_payload"])
                )
                >= threshold
            )
            yield batch["id"].filter(is_similar), batch["pivot"].filter(is_similar)

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        roots = ids[
            _label_components(
                _jaccard_matrix(*to_sets(tile["payload"].combine_chunks())) >= threshold
            )
        ]
        return pa.table({"id": ids[ids != roots], "other": roots[ids != roots]})

    non_pivots_df = members_df.filter("id <> pivot")
    pairs_df = materialize(non_pivots_df.select("id", "pivot").distinct())
    joined_df = lookup(
        pairs_df, payloads_df.toDF("pivot", "pivot_payload"), "pivot", "inner"
    ).join(payloads_df, "id")
    matches_df = materialize(
        map_batches(joined_df, match_pivots, "id long, pivot long").distinct()
    )

    flagged_df = materialize(
        lookup(
            non_pivots_df, matches_df.withColumn("settled", lit(True)), ["id", "pivot"]
        )
    )
    unmatched = col("settled").isNull()
    weight = greatest(col("bytes") / _CHUNK_BYTES, lit(1 / chunk_size))
    chunk_counts_df = flagged_df.groupBy("group").agg(
        ceil(F.sum(when(unmatched, weight).otherwise(0))).alias("stray_chunks"),
        ceil(F.sum(when(unmatched, 0).otherwise(weight))).alias("settled_chunks"),
        count("*").alias("members"),
    )
    pending_groups_df = materialize(
        chunk_counts_df.filter("stray_chunks > 0 AND members > 1").drop("members")
    )
    unmatched_chunks = col("stray_chunks")
    matched_chunks = col("settled_chunks")
    id_hash = xxhash64("id")
    chunked_df = lookup(flagged_df, pending_groups_df, "group", "inner").join(
        payloads_df, "id"
    )
    chunked_df = chunked_df.withColumn(
        "own",
        when(unmatched, pmod(id_hash, unmatched_chunks)).otherwise(
            unmatched_chunks + pmod(id_hash, matched_chunks)
        ),
    )
    exploded_df = chunked_df.withColumn(
        "met",
        explode(
            sequence(
                lit(0),
                unmatched_chunks + when(unmatched, matched_chunks).otherwise(0) - 1,
            )
        ),
    )
    tiles_df = exploded_df.selectExpr(
        "group", "least(own, met) AS low", "greatest(own, met) AS high", "id", "payload"
    )
    edges_df = tiles_df.groupBy("group", "low", "high").applyInArrow(
        build_tile_edges, "id long, other long"
    )
    return edges_df.union(matches_df)


def _paired_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the Jaccard similarity of each left set with the right set at the same index."""
    pair_ids = np.concatenate((owners(left[1]), owners(right[1])))
    keys = np.concatenate((left[0], right[0])) + pair_ids.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    intersections = np.bincount(
        pair_ids[order[1:][np.diff(keys[order]) == 0]], minlength=len(left[1]) - 1
    )
    return intersections / (np.diff(left[1]) + np.diff(right[1]) - intersections)


def _jaccard_matrix(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the pairwise Jaccard similarity matrix. Only off-diagonal entries are meaningful."""
    sizes = np.diff(bounds)
    order = np.argsort(elements)
    set_ids = owners(bounds)[order]
    run_bounds = find_run_bounds(elements[order])
    starts = run_bounds[:-1]
    freqs = np.diff(run_bounds)
    intersections = np.zeros((len(sizes), len(sizes)))
    for distance in range(1, min(_SMALL_GROUP_SIZE, len(sizes))):
        rare = np.flatnonzero((freqs > distance) & (freqs <= _SMALL_GROUP_SIZE))
        indices = concat_ranges(starts[rare], freqs[rare] - distance)
        np.add.at(
            intersections.ravel(),
            set_ids[indices] * len(sizes) + set_ids[indices + distance],
            1.0,
        )
    intersections += intersections.T
    frequent = np.flatnonzero(freqs > _SMALL_GROUP_SIZE)
    for offset in range(0, len(frequent), _BLOCK_ELEMENTS):
        block = frequent[offset : offset + _BLOCK_ELEMENTS]
        incidence = np.zeros((len(block), len(sizes)), np.float32)
        incidence[
            np.repeat(np.arange(len(block)), freqs[block]),
            set_ids[concat_ranges(starts[block], freqs[block])],
        ] = 1
        intersections += incidence.T @ incidence
    return intersections / (sizes[:, None] + sizes - intersections)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
