"""DartMinHash (Christiani, 2020): signatures for estimating weighted Jaccard similarity.

Each element has a stream of pseudorandom points ("darts" in the paper), each with a rank and a position on the weight
axis. Darts are derived from hashes, so they are consistent across sets. A dart hits a set if its position is below
the element's weight. Each dart is assigned to one signature coordinate, which keeps the hit with the lowest rank.
The probability that two sets match in a coordinate is therefore their weighted Jaccard similarity. A set of ``n``
elements needs about ``n + k log k`` darts for ``k`` coordinates, compared with ``n * k`` hashes when using
independent hash functions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    find_run_bounds,
    hash_columns,
    owners,
    concat_ranges,
    mix64,
    uniform,
)
from tillhouse.llm.texts import Texts


class WeightedSets(NamedTuple):
    """Sets of 64-bit elements with positive weights, stored as a ragged array."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def build_weighted_shingles(column: pa.Array, ngram_size: int) -> WeightedSets:
    """Build hashed word n-gram shingles for each ASCII-lowercased text, weighted by frequency.

    A text with fewer than ``ngram_size`` words, including an empty text, produces a single shingle of all its words.
    """
    texts = Texts(pc.ascii_lower(column))
    starts, ends, bounds = texts.words()
    padding = np.maximum(ngram_size - np.diff(bounds), 0)
    words = np.insert(texts.hashes(starts, ends), np.repeat(bounds[1:], padding), 0)
    bounds = bounds + lengths_to_bounds(padding)
    n_shingles = np.diff(bounds) - ngram_size + 1
    ngram_hashes = hash_columns(
        [
            words[shift : len(words) - ngram_size + 1 + shift]
            for shift in range(ngram_size)
        ]
    )
    shingles = ngram_hashes[concat_ranges(bounds[:-1], n_shingles)]
    bounds = lengths_to_bounds(n_shingles)
    keys = shingles + owners(bounds).view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    runs = find_run_bounds(keys[order])
    counts = np.zeros(len(shingles), np.int64)
    counts[order[runs[:-1]]] = np.diff(runs)
    unique_idx = np.flatnonzero(counts)
    return WeightedSets(
        shingles[unique_idx], counts[unique_idx], np.searchsorted(unique_idx, bounds)
    )


def compute_dart_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Compute one signature per set: the hash of the lowest-ranked hit in each of ``n_hashes`` coordinates.

    Empty sets get an all-zero signature.

    The weight axis is split into regions 0 to 1, 1 to 2, 2 to 4 and so on, each with its own dart stream.
    The rejection rate is at most 50% for weights of 1 or more; much smaller weights work correctly but are slow.
    """
    n_regions = 1 + np.ceil(np.log2(np.maximum(sets.weights, 1))).astype(np.int64)
    level = concat_ranges(0, n_regions)
    seeds = hash_columns([np.repeat(sets.elements, n_regions), level])
    widths = np.ldexp(1.0, np.maximum(level - 1, 0))
    coverage = np.repeat(sets.weights, n_regions) / widths - (level > 0)
    set_idx = np.repeat(owners(sets.bounds), n_regions)

    min_ranks = np.full((len(sets.bounds) - 1, n_hashes), np.inf)
    signatures = np.zeros(min_ranks.shape, np.uint64)
    last_ranks, n_generated = np.zeros(len(seeds)), 0
    while len(seeds):
        dart_idx = np.arange(
            n_generated, n_generated + max(n_generated // 2, 1), dtype=np.uint64
        )
        darts = mix64(seeds + GOLDEN_GAMMA * dart_idx[:, None])
        ranks = last_ranks - np.cumsum(np.log(uniform(darts)), axis=0) / widths
        position_hashes = mix64(darts)
        flat_idx = (
            set_idx * n_hashes + (position_hashes % np.uint64(n_hashes)).view(np.int64)
        ).ravel()
        hit_ranks = np.where(uniform(position_hashes) < coverage, ranks, np.inf).ravel()
        np.minimum.at(min_ranks.ravel(), flat_idx, hit_ranks)
        min_idx = np.flatnonzero(hit_ranks == min_ranks.ravel()[flat_idx])
        signatures.ravel()[flat_idx[min_idx]] = darts.ravel()[min_idx]
        # Drop a stream once it can no longer lower the minimum rank of any coordinate.
        active = np.flatnonzero(ranks[-1] < min_ranks.max(axis=1)[set_idx])
        seeds, widths, coverage, set_idx = (
            array[active] for array in (seeds, widths, coverage, set_idx)
        )
        last_ranks = ranks[-1, active]
        n_generated = n_generated + len(dart_idx)
    return signatures
