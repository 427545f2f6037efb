"""Sample segmentations from a subword lattice using forward filtering and backward sampling.

A segmentation's probability is proportional to the exponential of its pieces' summed scores. The lattice splits
into independent *segments* at positions that no piece spans. Processing is vectorized across segments, one
position per step, so the number of NumPy calls scales with the longest segment rather than the amount of text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    concat_ranges,
    mix64,
    uniform,
)
from tillhouse.llm.texts import Texts


class PieceTrie:
    """A trie for vectorized matching of all pieces at every position in a batch of byte strings."""

    def __init__(self, pieces: Mapping[bytes, int], byte_ids: Sequence[int]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece))
        } | {b""}
        # Node 0 means no match. Internal nodes are numbered first, since leaves need no rows in the transition table.
        nodes = {
            text: node
            for node, text in enumerate(
                [*sorted(prefixes), *sorted(pieces.keys() - prefixes)], 1
            )
        }
        self._last_parent = len(prefixes)
        self._children = np.zeros(
            256 * (len(prefixes) + 1), np.min_scalar_type(len(nodes))
        )
        self._pieces = np.full(len(nodes) + 1, -1, np.int32)
        for text, node in nodes.items():
            if text:
                self._children[256 * nodes[text[:-1]] + text[-1]] = node
                self._pieces[node] = pieces.get(text, -1)
        self._byte_ids = np.array(byte_ids, np.int32)

    def edges(self, words: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield groups of equal-length edges as ``(length, starts, piece_ids)``. Starts are unique within a group.

        A character that is not itself a piece falls back to one edge per byte, so every text has a path.
        """
        data = words.data
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        widths = np.zeros(len(data), np.int8)
        widths[char_starts] = np.diff(char_starts, append=len(data))
        within_word = np.ones(len(data) + 1, bool)
        within_word[words.bounds] = False
        starts = char_starts
        nodes = np.ones(len(char_starts), np.int64)
        length = 0
        while len(starts):
            nodes = self._children[256 * nodes + data[starts + length]].astype(np.int64)
            length += 1
            piece_ids = self._pieces[nodes]
            matches = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[matches]
            widths[match_starts[widths[match_starts] == length]] = 0
            yield length, match_starts, piece_ids[matches]
            active = np.flatnonzero(
                (nodes > 0)
                & (nodes <= self._last_parent)
                & within_word[starts + length]
            )
            starts, nodes = starts[active], nodes[active]
        unknown_starts = np.flatnonzero(widths)
        fallback_offsets = concat_ranges(unknown_starts, widths[unknown_starts])
        yield 1, fallback_offsets, self._byte_ids[data[fallback_offsets]]


class Lattice:
    """Forward-filtered lattices for a batch of non-empty words, reusable for sampling any number of paths.

    Node 0 is the start of every segment. The other nodes are positions, ordered by distance from that start.
    """

    def __init__(self, words: Texts, trie: PieceTrie, scores: np.ndarray):
        edge_groups = sorted(trie.edges(words), key=lambda group: -group[0])
        n_bytes = len(words.data)
        in_degree = np.zeros(n_bytes + 1, np.int32)
        span_starts = np.zeros(n_bytes + 2, np.int32)
        for length, starts, _ in edge_groups:
            in_degree[starts + length] += 1
            span_starts[starts + 1] += 1
        self._seams = np.flatnonzero(np.cumsum(span_starts[:-1] - in_degree) == 0)
        self._word_bounds, self._word_seams = words.bounds, np.searchsorted(
            self._seams, words.bounds
        )

        depths = np.append(0, concat_ranges(1, np.diff(self._seams)))
        positions = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        node_at = np.empty(n_bytes + 1, np.int64)
        node_at[positions] = np.arange(n_bytes + 1)
        self._first_edges = lengths_to_bounds(in_degree[positions])
        self._last_nodes = node_at[self._seams]
        next_edge = self._first_edges[node_at]
        node_at[self._seams] = 0

        n_edges = self._first_edges[-1]
        self._sources, self._pieces, self._lengths = (
            np.empty(n_edges, dtype) for dtype in (np.int32, np.int32, np.int16)
        )
        for length, starts, piece_ids in edge_groups:
            edges = next_edge[starts + length]
            next_edge[starts + length] += 1
            self._sources[edges], self._pieces[edges], self._lengths[edges] = (
                node_at[starts],
                piece_ids,
                length,
            )
        self._thresholds = self._filter_forward(
            scores[self._pieces], lengths_to_bounds(np.bincount(depths))
        )

    def _filter_forward(
        self, weights: np.ndarray, depth_bounds: np.ndarray
    ) -> np.ndarray:
        """Compute the cumulative probability distribution over each node's incoming edges."""
        in_degree = np.diff(self._first_edges)
        reachable = np.flatnonzero(in_degree)
        first_edges = self._first_edges[reachable]
        node_bounds = np.searchsorted(reachable, depth_bounds)
        edge_bounds = self._first_edges[depth_bounds]
        log_mass = np.zeros(len(in_degree))
        for low, high, start, stop in zip(
            node_bounds, node_bounds[1:], edge_bounds, edge_bounds[1:]
        ):
            weights[start:stop] += log_mass[self._sources[start:stop]]
            log_mass[reachable[low:high]] = np.logaddexp.reduceat(
                weights[start:stop], first_edges[low:high] - start
            )
        probabilities = np.exp(weights - np.repeat(log_mass, in_degree))
        last_edges = first_edges + in_degree[reachable] - 1
        probabilities[last_edges] = np.inf
        edges = first_edges
        while len(edges := edges[probabilities[edges] < np.inf] + 1):
            probabilities[edges] += probabilities[edges - 1]
        return probabilities

    def sample(
        self,
        word_indices: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
        n_bytes: int,
    ) -> np.ndarray:
        """Sample a path for each word occurrence, given their start ``offsets`` within ``n_bytes`` of text.

        The result holds each sampled piece's id at its first byte, and -1 elsewhere. A path depends only on its word
        and its 64-bit seed.
        """
        segment_counts = np.diff(self._word_seams)[word_indices]
        boundary_indices = concat_ranges(
            self._word_seams[word_indices] + 1, segment_counts
        )
        offsets = np.repeat(offsets, segment_counts)
        seeds = (
            np.repeat(seeds, segment_counts) - offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        offsets += self._seams[boundary_indices] - np.repeat(
            self._word_bounds[word_indices], segment_counts
        )
        nodes = self._last_nodes[boundary_indices]
        sampled_ids = np.full(n_bytes, -1, np.int32)
        while len(nodes):
            draws = uniform(mix64(seeds + offsets.view(np.uint64) * GOLDEN_GAMMA))
            edges = self._first_edges[nodes]
            to_advance = np.flatnonzero(draws > self._thresholds[edges])
            while len(to_advance):
                edges[to_advance] += 1
                to_advance = to_advance[
                    draws[to_advance] > self._thresholds[edges[to_advance]]
                ]
            offsets -= self._lengths[edges]
            sampled_ids[offsets] = self._pieces[edges]
            nodes = self._sources[edges]
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            offsets = offsets[active]
            seeds = seeds[active]
        return sampled_ids
