"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015).

Each unit vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated by three
rounds of random sign flips and a fast Hadamard transform. A table's bucket id combines the axes of several rotations.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import hash_columns

_TRANSFORMS = 3
_MAX_BATCH_ELEMENTS = 2**21


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    size = len(columns)
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(2**level, 2, -1)
        columns = np.stack(
            (halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]), axis=1
        ).reshape(size, -1)
    return columns / size**0.5


class CrossPolytopeLSH:
    """``tables`` hash functions with ``2 ** bits`` buckets each, and at least one per signed axis of a rotation."""

    def __init__(self, dimension: int, tables: int, bits: int, seed: int):
        self.tables = tables
        self._width = 2 ** (dimension - 1).bit_length()
        full_rotations, remaining_bits = divmod(
            max(bits, self._width.bit_length()), self._width.bit_length()
        )
        self._axes = [self._width] * full_rotations + (
            [2 ** (remaining_bits - 1)] if remaining_bits else []
        )
        self.buckets = int(np.prod([2 * n_axes for n_axes in self._axes]))
        shape = (tables, len(self._axes), _TRANSFORMS, self._width, 1)
        random_bits = hash_columns(
            [np.array([seed]), np.arange(np.prod(shape))]
        ) >> np.uint64(63)
        self._signs = (1 - 2 * random_bits.astype(np.float32)).reshape(shape)

    def nearest_buckets(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the ``probes`` buckets per hash table whose axes are closest to each non-zero vector's direction.

        Bucket ids are unique across tables. With one probe, the result is the buckets the vector itself hashes to.
        """
        probes = min(probes, self.buckets)
        batch_size = max(_MAX_BATCH_ELEMENTS // (probes * 2 * self._width), 1)
        batches = [
            self._directions(vectors[start : start + batch_size])
            for start in range(0, len(vectors), batch_size)
        ]
        return np.block(
            [
                [self._probe(batch, table, probes) for table in range(self.tables)]
                for batch in batches
            ]
        )

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        return np.pad(
            unit_vectors, ((0, 0), (0, self._width - unit_vectors.shape[1]))
        ).T.astype(np.float32, order="C")

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Find the top buckets by beam search over the rotations; pruning never drops an overall best combination."""
        n_vectors = unit_vectors.shape[1]
        scores = np.zeros((n_vectors, 1), np.float32)
        buckets = np.full((n_vectors, 1), table)
        for n_axes, rotation_signs in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            projections = np.concatenate((rotated[:n_axes], -rotated[:n_axes])).T
            combined_scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                n_vectors, -1
            )
            top_idx = np.argpartition(
                -combined_scores, min(probes, combined_scores.shape[1]) - 1, axis=1
            )[:, :probes]
            scores = np.take_along_axis(combined_scores, top_idx, axis=1)
            buckets = np.take_along_axis(
                buckets, top_idx // (2 * n_axes), axis=1
            ) * 2 * n_axes + top_idx % (2 * n_axes)
        return buckets
