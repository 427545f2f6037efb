"""Vectorized word splitting and hashing for Arrow columns, without creating Python strings."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import GOLDEN_GAMMA, lengths_to_bounds, concat_ranges, mix64

# Spark regex that matches the same words as ``Texts.words``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Spans(NamedTuple):
    """Byte ranges of ``Texts.data``, with the bounds that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts:
    """A string or binary column as a flat UTF-8 buffer (``data``) and offsets (``bounds``). Nulls become empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def in_words(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)

    def words(self) -> Spans:
        """Return the byte range of each word."""
        return self.runs(self.in_words())

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        inner_bounds = self.bounds[(self.bounds > 0) & (self.bounds < len(mask))]
        is_start[inner_bounds], is_end[inner_bounds - 1] = (
            mask[inner_bounds],
            mask[inner_bounds - 1],
        )
        starts = np.flatnonzero(is_start)
        return Spans(
            starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, self.bounds)
        )

    def cut_before(self, split_mask: np.ndarray) -> Spans:
        """Split the texts into spans that start at each text and at each byte selected by ``split_mask``."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return Spans(offsets[:-1], offsets[1:], np.searchsorted(offsets, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full content of each byte range, reading eight bytes at a time."""
        lengths = ends - starts
        sums = mix64(self._eight_bytes(starts, lengths)) + lengths.astype(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        steps = (lengths[long_idx] - 1) // 8
        offsets = 8 * concat_ranges(1, steps)
        tail = self._eight_bytes(
            np.repeat(starts[long_idx], steps) + offsets,
            np.repeat(lengths[long_idx], steps) - offsets,
        )
        sums[long_idx] += np.add.reduceat(
            mix64(tail + offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_bounds(steps)[:-1],
        )
        return mix64(sums)

    def _eight_bytes(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._from_each_byte[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def _from_each_byte(self) -> np.ndarray:
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap a byte buffer and its bounds as an Arrow binary column, without copying."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


class Lexicon(NamedTuple):
    """Dictionary-encoded words: ``distinct`` values, an index per occurrence (``uses``) and per-text ``bounds``."""

    distinct: pa.Array
    uses: np.ndarray
    bounds: np.ndarray


def build_lexicon(column: pa.Array) -> Lexicon:
    """Split texts into dictionary-encoded words, so that expensive work runs once per distinct word.

    The dictionary may include the empty string.
    """
    words = pc.ascii_split_whitespace(column.fill_null(""))
    encoded = words.flatten().dictionary_encode()
    return Lexicon(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        words.offsets.to_numpy().astype(np.int64),
    )
