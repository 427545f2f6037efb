"""Content-defined chunking with a gear rolling hash.

Each byte updates the hash as ``hash = 2 * hash + GEAR_TABLE[byte]``, so a 16-bit hash depends only on the last
16 bytes. Chunks end at local minima of the hash within a given radius. This keeps chunks longer than the radius
and about twice as long on average, with far fewer long chunks than a bitmask test would produce. Each boundary
depends only on nearby bytes, so an insertion does not affect distant boundaries.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import mix64
from tillhouse.llm.texts import Spans, Texts

WINDOW_BYTES = 16

GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at each byte. Each pass doubles the window size."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << np.uint16(shift)
    return hashes


def chunk_texts(texts: Texts, radius: int) -> Spans:
    """Split each text into chunks, skipping boundaries close enough to either end to depend on an adjacent text."""
    hashes = compute_gear_hashes(texts.data)
    rolling_min, width = hashes, 1
    while width < radius:
        step = min(width, radius - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    interior = hashes[radius : max(len(hashes) - radius, 0)]
    minima = radius + np.flatnonzero(
        (interior < rolling_min[: len(interior)])
        & (interior <= rolling_min[radius + 1 :])
    )
    text_idx = np.searchsorted(texts.bounds, minima, "right") - 1
    is_valid = (minima - texts.bounds[text_idx] >= radius + WINDOW_BYTES - 1) & (
        texts.bounds[text_idx + 1] - minima > radius
    )
    is_boundary = np.zeros(len(hashes), bool)
    is_boundary[minima[is_valid] + 1] = True
    return texts.cut_before(is_boundary)
