"""Cross-document passage deduplication using content-defined chunking.

A *window* is a word sequence of the minimum passage length. Its *anchor* is the longest chunk determined only by the
window's own bytes, so identical windows have identical anchors, and adjacent windows usually share one. Windows whose
anchor appears in no other document can therefore be pruned in bulk. The rest are grouped by digest, and each is kept
in the lowest ``doc_id`` that contains it. Documents are never compared pairwise, however many share a passage, and
texts with no shared content are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, xxhash64
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import find_run_bounds, hash_columns, owners, concat_ranges
from tillhouse.llm.chunking import WINDOW_BYTES, chunk_texts
from tillhouse.llm.texts import WORD_PATTERN, Spans, Texts
from tillhouse.llm.workers import Columns, map_batches, slice_batches
from tillhouse.operators.joins import sparse_lookup
from tillhouse.runtime.scratch import Materializer, materialize, working_tables

# Rows with the same id may have different texts, so positions are keyed by both the id and the text hash.
_TEXT_KEY = ["id", "version"]

_RESULT_SCHEMA = (
    "text string, removed_words long, passages array<struct<start: int, end: int>>"
)
_PASSAGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_passages_from_texts(
    docs: DataFrame,
    *,
    min_words: int = 50,
    radius: int = 20,
    keep: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a lower id.

    Returns the ``keep`` columns, the deduplicated ``text``, the ``removed_words`` count, and ``passages``, the removed
    byte ranges of the original text. A word is removed if it is part of ``min_words`` consecutive whole words that
    occur, with identical whitespace, in a single earlier document. Overlapping windows are merged into one passage,
    and the whitespace around it is preserved. Repeats within a document are not removed. The chunking ``radius``
    only affects performance.

    Null and empty texts are unchanged, and long texts are searched in full. Rows with the same id count as one
    document and are not deduplicated against each other. Rows with a null id are excluded from matching. Empty
    input returns no rows.
    """
    if radius < 1:
        raise ValueError("the radius must be at least 1")
    window_size = max(min_words, 1)

    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            batch_texts, raw_texts = (
                Texts(batch["text"]),
                batch["text"].cast(pa.binary()).to_pylist(),
            )
            starts, ends, bounds = batch_texts.words()
            results = [
                _remove_windows(
                    text,
                    starts[low:high] - offset,
                    ends[low:high] - offset,
                    window_starts.values,
                    window_size,
                )
                for text, window_starts, offset, low, high in zip(
                    raw_texts, batch["firsts"], batch_texts.bounds, bounds, bounds[1:]
                )
            ]
            yield *batch["kept"].flatten(), *map(
                pa.array, zip(*results), (pa.string(), pa.int64(), _PASSAGES_TYPE)
            )

    key_cols = col("doc_id").cast("long").alias("id"), xxhash64("text").alias("version")
    keyed_docs = docs.select(*key_cols, "text", struct(*keep).alias("kept"))
    joined = sparse_lookup(
        keyed_docs,
        _find_repeated_windows(keyed_docs.drop("kept").dropna(), window_size, radius),
        _TEXT_KEY,
    )
    return map_batches(
        joined,
        remove_passages,
        StructType(
            [*keyed_docs.schema["kept"].dataType, *StructType.fromDDL(_RESULT_SCHEMA)]
        ),
    )


def drop_repeated_passages(docs: DataFrame, **options: int) -> DataFrame:
    """Apply ``remove_passages_from_texts``, keeping all columns and dropping documents that had every word removed."""
    other_cols = [name for name in docs.columns if name != "text"]
    deduplicated = remove_passages_from_texts(
        docs,
        keep=[struct(*(f"`{name}`" for name in other_cols)).alias("document")],
        **options,
    )
    remaining = deduplicated.filter(
        (col("removed_words") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return remaining.select("document.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


def _find_repeated_windows(
    texts: DataFrame, window_size: int, radius: int
) -> DataFrame:
    """Find windows that also occur under a lower id, and collect their starting word indices per text as ``firsts``."""
    with working_tables(texts.sparkSession) as materializer:
        runs = _filter_shared_keys(
            materializer(_find_anchor_runs(texts, window_size, radius)),
            ["anchor"],
            materializer,
        )
        candidates = materializer(
            runs.groupBy(_TEXT_KEY).agg(
                collect_set(struct("first", "count", "anchor")).alias("runs")
            )
        )
        windows = materializer(
            _expand_windows(
                sparse_lookup(texts, candidates, _TEXT_KEY, "inner"), window_size
            )
        )
        # Include the anchor in the key so that a digest collision alone cannot remove text.
        duplicates = _filter_shared_keys(
            windows, ["anchor", "digest"], materializer
        ).filter("id > owner")
        return materialize(
            duplicates.groupBy(_TEXT_KEY).agg(collect_set("first").alias("firsts"))
        )


def _filter_shared_keys(
    rows: DataFrame, key_cols: list[str], materializer: Materializer
) -> DataFrame:
    """Keep rows whose key occurs under more than one id, and add the lowest of those ids as ``owner``."""
    id_ranges = rows.groupBy(key_cols).agg(
        F.min("id").alias("owner"), F.max("id").alias("latest")
    )
    return sparse_lookup(
        rows,
        materializer(id_ranges.filter("owner < latest").drop("latest")),
        key_cols,
        "inner",
    )


def _find_anchor_runs(texts: DataFrame, window_size: int, radius: int) -> DataFrame:
    """Return one row per run of ``count`` windows with the same ``anchor``, starting at word index ``first``."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            batch_texts = Texts(batch["text"])
            starts, ends, bounds = batch_texts.words()
            window_starts = concat_ranges(
                bounds[:-1], np.maximum(np.diff(bounds) - window_size + 1, 0)
            )
            row_idx = owners(bounds)[window_starts]
            anchors = _compute_anchors(
                batch_texts,
                starts[window_starts],
                ends[window_starts + window_size - 1],
                radius,
            )
            run_bounds = np.union1d(find_run_bounds(row_idx), find_run_bounds(anchors))
            run_starts = run_bounds[:-1]
            run_lengths = np.diff(run_bounds)
            run_cols = (window_starts[run_starts] - bounds[row_idx[run_starts]]).astype(
                np.int32
            ), run_lengths.astype(np.int32)
            yield *batch.select(_TEXT_KEY).take(
                row_idx[run_starts]
            ).columns, *run_cols, anchors[run_starts].view(np.int64)

    return map_batches(
        texts, find_runs, "id long, version long, first int, count int, anchor long"
    )


def _compute_anchors(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, radius: int
) -> np.ndarray:
    """For each byte range, pack the length and digest of the longest chunk whose boundaries depend only on that range.

    A range of very short words or a repeated phrase may contain no such chunk. These ranges all get anchor 0, so
    they are compared with each other like any other ranges that share a chunk.
    """
    chunks = chunk_texts(texts, radius)
    lengths = np.minimum(chunks.ends - chunks.starts, 255)
    digests = texts.hashes(chunks.starts, chunks.ends)
    chunk_keys = np.append(
        lengths.astype(np.uint64) << np.uint64(56) | digests >> np.uint64(8),
        np.uint64(0),
    )
    low = np.searchsorted(chunks.starts, starts + radius + WINDOW_BYTES)
    high = np.searchsorted(chunks.ends, ends - radius, "right")
    return np.maximum.reduceat(chunk_keys, np.stack((low, high), axis=1).ravel())[
        ::2
    ] * (low < high)


def _expand_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Expand each text's ``runs`` into one row per window, with its ``first`` word index, ``anchor`` and ``digest``."""

    def expand_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            batch_texts = Texts(batch["text"])
            run_starts, run_lengths, anchors = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            row_idx = np.repeat(
                np.repeat(
                    np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
                ),
                run_lengths,
            )
            words = batch_texts.words()
            window_starts = concat_ranges(run_starts, run_lengths).astype(np.int32)
            digests = _hash_windows(batch_texts, words, window_size)[
                words.bounds[row_idx] + window_starts
            ]
            yield *batch.select(_TEXT_KEY).take(
                row_idx
            ).columns, window_starts, np.repeat(anchors, run_lengths), digests.view(
                np.int64
            )

    return map_batches(
        texts, expand_runs, "id long, version long, first int, anchor long, digest long"
    )


def _hash_windows(texts: Texts, words: Spans, window_size: int) -> np.ndarray:
    """Hash every window of ``window_size`` words, including inner whitespace, by doubling the hashed span each pass."""
    hashes = texts.hashes(words.starts, words.ends)
    gap_hashes = texts.hashes(words.ends[:-1], words.starts[1:])
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        shifted = hashes[step:]
        hashes = hash_columns(
            [hashes[: len(shifted)], gap_hashes[step - 1 :][: len(shifted)], shifted]
        )
        span += step
    return hashes


def _remove_windows(
    text: bytes | None,
    starts: np.ndarray,
    ends: np.ndarray,
    window_starts: pa.Array | None,
    window_size: int,
) -> tuple[bytes | None, int, list[tuple]]:
    """Remove the given word windows, and return the remaining text, removed word count and removed byte ranges."""
    if window_starts is None:
        return text, 0, []
    sorted_starts = np.sort(window_starts.to_numpy())
    is_disjoint = np.diff(sorted_starts) >= window_size
    first_words = sorted_starts[np.append(True, is_disjoint)]
    last_words = sorted_starts[np.append(is_disjoint, True)] + window_size - 1
    passages = list(zip(starts[first_words].tolist(), ends[last_words].tolist()))
    offsets = [0, *(offset for passage in passages for offset in passage), len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return remaining_text, int((last_words - first_words + 1).sum()), passages
