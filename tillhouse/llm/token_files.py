"""Tokenize a corpus into bit-packed files and read them back.

Documents are range-partitioned and sorted by id, and each task streams its partition into files. Every task
attempt uses unique file names. Only files listed in the manifest are read, and Spark commits the manifest, so
a failed or duplicate task attempt cannot corrupt the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, left, lit
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    split_into_batches,
    concat_ranges,
)
from tillhouse.llm.bit_packing import PackedFile, PackedWriter, required_bit_width
from tillhouse.llm.texts import build_lexicon
from tillhouse.llm.workers import Columns, map_batches, slice_batches
from tillhouse.runtime.filesystem import HadoopPath
from tillhouse.runtime.session import get_shuffle_partitions

_MANIFEST_SCHEMA = (
    "part int, sequence int, file string, n_documents long, n_tokens long"
)
_SLICE_BYTES = 2**23
_REMEMBERED_BYTES = 2**26
_BYTES_PER_CALL = 2**16
_IDS_PER_BATCH = 2**20
# Rows with the same id are range-partitioned on a text prefix of this length, which keeps them ordered by text.
_RANGE_CHARACTERS = 32


class _CachingEncoder:
    """A tokenizer with a memory-bounded cache of token ids per word."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts, returning the flattened token ids and each text's bounds."""
        texts = texts.fill_null("")
        ids, lengths = [np.empty(0, np.uint32)], []
        for start, stop in split_into_batches(
            lengths_to_bounds(pc.binary_length(texts).to_numpy()), _BYTES_PER_CALL
        ):
            encodings = self.tokenizer.encode_batch_fast(
                texts[start:stop].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_bounds(np.array(lengths, np.int64))

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, tokenizing only uncached words. Matches ``whole`` if words are encoded independently."""
        if (
            self._words.nbytes + self._ids.nbytes + self._bounds.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        lexicon = build_lexicon(texts)
        cache_indices = self._entries(lexicon.distinct.cast(pa.string()))
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - starts)[lexicon.uses]
        return (
            self._ids[concat_ranges(starts[lexicon.uses], lengths)],
            lengths_to_bounds(lengths)[lexicon.bounds],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, bounds = self.whole(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate((self._bounds, len(self._ids) + bounds[1:]))
        self._ids = np.concatenate((self._ids, ids))
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _CachingEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return _CachingEncoder(definition)


def write_token_files(
    df: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    by_word: bool = False,
    file_tokens: int = 2**28,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token ids to a new folder in ``doc_id`` order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file; its highest token id determines the bit width. Files roll
    over soon after ``file_tokens`` tokens. ``by_word`` is several times faster, but requires a tokenizer that
    drops whitespace and encodes each word independently; others raise ``ValueError``.

    A null or empty text is stored as just ``end_id``, and a long text is never truncated or split across files.
    Rows with a null ``doc_id`` come first, and rows with a duplicate ``doc_id`` are all stored, ordered by text.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = _CachingEncoder(definition)
    probe = pa.array([" One,  two's\n3\tfour. "])
    if by_word and not np.array_equal(
        encoder.whole(probe)[0], encoder.by_word(probe)[0]
    ):
        raise ValueError("this tokenizer does not encode words independently")
    bit_width = required_bit_width(max(end_id, *encoder.tokenizer.get_vocab().values()))
    broadcast_definition = df.sparkSession.sparkContext.broadcast(definition)
    folder = HadoopPath(df.sparkSession, folder).qualified()

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        worker_encoder = _get_worker_encoder(broadcast_definition.value)
        ids, bounds = (worker_encoder.by_word if by_word else worker_encoder.whole)(
            batch["text"]
        )
        return batch["doc_id"], np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded_batches = map(
            encode_batch, slice_batches(batches, "text", min(_SLICE_BYTES, file_tokens))
        )
        for sequence, documents in enumerate(encoded_batches):
            partition_id = TaskContext.get().partitionId()
            file_name = f"{partition_id:06d}-{sequence:04d}-{uuid4().hex}.tokens"
            writer = PackedWriter(f"{folder}/{file_name}", bit_width)
            while documents:
                writer.add(*documents)
                documents = (
                    next(encoded_batches, None)
                    if writer.n_tokens < file_tokens
                    else None
                )
            writer.finish()
            yield np.int32([partition_id]), np.int32([sequence]), [file_name], [
                writer.n_documents
            ], [writer.n_tokens]

    texts_df = df.select(col("doc_id").cast("long").alias("doc_id"), "text")
    partitioned_df = texts_df.repartitionByRange(
        "doc_id", left("text", lit(_RANGE_CHARACTERS))
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per file, adding ``start``: the total token count of the preceding files."""
    preceding_window = Window.orderBy("part", "sequence").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest_df.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    )


def read_token_files(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read token files into ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    folder = HadoopPath(spark, folder).qualified()

    def build_ids_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        if not as_bytes:
            return to_list_array(ids.view(np.int32), bounds)
        offsets = pa.array(4 * bounds, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)]
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with PackedFile(f"{folder}/{entry['file']}") as file:
                for start, stop in split_into_batches(file.bounds, _IDS_PER_BATCH):
                    bounds = file.bounds[start : stop + 1]
                    ids = build_ids_column(
                        file.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                    )
                    yield file.doc_ids[start:stop], entry["start"] + bounds[
                        :-1
                    ], np.diff(bounds), ids

    files_df = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return map_batches(
        files_df,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )
