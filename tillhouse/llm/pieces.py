"""Reproducible SentencePiece subword sampling (Kudo, 2018) and lossless decoding.

The ``sentencepiece`` library is only used to load the model, because its sampler cannot be seeded per row. Texts are
not normalized, and out-of-vocabulary characters fall back to bytes, so every text round-trips exactly. That
includes the character ``▁``, which is SentencePiece's space marker and is therefore encoded as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    hash_columns,
    owners,
    split_into_batches,
)
from tillhouse.llm.lattice import Lattice, PieceTrie
from tillhouse.llm.texts import Texts, binary_column
from tillhouse.llm.workers import SLICE_BYTES, Columns, map_batches, slice_batches

_SPACE_BYTE = 0x20
# A lattice uses about 75 times the memory of its text. A typical slice fits in one; longer texts need several.
_LATTICE_BYTES = SLICE_BYTES * 5 // 4
_IDS_PER_BATCH = 2**20


class PieceModel:
    """The vocabulary and log probabilities of a SentencePiece model with byte fallback.

    Unigram scores are already log probabilities. BPE scores are merge ranks, so probabilities are derived from
    Zipf's law instead: a piece's probability is proportional to ``1 / (id + 1)``.
    """

    def __init__(self, content: bytes):
        model = SentencePieceProcessor(model_proto=content)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        self.pieces = {
            model.id_to_piece(piece_id).replace("▁", " ").encode(): piece_id
            for piece_id in regular_ids
        }
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        zipf = 1 / np.arange(1, len(ids) + 1)
        self.log_probabilities = (
            np.log(zipf / zipf[regular_ids].sum())
            if (scores % 1 == 0).all()
            else scores
        )
        id_to_bytes = {piece_id: piece for piece, piece_id in self.pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )
        self._trie = PieceTrie(self.pieces, byte_ids)
        self._within_words = not any(
            b" " in piece.lstrip(b" ") for piece in self.pieces
        )

    def sample(self, column: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample one segmentation per text, weighted by its probability raised to the power ``alpha``."""
        column = column.cast(pa.string())
        texts = Texts(
            pc.if_else(
                pc.equal(column, ""), "", pc.binary_join_element_wise("", column, " ")
            )
        )
        is_space = texts.data == _SPACE_BYTE
        starts, _, bounds = texts.cut_before(
            is_space & ~np.roll(is_space, 1) & self._within_words
        )
        row_idx = owners(bounds)
        word_offsets = np.append(starts, len(texts.data))
        word_seeds = hash_columns([seeds[row_idx], starts - texts.bounds[row_idx]])
        ids = [np.empty(0, np.int32)]
        piece_counts = np.zeros(len(starts), np.int32)
        for start, stop in split_into_batches(word_offsets, _LATTICE_BYTES):
            local_offsets = word_offsets[start : stop + 1] - word_offsets[start]
            words = binary_column(
                texts.data[word_offsets[start] : word_offsets[stop]], local_offsets
            ).dictionary_encode()
            lattice = Lattice(
                Texts(words.dictionary), self._trie, alpha * self.log_probabilities
            )
            sampled_ids = lattice.sample(
                words.indices.to_numpy(),
                local_offsets[:-1],
                word_seeds[start:stop],
                local_offsets[-1],
            )
            piece_starts = np.flatnonzero(sampled_ids >= 0)
            ids.append(sampled_ids[piece_starts])
            piece_counts[start:stop] = np.diff(
                np.searchsorted(piece_starts, local_offsets)
            )
        return to_list_array(
            np.concatenate(ids),
            lengths_to_bounds(piece_counts)[bounds],
            column.is_null(),
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids into text."""
        ids = lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        pieces = Texts(self._spellings.take(pc.if_else(in_vocab, ids, None)))
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        raw_texts = binary_column(
            pieces.data, pieces.bounds[lengths_to_bounds(lengths)]
        ).to_pylist()
        texts = [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts]
        return pc.if_else(lists.is_valid(), pa.array(texts, pa.string()), None)


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    alpha: float = 0.3,
    keep: Sequence[str | Column] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Sample a segmentation of each row's full ``text``, and return it as ``piece_ids`` with the ``keep`` columns.

    Sampling is deterministic given the text, the ``key`` columns and the ``seed``, so reruns and task retries give
    the same result; use a new seed per epoch to resample. A larger ``alpha`` favours the most likely segmentations.
    With ``verify``, the ids are decoded in the same pass, adding ``decoded`` and ``lossless`` columns.

    A null text gives null ids, and an empty text gives an empty list. Null keys are valid, and duplicate rows get
    the same segmentation. Empty input returns no rows. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, 0):
            model, (texts, seeds, *passthrough_cols) = (
                _get_worker_model(broadcast_model.value),
                batch.columns,
            )
            result_cols = [model.sample(texts, seeds.to_numpy(), alpha)]
            if verify:
                decoded = model.decode(result_cols[0])
                result_cols += decoded, pc.coalesce(
                    pc.equal(decoded, texts),
                    pc.equal(decoded.is_null(), texts.is_null()),
                )
            yield *passthrough_cols, *result_cols

    projected = docs.select("text", xxhash64(lit(seed), *key), *keep)
    result_fields = StructType.fromDDL(
        "piece_ids array<int>" + ", decoded string, lossless boolean" * verify
    )
    return map_batches(
        projected, encode, StructType([*projected.schema.fields[2:], *result_fields])
    )


def decode_pieces(
    rows: DataFrame, model_path: str, *, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``piece_ids``, from any segmentation, and return the ``text`` with the ``keep`` columns.

    A null list decodes to null, and an empty list to an empty string. Control ids, null elements and
    out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Rows are decoded independently.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, 0, _IDS_PER_BATCH):
            yield *batch.columns[1:], _get_worker_model(broadcast_model.value).decode(
                batch.column(0)
            )

    projected = rows.select("piece_ids", *keep)
    return map_batches(
        projected,
        decode,
        StructType([*projected.schema.fields[1:], *StructType.fromDDL("text string")]),
    )


@lru_cache(maxsize=1)
def _get_worker_model(content: bytes) -> PieceModel:
    return PieceModel(content)
