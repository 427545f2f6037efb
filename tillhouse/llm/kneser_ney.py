"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Each text is tokenized into ASCII-lowercased words followed by an end token. Contexts are left-padded with start
tokens. The lowest order is interpolated with a uniform distribution over the vocabulary plus one unknown word,
so every text has a positive probability.

Spark counts the vocabulary and then each order, from highest to lowest. Each shard is written as a sorted hash
array and emits continuation counts and context totals for the next lower order. Counts are stored instead of
probabilities, so training needs no join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import hash_columns, list_sums, owners, concat_ranges
from tillhouse.llm.hash_arrays import HashTable
from tillhouse.llm.table_access import LookupFn, with_table_lookup
from tillhouse.llm.tallies import Exchange, KeyCounts
from tillhouse.llm.texts import Texts
from tillhouse.llm.workers import Columns, map_batches, slice_batches
from tillhouse.runtime.filesystem import HadoopPath
from tillhouse.runtime.scratch import working_tables

# Maximum shards per table that each worker memory-maps: 50 GB for a trigram model at the default shard size.
MAX_MAPPED_SHARDS = 12_000

_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = range(3)
_VOCABULARY_TABLE = 0

# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_SLICE_BYTES = 2**22
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A persisted model. Table 0 maps a word to its count and id; table ``n`` maps an n-gram's token ids to counts.

    The highest order stores the occurrence count. Lower orders store the number of distinct preceding words and,
    for the n-gram as a context, the total count of its continuations and how many have a count of 1, 2 and 3+.
    A table's ``totals`` hold the sum of its first count, then the number of keys where it is positive, 1, 2, 3 and 4.
    """

    folder: str
    name: str
    order: int
    shards: int
    totals: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LanguageModel:
        """Load a model saved by ``train_language_model``."""
        metadata = json.loads(HadoopPath(spark, f"{model_dir}/model.json").read_text())
        return cls(**metadata | {"folder": HadoopPath(spark, model_dir).qualified()})

    @property
    def n_tokens(self) -> int:
        return self.totals[_VOCABULARY_TABLE][0]

    @property
    def n_distinct(self) -> int:
        return self.totals[_VOCABULARY_TABLE][1]

    def table(self, table_index: int) -> HashTable:
        width = {_VOCABULARY_TABLE: 2, self.order: 1}.get(table_index, 5)
        return HashTable(
            f"{self.folder}/{self.name}-table{table_index}", self.shards, width
        )

    def discounts(self, n: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+ at order ``n``."""
        count_freqs = self.totals[n][2:]
        if all(count_freqs):
            scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
            estimates = [
                k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *_DEFAULT_DISCOUNTS])

    def keys(self, ids: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Return lookup keys per order: the n-gram ending at each token, then each text's start-token context."""
        grams = np.pad(
            _build_ngrams(ids, bounds, self.order),
            ((0, 0), (0, len(bounds) - 1)),
            constant_values=_START_ID,
        )
        return [hash_columns(grams[-n:]) for n in range(1, self.order + 1)]

    def probabilities(
        self, counts: Iterator[np.ndarray], bounds: np.ndarray
    ) -> np.ndarray:
        """Compute each token's conditional probability from the counts looked up for each order's ``keys``."""
        total, n_distinct, n1, n2, *_ = self.totals[1]
        context, n_tokens = (
            np.array([[total], [n1], [n2], [n_distinct - n1 - n2]]),
            bounds[-1],
        )
        context_indices = np.arange(n_tokens) - 1
        context_indices[bounds[:-1]] = n_tokens + np.arange(len(bounds) - 1)
        probability = np.full(n_tokens, 1 / (self.n_distinct + 1))
        for n, order_counts in enumerate(counts, 1):
            count, discounts = order_counts[0, :n_tokens], self.discounts(n)
            backoff_mass = sum(
                discount * continuations
                for discount, continuations in zip(discounts[1:], context[1:])
            )
            mass = count - discounts[np.minimum(count, 3)] + backoff_mass * probability
            np.divide(mass, context[0], out=probability, where=context[0] > 0)
            context = order_counts[1:].take(context_indices, axis=1)
        return probability


def train_language_model(
    docs: DataFrame,
    model_dir: str,
    *,
    order: int = 3,
    shard_bytes: int = 2**22,
    mapped_shards: int = MAX_MAPPED_SHARDS,
) -> LanguageModel:
    """Count all n-grams in each row's full ``text`` and save the model to a new directory.

    Each table gets one shard per ``shard_bytes`` of text, which bounds task memory. A null or empty text contributes
    only the end token, and duplicate rows are counted each time. Empty input produces a model with an empty
    vocabulary. Other columns are ignored.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts_df = docs.select("text")
    total_bytes = texts_df.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + 2 * count(*)"
    ).first()[0]
    exchange = Exchange.among(max(math.ceil(total_bytes / shard_bytes), 1))
    model = LanguageModel(
        HadoopPath(spark, model_dir).qualified(),
        uuid4().hex,
        order,
        exchange.shards,
        [],
    )

    def count_words(batch: pa.RecordBatch) -> KeyCounts:
        unique_hashes, counts = np.unique(
            _hash_tokens(batch["text"])[0], return_counts=True
        )
        return KeyCounts(unique_hashes[None], counts[None])

    def count_ngrams(lookup_fn: LookupFn, batch: pa.RecordBatch) -> KeyCounts:
        _, ids, bounds = _lookup_tokens(model, lookup_fn, batch)
        return KeyCounts(
            _build_ngrams(ids, bounds, order), np.ones((1, len(ids)), np.int64)
        )

    with working_tables(spark) as store:
        counts_df = exchange.send(texts_df, count_words, _SLICE_BYTES)
        vocab_stats_df = store(
            exchange.receive(
                counts_df, KeyCounts.empty(1, 1), partial(_store_words, model)
            )
        )
        texts_df, lookup_fn = _with_vocabulary(texts_df, model, mapped_shards)
        counts_df = exchange.send(
            texts_df, partial(count_ngrams, lookup_fn), _SLICE_BYTES
        )
        for n in range(order, 0, -1):
            counts_df = exchange.receive(
                counts_df,
                KeyCounts.empty(n, model.table(n).width),
                partial(_store_ngrams, model),
            )
        stats_by_table = (
            vocab_stats_df.union(store(counts_df))
            .filter("note IS NOT NULL")
            .groupBy(col("note")[0])
        )
        totals = sorted(
            stats_by_table.agg(*(F.sum(col("note")[i]) for i in range(1, 7))).collect()
        )
    trained_model = replace(model, totals=[list(row[1:]) for row in totals])
    HadoopPath(spark, f"{model_dir}/model.json").create_text(
        json.dumps(vars(trained_model))
    )
    return trained_model


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    keep_cols: Sequence[str | Column] = ("doc_id",),
    *,
    mapped_shards: int = MAX_MAPPED_SHARDS,
) -> DataFrame:
    """Return ``keep_cols`` with each full text's log10 probability (``score``) and per-token ``perplexity``.

    ``n_known`` is how many of the ``n_tokens`` were seen in training. ``base_score`` is a baseline from a unigram
    model with add-0.5 smoothing. Workers memory-map models of up to ``mapped_shards`` shards, avoiding a shuffle.
    Larger models require shuffling the n-grams, which is more expensive but gives the same scores.

    A null or empty text is scored as the end token alone. Identical texts get identical scores, duplicate rows are
    preserved, and empty input returns no rows. Other columns are ignored.
    """
    tables = list(map(model.table, range(1, model.order + 1)))
    projected_df = docs.select("text", struct(*keep_cols))
    df, lookup_words = _with_vocabulary(
        projected_df.toDF("text", "kept"), model, mapped_shards
    )

    def get_lookup_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        _, ids, bounds = _lookup_tokens(model, lookup_words, batch)
        return np.append(owners(bounds), np.arange(len(batch))), model.keys(ids, bounds)

    df, lookup_ngrams = with_table_lookup(df, tables, get_lookup_keys, mapped_shards)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            freqs, ids, bounds = _lookup_tokens(model, lookup_words, batch)
            baseline = np.log10(
                (freqs + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1))
            )
            counts = map(partial(lookup_ngrams, batch), tables, model.keys(ids, bounds))
            scores = list_sums(np.log10(model.probabilities(counts, bounds)), bounds)
            lengths = np.diff(bounds)
            metrics = (
                lengths,
                list_sums(freqs > 0, bounds),
                list_sums(baseline, bounds),
                scores,
                10 ** (-scores / lengths),
            )
            yield *batch["kept"].flatten(), *metrics

    return map_batches(
        df,
        score_batches,
        StructType([*df.schema["kept"].dataType, *StructType.fromDDL(_SCORE_SCHEMA)]),
    )


def _hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text bounds. The end token's hash is 0."""
    texts = Texts(pc.ascii_lower(column))
    starts, ends, bounds = texts.words()
    return np.insert(
        texts.hashes(starts, ends).view(np.int64), bounds[1:], 0
    ), bounds + np.arange(len(bounds))


def _with_vocabulary(
    df: DataFrame, model: LanguageModel, mapped_shards: int
) -> tuple[DataFrame, LookupFn]:
    def get_lookup_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        hashes, bounds = _hash_tokens(batch["text"])
        return owners(bounds), [hash_columns([hashes])]

    return with_table_lookup(
        df, [model.table(_VOCABULARY_TABLE)], get_lookup_keys, mapped_shards
    )


def _lookup_tokens(
    model: LanguageModel, lookup_fn: LookupFn, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return each token's training count and id, along with per-text bounds."""
    hashes, bounds = _hash_tokens(batch["text"])
    encoded = pa.array(hashes).dictionary_encode()
    vocab_entries = lookup_fn(
        batch,
        model.table(_VOCABULARY_TABLE),
        hash_columns([encoded.dictionary.to_numpy()]),
    )
    return *vocab_entries.take(encoded.indices.to_numpy(), axis=1), bounds


def _build_ngrams(ids: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Build a matrix with one column per token, holding the ids of the n-gram ending at that token."""
    position = concat_ranges(0, np.diff(bounds))
    return np.stack(
        [
            np.where(position < lag, _START_ID, np.roll(ids, lag))
            for lag in reversed(range(order))
        ]
    )


def _store_words(
    model: LanguageModel, shard: int, words: KeyCounts
) -> Iterator[list[int]]:
    """Assign word ids and write a vocabulary shard.

    Frequent words get low ids, which compress well. Ids are interleaved across shards, so no coordination is needed.
    """
    ranked = words.take(np.lexsort((words.keys[0], -words.counts[0])))
    ids = _FIRST_WORD_ID + shard + model.shards * np.arange(ranked.keys.shape[1])
    yield _store(
        model,
        _VOCABULARY_TABLE,
        shard,
        KeyCounts(ranked.keys, np.stack((ranked.counts[0], ids))),
    )


def _store_ngrams(
    model: LanguageModel, shard: int, grams: KeyCounts
) -> Iterator[list[int] | KeyCounts]:
    """Write a shard and emit counts for the ``n - 1`` word suffix and prefix of each observed n-gram."""
    yield _store(model, len(grams.keys), shard, grams)
    if len(grams.keys) > 1:
        keys = grams.keys[:, grams.counts[0] > 0]
        count = grams.counts[0, grams.counts[0] > 0]
        zeros = np.zeros(len(count), bool)
        ones = np.ones(len(count), bool)
        yield KeyCounts(keys[1:], np.stack((ones, zeros, zeros, zeros, zeros)))
        yield KeyCounts(
            keys[:-1], np.stack((zeros, count, count == 1, count == 2, count >= 3))
        )


def _store(
    model: LanguageModel, table_index: int, shard: int, records: KeyCounts
) -> list[int]:
    """Write a shard and return the table index followed by the shard's partial totals."""
    model.table(table_index).write(shard, records.hashes(), records.counts)
    count = records.counts[0]
    return [
        table_index,
        count.sum(),
        np.count_nonzero(count),
        *(np.count_nonzero(count == k) for k in range(1, 5)),
    ]
