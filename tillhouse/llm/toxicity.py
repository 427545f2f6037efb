"""A toxicity classifier regularized to reduce its sensitivity to identity terms.

The model is a logistic regression on word and stem densities. Labelled data mention some identity groups
mostly in insults, so a plain fit learns their names as toxicity signals. Counterfactual logit pairing
(Garg et al., 2019) mitigates this: identity terms are swapped in the labelled sentences, and the squared logit
difference is added to the loss. For a linear model the penalty is a quadratic form, which Spark aggregates once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, ln, struct, try_divide, when, xxhash64

from tillhouse.llm.arrays import lengths_to_bounds, list_sums, owners, concat_ranges
from tillhouse.llm.darts import build_weighted_shingles
from tillhouse.llm.identities import IdentitySwapper
from tillhouse.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tillhouse.llm.texts import Texts, build_lexicon
from tillhouse.llm.workers import Columns, add_text_columns, map_batches, slice_batches
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import working_tables

STEM_BYTES = (4, 5, 6, 7, 8)

# Added to each text's word count to smooth densities, so that a single word cannot dominate a short text.
_PADDING_WORDS = 50
# Expected weight, per percent of density, of a feature that is e times more likely in toxic texts.
_WEIGHT_SCALE = 3.0
# Critical value of the G-test at p = 0.01.
_MIN_G_STATISTIC = 6.6
# Minimum effect size. In large samples, common words pass the G-test on tiny differences and would bloat the matrix.
_MIN_LOG_RATIO = math.log(2)
_SHINGLE_WORDS = 5
_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted hashes of the selected features, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            _Features(texts).densities(self.features).times(self.weights, len(texts))
            + self.bias
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pairing: float = 1.0,
    swapper: IdentitySwapper | None = None,
    max_examples: int = 50_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1. No other data is used.

    Training uses a deterministic sample of at most ``max_examples`` labelled rows and the ``max_features`` most
    significant features, which together bound the data collected to the driver. ``pairing`` is the weight of one
    counterfactual pair relative to one example; 0 disables the penalty.

    Null ids and labels are skipped, and an id with several labels is toxic if any label is. Exact duplicates with
    the same label count once, as do most near-duplicates. Texts are not truncated. With no examples, every score is 0.5.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("int(max(toxic)) AS toxic"))
    )
    with working_tables(docs.sparkSession) as materializer:
        matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = materializer(
            matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        examples = materializer(
            _deduplicate_examples(
                lookup(docs.select("doc_id", "text"), sample, "doc_id", "inner")
            )
        )
        features, scales = _select_features(examples, max_features)
        matrix, is_toxic = _build_training_matrix(examples, features)
        penalty = _build_counterfactual_penalty(
            examples, features, swapper or IdentitySwapper()
        )
    weights, bias = fit_logistic(
        matrix, is_toxic, scales, penalty._replace(values=pairing * penalty.values)
    )
    return ToxicityModel(features, weights, bias)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    keep_cols: tuple[str | Column, ...] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` and a toxicity ``score`` from 0 to 1 for each row's full text.

    Null or empty texts score the same as a text with no known words. Identical texts get identical scores,
    duplicate rows are preserved, and empty input returns no rows. Other columns are ignored.
    """
    return add_text_columns(
        docs,
        keep_cols,
        lambda texts: [model.scores(texts)],
        "score double",
        _SLICE_BYTES,
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, with their original columns."""
    scored = score_toxicity(docs, model, (struct("*").alias("document"),))
    return scored.filter(col("score") < threshold).select("document.*")


class _Features:
    """The 64-bit hashes of the terms and stems in a batch of texts, lowercased and stripped of punctuation."""

    def __init__(self, texts: pa.Array):
        self._words = build_lexicon(texts)
        normalized = Texts(
            pc.replace_substring_regex(
                pc.utf8_lower(self._words.distinct), r"[^\pL\pM\pN]", " "
            )
        )
        starts, ends, bounds = normalized.words()
        self._lengths = list_sums(np.diff(bounds)[self._words.uses], self._words.bounds)
        hashes = np.zeros((len(starts), 1 + len(STEM_BYTES)), np.uint64)
        hashes[:, 0] = normalized.hashes(starts, ends)
        for col_idx, size in enumerate(STEM_BYTES, 1):
            long_enough = np.flatnonzero(ends - starts >= size)
            hashes[long_enough, col_idx] = ~normalized.hashes(
                starts[long_enough], starts[long_enough] + size
            )
        term_idx, col_idx = np.nonzero(hashes)
        self.hashes = hashes[term_idx, col_idx].view(np.int64)
        self._word = owners(bounds)[term_idx]

    def counts(self, features: np.ndarray) -> SparseMatrix:
        """Count the occurrences of each feature in each text. ``features`` must be sorted."""
        index = (
            pc.index_in(self.hashes, value_set=pa.array(features, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        hits_per_word = np.bincount(
            self._word[index >= 0], minlength=len(self._words.distinct)
        )
        hits_per_token = hits_per_word[self._words.uses]
        columns = index[index >= 0][
            concat_ranges(
                lengths_to_bounds(hits_per_word)[self._words.uses], hits_per_token
            )
        ]
        flat_indices = (
            np.repeat(owners(self._words.bounds), hits_per_token) * len(features)
            + columns
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return SparseMatrix(*np.divmod(flat_indices, max(len(features), 1)), counts)

    def densities(self, features: np.ndarray) -> SparseMatrix:
        """Return each text's smoothed feature counts per 100 terms."""
        counts = self.counts(features)
        return counts._replace(
            values=100 * counts.values / (self._lengths[counts.rows] + _PADDING_WORDS)
        )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per label and minimum shingle hash, so a duplicated insult does not make all its words look toxic."""

    def compute_min_hashes(texts: pa.Array) -> Columns:
        shingles = build_weighted_shingles(texts, _SHINGLE_WORDS)
        return [
            np.minimum.reduceat(shingles.elements.view(np.int64), shingles.bounds[:-1])
        ]

    hashed = add_text_columns(
        examples,
        ("toxic", col("text").alias("example")),
        compute_min_hashes,
        "family long",
    )
    return (
        hashed.groupBy("family", "toxic")
        .agg(F.min("example").alias("text"))
        .drop("family")
    )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that a G-test finds overrepresented in toxic texts, and the expected scale of each weight."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            extracted = _Features(batch["text"])
            features = np.sort(pc.unique(extracted.hashes))
            counts = extracted.counts(features)
            toxic_indices = counts.columns[batch["toxic"].to_numpy()[counts.rows] == 1]
            yield features, np.bincount(counts.columns), np.bincount(
                toxic_indices, minlength=len(features)
            )

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * ln(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )

    n_toxic, n_clean = map(
        lit, examples.selectExpr("count_if(toxic = 1)", "count_if(toxic <> 1)").first()
    )
    counts = map_batches(
        examples, count_doc_frequencies, "feature long, texts long, toxic long"
    ).groupBy("feature")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum(col("texts") - col("toxic")).alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_log_likelihood = log_likelihood(toxic + clean, n_toxic + n_clean)
    g_statistic = 2 * (
        log_likelihood(toxic, n_toxic)
        + log_likelihood(clean, n_clean)
        - pooled_log_likelihood
    )
    smoothing = 1 / (n_toxic + 1)
    log_ratio = ln(
        (try_divide(toxic, n_toxic) + smoothing)
        / (try_divide(clean, n_clean) + smoothing)
    )
    significant = counts.filter(
        (g_statistic >= _MIN_G_STATISTIC) & (log_ratio >= _MIN_LOG_RATIO)
    )
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(
        max_features
    )
    selected = (
        top_features.select("feature", log_ratio.alias("log_ratio"))
        .toArrow()
        .sort_by("feature")
    )
    return (
        selected["feature"].to_numpy(),
        _WEIGHT_SCALE * selected["log_ratio"].to_numpy(),
    )


def _build_training_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the feature density matrix and labels, in a row order that is independent of partitioning."""

    def vectorize(texts: pa.Array) -> Columns:
        densities = _Features(texts).densities(features)
        bounds = pa.array(
            np.searchsorted(densities.rows, np.arange(len(texts) + 1)), pa.int32()
        )
        arrays = densities.columns.astype(np.int32), densities.values.astype(np.float32)
        return [pa.ListArray.from_arrays(bounds, array) for array in arrays]

    keep_cols = ("toxic", xxhash64("text", "toxic").alias("place"))
    vectors = add_text_columns(
        examples,
        keep_cols,
        vectorize,
        "features array<int>, densities array<float>",
        _SLICE_BYTES,
    )
    table = vectors.toArrow().sort_by("place")
    entries = pc.list_parent_indices(table["features"]), *map(
        pc.list_flatten, (table["features"], table["densities"])
    )
    return (
        SparseMatrix(*(array.to_numpy() for array in entries)),
        table["toxic"].to_numpy() == 1,
    )


def _build_counterfactual_penalty(
    examples: DataFrame, features: np.ndarray, swapper: IdentitySwapper
) -> SparseMatrix:
    """Build the matrix ``C`` such that ``w @ C @ w`` is the sum of squared logit differences over all sentence pairs."""

    def compute_outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            texts = batch["text"]
            identity_texts = texts.filter(
                pc.match_substring_regex(texts, swapper.alternatives, ignore_case=True)
            )
            sentences = [
                sentence
                for text in identity_texts.to_pylist()
                for pair in swapper.pairs(text)
                for sentence in pair
            ]
            densities = _Features(pa.array(sentences, pa.string())).densities(features)
            flat_indices, inverse = np.unique(
                densities.rows // 2 * len(features) + densities.columns,
                return_inverse=True,
            )
            delta = np.bincount(
                inverse,
                np.where(densities.rows % 2, densities.values, -densities.values),
            )
            pair, feature = np.divmod(flat_indices[delta != 0], max(len(features), 1))
            delta = delta[delta != 0]
            starts = np.searchsorted(pair, pair)
            lengths = np.bincount(pair)[pair]
            left = np.repeat(np.arange(len(pair)), lengths)
            right = concat_ranges(starts, lengths)
            yield feature[left], feature[right], (delta[left] * delta[right]).astype(
                np.float64
            )

    entries = map_batches(
        examples.select("text"),
        compute_outer_products,
        "row long, column long, value double",
    )
    # Sum as decimals so that the result does not depend on row order.
    penalty = entries.groupBy("row", "column").agg(
        F.sum(col("value").cast("decimal(38,12)")).cast("double")
    )
    table = penalty.toArrow().sort_by([("row", "ascending"), ("column", "ascending")])
    return SparseMatrix(*(column.to_numpy() for column in table.columns))
