"""Quality filtering with adaptive thresholds per language and source.

Signals are computed once per text. Each rule's ratio is summarized per language and source in a DDSketch (Masson,
Rim and Lee, 2019): a histogram with logarithmic bins that merges by addition, so quantiles do not depend on
partitioning. Thresholds are set a multiple of the interquartile range (IQR) beyond the quartiles. Unlike a fixed
percentile cutoff, this rejects nothing from a source without outliers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    ln,
    map_from_entries,
    size,
    struct,
    when,
)

from tillhouse.llm.arrays import hash_columns, list_sums, owners
from tillhouse.llm.texts import Spans, Texts
from tillhouse.llm.workers import Columns, add_text_columns
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import materialize

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50

# Maximum relative error of a sketch's quantile estimates.
RELATIVE_ERROR = 0.01

_BIN_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_SIGNAL_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
_GROUP_COLUMNS = ("lang", "source")


class QualityRule(NamedTuple):
    """A rule that rejects high outliers of a SQL ratio of signals, and low outliers too if ``two_sided`` is set.

    An IQR below ``narrow_spread`` is uninformative, for example when most texts have a ratio of 0. The range from
    the 1st to the 99th percentile is then used as a fallback. It is capped at ``narrow_spread``, since low-quality
    texts may inflate it, and floored at half that value, so that a stray symbol or line does not reject a text from
    a uniform source.
    """

    name: str
    ratio: str
    narrow_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.4, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.12),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.1),
)


def compute_quality_signals(
    docs: DataFrame, keep: Sequence[str | Column] = ("doc_id", *_GROUP_COLUMNS)
) -> DataFrame:
    """Return the ``keep`` columns and the quality signals of each full text. Null and empty texts have zero counts.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines`` those that duplicate
    an earlier line, and ``n_repeat_words`` words covered by a trigram that occurs more than once.
    ``base_failed`` flags texts that are too short or too repetitive for the ratio rules.
    """
    signals = add_text_columns(docs, keep, _compute_signals, _SIGNAL_SCHEMA)
    return signals.withColumn(
        "base_failed", expr(f"n_words < {MIN_WORDS} OR 2 * n_repeat_words > n_words")
    )


def sketch_ratios(
    signals: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count ``documents`` per ``lang``, ``source``, ``rule`` and ``bin``. A ratio of 0 has a null bin.

    Sketches can be merged with a union, so a growing corpus can be processed incrementally.
    """
    bins = (
        ceil(ln(expr(rule.ratio)) / math.log(_BIN_RATIO)).alias(rule.name)
        for rule in rules
    )
    binned = (
        signals.filter("NOT base_failed")
        .select(*_GROUP_COLUMNS, *bins)
        .unpivot(list(_GROUP_COLUMNS), None, "rule", "bin")
    )
    return binned.groupBy(*_GROUP_COLUMNS, "rule", "bin").agg(
        count("*").alias("documents")
    )


def learn_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    reach: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute ``limits``, a map from each rule to its ``low`` and ``high`` thresholds, per ``lang`` and ``source``.

    Thresholds are ``reach`` times the IQR or its fallback (see ``QualityRule``) beyond the quartiles. A group with
    fewer than ``min_documents`` uses its language's merged sketches, or the whole corpus's if those are too small.
    """
    by_group = _estimate_quartiles(sketches, _GROUP_COLUMNS).select(
        "rule", "scope.*", col("quartiles").alias("own")
    )
    by_language = _estimate_quartiles(sketches, ["lang"]).withColumnRenamed(
        "quartiles", "language"
    )
    overall = _estimate_quartiles(sketches, []).select(
        "rule", col("quartiles").alias("overall")
    )
    joined = (
        by_group.withColumn("scope", struct("lang"))
        .join(by_language, ["rule", "scope"])
        .join(overall, "rule")
    )
    eligible_quartiles = (
        when(col(scope)["documents"] >= min_documents, col(scope))
        for scope in ("own", "language")
    )
    quartiles = coalesce(*eligible_quartiles, "overall")

    def build_limits(rule: QualityRule) -> Column:
        fallback_spread = least(
            greatest(quartiles["range"], lit(rule.narrow_spread / 2)),
            lit(rule.narrow_spread),
        )
        margin = reach * greatest(
            quartiles["upper"] - quartiles["lower"], fallback_spread
        )
        low = quartiles["lower"] - margin if rule.two_sided else lit(0.0)
        high = quartiles["upper"] + margin
        return when(
            col("rule") == rule.name, struct(low.alias("low"), high.alias("high"))
        )

    entries = collect_list(struct("rule", coalesce(*map(build_limits, rules))))
    return joined.groupBy(*_GROUP_COLUMNS).agg(
        map_from_entries(entries).alias("limits")
    )


def apply_thresholds(
    signals: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add ``kept`` and ``broken_rules`` columns. Groups without thresholds are only checked against the base rules."""
    # Use a struct as a null-safe join key: unlike plain columns, null fields compare as equal.
    join_key = struct(*_GROUP_COLUMNS).alias("group")
    joined = lookup(
        signals.select("*", join_key),
        materialize(thresholds.select(join_key, "limits")),
        "group",
    )

    def flag_violation(rule: QualityRule) -> Column:
        limits = col("limits")[rule.name]
        is_outlier = ~expr(rule.ratio).between(limits["low"], limits["high"])
        return when(col("base_failed"), None).when(is_outlier, rule.name)

    violations = array_compact(array(*map(flag_violation, rules)))
    passes_rules = ~col("base_failed") & (size(violations) == 0)
    return joined.select(
        *signals.columns, passes_rules.alias("kept"), violations.alias("broken_rules")
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, **options: float
) -> DataFrame:
    """Learn thresholds from all rows, and return each row's ``doc_id``, ``lang``, ``source``, signals and result.

    ``options`` are passed to ``learn_thresholds``. A null language or source forms its own group. Null and empty
    texts fail the base rules, and long texts are processed in full. Thresholds are inclusive. Duplicate rows and
    rows with a null id are all counted and evaluated. Empty input returns no rows, and other columns
    are ignored.
    """
    signals = materialize(compute_quality_signals(docs))
    sketches = materialize(sketch_ratios(signals, rules))
    return apply_thresholds(
        signals, learn_thresholds(sketches, rules, **options), rules
    )


def filter_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, **options: float
) -> DataFrame:
    """Return the full rows that pass ``evaluate_quality``. Signals are computed twice to avoid shuffling the texts."""
    thresholds = learn_thresholds(
        materialize(sketch_ratios(compute_quality_signals(docs), rules)),
        rules,
        **options,
    )
    signals = compute_quality_signals(
        docs, ("doc_id", *_GROUP_COLUMNS, struct("*").alias("document"))
    )
    return (
        apply_thresholds(signals, thresholds, rules).filter("kept").select("document.*")
    )


def _estimate_quartiles(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the sketches by ``group_cols`` and estimate each rule's quartiles."""
    merged = sketches.groupBy(*group_cols, "rule", "bin").agg(
        F.sum("documents").alias("documents")
    )
    window = Window.partitionBy(*group_cols, "rule")
    cdf = merged.withColumns(
        {
            "share": F.sum("documents").over(window.orderBy("bin"))
            / F.sum("documents").over(window),
            "value": coalesce(
                F.pow(lit(_BIN_RATIO), "bin") * (1 - RELATIVE_ERROR), lit(0.0)
            ),
        }
    )

    def quantile(probability: float) -> Column:
        return F.min(when(col("share") >= probability, col("value")))

    quartiles = struct(
        F.sum("documents").alias("documents"),
        quantile(0.25).alias("lower"),
        quantile(0.75).alias("upper"),
        (quantile(0.99) - quantile(0.01)).alias("range"),
    )
    estimates = cdf.groupBy(*group_cols, "rule").agg(quartiles.alias("quartiles"))
    return estimates.select("rule", struct(*group_cols).alias("scope"), "quartiles")


def _compute_signals(column: pa.Array) -> Columns:
    texts = Texts(column)
    words = texts.words()

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    word_chars = list_sums(words.ends - words.starts, words.bounds) - count_bytes(
        texts.data & 0xC0 == 0x80
    )
    n_symbols = count_bytes(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
    )
    n_lines, n_distinct_lines = _count_lines(texts, words)
    return (
        np.diff(words.bounds),
        word_chars,
        n_symbols,
        n_lines - n_distinct_lines,
        _count_repeated_words(texts, words),
        n_lines,
    )


def _count_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = texts.runs(texts.data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    row_idx = owners(lines.bounds)[has_words]
    keys = hash_columns(
        [row_idx, texts.hashes(lines.starts[has_words], lines.ends[has_words])]
    )
    unique_idx = np.unique(keys, return_index=True)[1]
    return np.bincount(row_idx, minlength=len(texts)), np.bincount(
        row_idx[unique_idx], minlength=len(texts)
    )


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    hashes = texts.hashes(words.starts, words.ends)
    row_idx = owners(words.bounds)
    trigram_starts = np.flatnonzero(row_idx[:-2] == row_idx[2:])
    keys = hash_columns([row_idx[:-2], hashes[:-2], hashes[1:-1], hashes[2:]])[
        trigram_starts
    ]
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = trigram_starts[
        order[np.concatenate((duplicate_idx, duplicate_idx + 1))]
    ]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return list_sums(is_repeated, words.bounds)
