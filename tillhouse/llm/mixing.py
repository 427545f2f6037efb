"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only built-in Spark functions.

Each source's target is first filled with full copies of all its documents. For the remainder, each document gets
an inclusion probability proportional to its importance, and is always included if that reaches 1. The others are
ranked by random odds divided by inclusion odds, and the lowest ranks are selected. Sample size and targets are
both measured in words, so a source misses its target by at most half a document.

No source is ever sorted in a single task: histograms narrow down the rank cutoff, and only that is joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.texts import WORD_PATTERN
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import Materializer, materialize, working_tables

# Each histogram pass narrows the rank range by this factor; three passes leave one 16-millionth of a source to sort.
_BINS = 256
_HISTOGRAM_PASSES = 3

ImportanceFn = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Weight sources by name, with ``None`` for the null source. Unlisted sources get weight 0 and are excluded."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Assign a repeating pattern of weights to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(
        array(*(lit(float(weight)) for weight in pattern)), source_index % len(pattern)
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. ``sources`` holds each source's size, target and rank cutoff."""

    sources: DataFrame
    _sizes: DataFrame
    _sized_documents: DataFrame

    def allocation(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``."""
        return self._with_copies(self._sizes).select(
            "doc_id", "key.source", "size", "source_size", "target", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one row per allocated copy, with the original columns. No text is shuffled."""
        repeats = explode(array_repeat(lit(True), col("copies")))
        return (
            self._with_copies(self._sized_documents)
            .select("document", repeats)
            .select("document.*")
        )

    def _with_copies(self, sizes_df: DataFrame) -> DataFrame:
        is_sampled = col("rank").isNotNull() & coalesce(
            col("rank") <= col("last_rank"), lit(False)
        )
        return _rank_documents(sizes_df, self.sources).withColumn(
            "copies", col("certain") + is_sampled.cast("int")
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    importance: ImportanceFn = log1p,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``share`` of the corpus's word count across sources by ``weight``, and sample the documents.

    ``weight`` is evaluated on one row per ``source``. Targets are capped at ``max_copies`` times the source's size,
    and the excess is redistributed by weight. ``importance`` maps a document's word count to a column, and may
    reference its other columns. By default, fragments are somewhat less likely to be sampled than full texts.

    Null is treated as its own source. A null or empty text has size 0 and no copies; long texts are not truncated.
    Documents with null or non-positive importance rank last. Draws depend only on the seed, ``doc_id`` and text, so
    reruns are deterministic and duplicate rows are included or excluded together. Empty input gives an empty mix.
    """
    if max_copies < 1 or share < 0:
        raise ValueError(
            "max_copies must be at least 1, and share must not be negative"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    sized_docs_df = docs.select(
        "doc_id",
        # Wrap the join key in a struct to make equality null-safe.
        struct("source").alias("key"),
        word_count.alias("size"),
        greatest(
            nanvl(importance(word_count).cast("double"), lit(0.0)), lit(1e-9)
        ).alias("importance"),
        ((hash_bits + 0.5) / 2.0**52).alias("draw"),
        struct("*").alias("document"),
    )
    sizes_df = materialize(sized_docs_df.drop("document"))
    with working_tables(docs.sparkSession) as store:
        sources_df = store(_compute_targets(sizes_df, weight, share, max_copies))
        cutoffs_df = _find_rank_cutoffs(_rank_documents(sizes_df, sources_df), store)
        return MixPlan(
            materialize(sources_df.join(cutoffs_df, "key", "left")),
            sizes_df,
            sized_docs_df,
        )


def _compute_targets(
    sizes_df: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: all sources below their cap get the same level of words per unit weight.

    Assuming that the first ``k`` sources in saturation order are capped gives a lower bound on that level, which is
    exact for the correct ``k``. The true level is therefore the maximum of these bounds.
    """
    sources_df = sizes_df.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimals so the total does not depend on row order.
        F.sum((col("size") * col("importance")).cast("decimal(38,12)"))
        .cast("double")
        .alias("mass"),
    )
    sources_df = sources_df.withColumn("source", col("key.source")).withColumn(
        "weight", greatest(weight, lit(0.0))
    )
    capacity = col("source_size") * max_copies
    window = Window.orderBy(try_divide(capacity, col("weight")).asc_nulls_last(), "key")
    capped_words = coalesce(
        F.sum(capacity).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    uncapped_weight = (
        F.sum("weight").over(Window.partitionBy())
        - F.sum("weight").over(window)
        + col("weight")
    )
    budget = F.sum("source_size").over(Window.partitionBy()) * float(share)
    levels_df = sources_df.withColumn(
        "level",
        when(col("weight") > 0, try_divide(budget - capped_words, uncapped_weight)),
    )
    level = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return levels_df.select(
        "key",
        "source_size",
        "mass",
        least(capacity, level * col("weight")).alias("target"),
    )


def _rank_documents(sizes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Add each document's guaranteed copies (``certain``) and, if eligible for one more, its ``rank`` in [0, 1]."""
    size, draw = col("size"), col("draw")
    full_copies = floor(try_divide("target", "source_size"))
    prob = try_divide(
        col("target") - full_copies * col("source_size"), col("mass")
    ) * col("importance")
    odds_ratio = (draw / (1 - draw)) / (prob / (1 - prob))
    return lookup(sizes_df, sources_df, "key").withColumns(
        {
            "certain": when(size > 0, full_copies + (prob >= 1).cast("int"))
            .otherwise(0)
            .cast("int"),
            "rank": when(
                (size > 0) & (prob > 0) & (prob < 1), odds_ratio / (1 + odds_ratio)
            ),
        }
    )


def _find_rank_cutoffs(ranked_df: DataFrame, store: Materializer) -> DataFrame:
    """For each source still below its target, find the rank cutoff that brings its word count closest to it."""
    remaining_words = F.max("target") - F.sum(col("certain") * col("size"))
    search_df = store(
        ranked_df.groupBy("key").agg(
            remaining_words.alias("wanted"), lit(0.0).alias("low")
        )
    )
    candidates_df = ranked_df.select("rank", "key", "size").dropna()
    preceding_words = F.sum("size").over(
        Window.partitionBy("key").orderBy("rank")
    ) - col("size")

    def build_histogram(rank: Column, width: float) -> DataFrame:
        in_range_df = lookup(candidates_df, search_df, "key", "inner").filter(
            f"rank >= low AND rank < low + {width!r}D"
        )
        totals_df = in_range_df.groupBy("key", "wanted", "low", rank.alias("rank")).agg(
            F.sum("size").alias("size")
        )
        return totals_df.withColumn("earlier", preceding_words)

    # A rank can round up to 1, so the initial range must extend past 1.
    width = 2.0
    for depth in range(1, _HISTOGRAM_PASSES + 1):
        bin_width = float(_BINS) ** -depth
        bins_df = build_histogram(
            floor(col("rank") / bin_width) * bin_width, width
        ).filter("earlier < wanted")
        last_bin = F.max(
            struct(
                col("rank").alias("low"),
                (col("wanted") - col("earlier")).alias("wanted"),
            )
        )
        search_df, width = (
            store(
                bins_df.groupBy("key").agg(last_bin.alias("bin")).select("key", "bin.*")
            ),
            bin_width,
        )
    selected_rank = when(col("earlier") + col("size") / 2 <= col("wanted"), col("rank"))
    just_below_range = F.max("low") * (1 - 2.0**-53)
    cutoff = coalesce(F.max(selected_rank), just_below_range)
    return (
        build_histogram(col("rank"), width)
        .groupBy("key")
        .agg(cutoff.alias("last_rank"))
    )
