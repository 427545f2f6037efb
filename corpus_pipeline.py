"""Corpus preprocessing pipeline: toxicity filtering, near and substring deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. Stage output is checkpointed to
shared storage as Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, desc, length

from tillhouse.llm.mixing import plan_mix, cyclic_weights
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.passages import drop_repeated_passages
from tillhouse.llm.pieces import sample_pieces
from tillhouse.llm.queries import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
)
from tillhouse.llm.stages import fingerprint_files, load_or_compute
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.llm.workers import get_tokenizer_path
from tillhouse.runtime.scratch import create_scratch_dir
from tillhouse.runtime.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring at or above the threshold.

    Scores depend only on the full text, so duplicate rows get the same result. Null and empty texts are scored like
    texts with no in-vocabulary words. If there are no labelled documents, all rows are kept.
    """
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Similarity is computed on the full text. Texts with no words form a single cluster, duplicate rows are
    deduplicated, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document and recompute ``n_chars``.

    The full text is searched, and a document is dropped if all its words are removed. Null texts, empty texts and rows
    with a null id pass through unchanged. Rows with the same id are not deduplicated against each other.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled rows keep their ``doc_id``.

    Null is treated as its own source. Texts with no words are dropped, long texts count at full length, and duplicate
    rows are sampled the same number of times.
    """
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample SentencePiece ids for each row and verify that they decode to the original text.

    Null text yields null and empty text yields an empty array. Nothing is truncated. Duplicate rows get the same ids.
    """
    encoded_df = sample_pieces(
        docs,
        get_tokenizer_path(PIECE_MODEL),
        keep=("doc_id", "lang", "source"),
        verify=True,
    )
    return encoded_df.drop("decoded").withColumn("n_pieces", array_size("piece_ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("mixing", mixed),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    If ``folder`` is set, each stage is checkpointed there and a rerun on the same input files resumes after the last
    completed stage. Changed input starts a new run in a separate subdirectory; changed stages require a new folder.

    Edge cases are documented on each operator. In summary: texts with no words are deduplicated to one row, which
    mixing drops; long texts are not truncated; null languages and sources are treated as regular values; duplicate
    rows are removed, with ties broken by lowest id; rows with a null id pass through both deduplication stages; extra
    columns are preserved until tokenization; and empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    if folder:
        folder = f"{folder}/input-{fingerprint_files(docs, read_table(spark, sf_dir, 'labels'))}"
    else:
        folder = create_scratch_dir(spark)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{folder}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run or resume the pipeline and print row and token counts for the largest sources."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with the tables documents and labels")
    parser.add_argument("folder", help="where the stages' results are kept")
    args = parser.parse_args()
    by_source = run(build_session(), args.data, args.folder).groupBy("source")
    by_source.agg(count("*").alias("rows"), F.sum("n_pieces").alias("pieces")).orderBy(
        desc("pieces")
    ).show()


if __name__ == "__main__":
    main()
