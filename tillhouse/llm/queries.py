"""Queries that run each corpus operator with production settings on the full tables in a data directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``,
``toxic``) and ``embeddings`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, coalesce, col, crc32, lit

from tillhouse.llm.kneser_ney import score_texts, train_language_model
from tillhouse.llm.mixing import plan_mix, cyclic_weights
from tillhouse.llm.near_duplicates import cluster_near_duplicates
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.passages import remove_passages_from_texts
from tillhouse.llm.pieces import sample_pieces
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.resharding import ShardLayout, document_size, read_shards, reshard
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.llm.workers import get_tokenizer_path
from tillhouse.runtime.scratch import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training, one of ``n_folds`` hash-based folds."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def packed_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back each document's offset, length and checksum."""
    output_dir = output_dir or create_scratch_dir(spark)
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        end_id=1,
        by_word=True,
    )
    tokenized_docs = read_token_files(spark, output_dir, as_bytes=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 16
) -> DataFrame:
    """Rebalance the corpus into equal-sized shards, moving the fewest bytes, and return each document's location.

    Shards are assigned by size rather than id, so ``grown_shard``, the assignment after adding one more shard, is
    not known in advance.
    """
    old_layout = ShardLayout.of_table(spark, f"{data_dir}/documents.parquet", shards)
    new_layout = reshard(
        spark,
        old_layout,
        old_layout.capacities([1] * shards),
        output_dir or create_scratch_dir(spark),
    )
    return read_shards(spark, new_layout).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's quality signals and check them against thresholds learned for its language and source."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources to their weights, preserving corpus size, and return the word count sampled per document."""
    allocation = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).allocation()
    return allocation.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels of two thirds of the documents, and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(3))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(3).alias("held_out"), "score", predicted
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a Kneser-Ney trigram model on four fifths of the documents, and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(
        docs.filter(~held_out(5)), output_dir or create_scratch_dir(spark)
    )
    return score_texts(docs, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the first document in each cluster as ``kept``."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also occur in an earlier document."""
    return remove_passages_from_texts(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 20
    ).rows.orderBy("query_id", "rank")


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each text, seeded by its id, and decode it to verify the round trip."""
    docs = read_table(spark, data_dir, "documents")
    encoded = sample_pieces(
        docs, get_tokenizer_path(PIECE_MODEL, tokenizer_dir), verify=True
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        array_size("piece_ids").alias("n_pieces"),
        "decoded",
        "lossless",
    )
