"""Stage checkpoints that persist across applications, so that a long job can resume where it stopped."""

from __future__ import annotations

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from tillhouse.operators.merge import union_all
from tillhouse.runtime.filesystem import HadoopPath
from tillhouse.runtime.parquet import plain_timestamps

_COMMIT_MARKER = "finished.json"
_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")


def fingerprint_files(*dfs: DataFrame) -> str:
    """Return a short fingerprint that changes whenever a non-empty source file is added, replaced or removed."""

    def hash_files(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            xxhash64(*(metadata[field] for field in _FILE_METADATA_FIELDS)).alias(
                "file"
            )
        )

    (combined_hash,) = (
        union_all(map(hash_files, dfs)).distinct().agg(bit_xor("file")).first()
    )
    return f"{(combined_hash or 0) % 2**64:016x}"


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the checkpoint in ``folder``, computing and writing it first if none has been committed.

    Each attempt writes to its own subfolder, and ``finished.json`` records the one that completed. Files from
    an interrupted attempt are never read or deleted.
    """
    marker = HadoopPath(spark, f"{folder}/{_COMMIT_MARKER}")
    if _COMMIT_MARKER not in HadoopPath(spark, folder).children():
        df, attempt_dir = compute(), f"rows-{uuid4().hex}"
        with plain_timestamps(spark):
            df.write.parquet(f"{folder}/{attempt_dir}")
        marker.create_text(
            json.dumps({"rows": attempt_dir, "schema": df.schema.jsonValue()})
        )
    commit = json.loads(marker.read_text())
    return spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
        f"{folder}/{commit['rows']}"
    )
