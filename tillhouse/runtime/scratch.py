"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.filesystem import HadoopPath
from tillhouse.runtime.parquet import plain_timestamps
from tillhouse.runtime.session import session_settings

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every node can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return HadoopPath(spark, get_shared_dir(spark)).create_temporary_child()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    Unlike a checkpoint, the Parquet copy has a known size and supports column pruning, so downstream joins
    are planned with accurate size statistics.
    """
    return _materialize_to_parquet(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output files are deleted when the context exits.

    Also enables eager cleanup of each step's shuffle files instead of waiting for garbage collection.
    """
    with HadoopPath(
        spark, get_shared_dir(spark)
    ).temporary_child() as scratch_dir, session_settings(
        spark, _SHUFFLE_CLEANUP_SETTINGS
    ):
        yield lambda rows: _materialize_to_parquet(rows, scratch_dir)


def _materialize_to_parquet(rows: DataFrame, scratch_dir: str) -> DataFrame:
    path = f"{scratch_dir}/rows-{uuid4().hex[:12]}"
    with plain_timestamps(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
