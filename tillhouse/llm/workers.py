"""Helpers for running vectorized code and accessing files on Spark's Python workers."""

from __future__ import annotations

import io
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import lengths_to_bounds, split_into_batches
from tillhouse.runtime.filesystem import HadoopPath
from tillhouse.runtime.scratch import create_scratch_dir

# Texts are processed in slices of about this size to bound a task's array memory, regardless of Spark's batch size.
SLICE_BYTES = 2**20

Columns = Sequence[np.ndarray | pa.Array]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the workers once per application, unless it was already submitted as an archive."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_dir(spark)}/{package.name}-{uuid4().hex}.zip"
    HadoopPath(spark, path).create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_size`` bytes or list items in ``column``. An oversized row gets its own slice."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch.column(column).type)
            else pc.binary_length
        )
        lengths = length_fn(batch.column(column)).fill_null(0).to_numpy()
        for start, stop in split_into_batches(lengths_to_bounds(lengths), max_size):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns in schema order."""
    distribute_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = output_schema.names
    return df.mapInArrow(
        lambda batches: (pa.record_batch(list(cols), names) for cols in func(batches)),
        output_schema,
    )


def add_text_columns(
    df: DataFrame,
    keep_cols: Sequence[str | Column],
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``keep_cols``, followed by the columns that ``func`` computes from slices of the ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, 0, slice_bytes):
            yield *batch.columns[1:], *func(batch.column(0))

    projected = df.select("text", *keep_cols)
    return map_batches(
        projected,
        process_batches,
        StructType([*projected.schema.fields[1:], *StructType.fromDDL(added_schema)]),
    )


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style location to an Arrow file system and path. Without a scheme, it is a locally mounted path."""
    scheme, separator, path = location.partition(":/")
    if separator and scheme != "file":
        return fs.FileSystem.from_uri(
            location if path.startswith("/") else f"{scheme}:///{path}"
        )
    return fs.LocalFileSystem(), (
        f"/{path.lstrip('/')}" if separator else os.path.abspath(location)
    )


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)
