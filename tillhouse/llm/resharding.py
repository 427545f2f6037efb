"""Reshard a corpus to a new shard count or new shard sizes with minimal data movement.

A shard is a list of Parquet files, so no task has to process a whole shard. A minimum-cost flow over the
shard sizes determines how many bytes move between each pair of shards. Each transfer is a contiguous block of
rows from the end of its source shard. Only files that overlap such a block are rewritten, without a shuffle.

A document's size is the UTF-8 length of its text plus 1, so null and empty texts have size 1. Rows are identified
by file and row index, so null ids, ties and duplicates need no special handling. All columns are preserved.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from tillhouse.llm.transport import min_cost_flow
from tillhouse.operators.joins import lookup, get_unused_column_name
from tillhouse.runtime.filesystem import HadoopPath
from tillhouse.runtime.scratch import working_tables

# Byte offsets are first resolved to a run of this many rows, so that no task sorts all rows of a large file.
_RUN_ROWS = 256


class ShardFile(NamedTuple):
    """A Parquet file with its row count and total document size."""

    uri: str
    rows: int
    size: int


class _Block(NamedTuple):
    """A file segment, from a byte offset up to the next block, and its target shard."""

    position: int
    shard: int


@dataclass(frozen=True)
class ShardLayout:
    """The files of each shard, in read order."""

    schema: StructType
    shards: list[list[ShardFile]]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str, num_shards: int) -> ShardLayout:
        """Build a layout from an existing Parquet table, assigning files to shards round-robin in name order."""
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        files = _measure_files(df)
        return cls(df.schema, [files[shard::num_shards] for shard in range(num_shards)])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardLayout:
        """Load the layout that ``reshard`` wrote to ``folder``."""
        metadata = json.loads(HadoopPath(spark, f"{folder}/layout.json").read_text())
        shards = [[ShardFile(*file) for file in files] for files in metadata["shards"]]
        return cls(StructType.fromJson(metadata["schema"]), shards)

    @property
    def sizes(self) -> list[int]:
        return [sum(file.size for file in files) for files in self.shards]

    def capacities(self, weights: Sequence[float]) -> list[int]:
        """Return the smallest shard capacities, proportional to ``weights``, that fit the corpus."""
        bytes_per_weight = sum(self.sizes) / sum(map(Fraction, weights))
        return [math.ceil(bytes_per_weight * Fraction(weight)) for weight in weights]


def document_size(text_col: str = "text") -> Column:
    """Return the document size: the byte length of the text plus 1, treating null as empty."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + 1


def reshard(
    spark: SparkSession,
    layout: ShardLayout,
    capacities: Sequence[int],
    folder: str,
    costs: np.ndarray | None = None,
) -> ShardLayout:
    """Reshard a corpus to the given capacities, writing new files and the new layout to a new ``folder``.

    ``costs[i, j]`` is the cost of moving a byte from old shard ``i`` to new shard ``j``: by default 0 to stay
    and 1 to move. Existing files are never modified or deleted, and the new layout references unaffected files
    in place. A document is never split, however long: it is assigned to the block containing its midpoint, so
    a shard may exceed its capacity by half a document per block boundary. An empty corpus gives empty shards.
    """
    if costs is None:
        costs = 1 - np.eye(len(layout.shards), len(capacities), dtype=np.int64)
    flow = min_cost_flow(layout.sizes, capacities, costs)
    shards: list[list[ShardFile]] = [[] for _ in capacities]
    rewrite_plan: dict[str, list[_Block]] = {}
    for shard, files in enumerate(layout.shards):
        for file, blocks in zip(files, _blocks(shard, files, flow[shard])):
            if blocks == [_Block(0, shard)]:
                shards[shard].append(file)
            else:
                rewrite_plan[file.uri] = blocks
    if rewrite_plan:
        for shard, file in _rewrite_files(
            spark, layout.schema, rewrite_plan, f"{folder}/files"
        ):
            shards[shard].append(file)
    metadata = {"schema": layout.schema.jsonValue(), "shards": shards}
    HadoopPath(spark, f"{folder}/layout.json").create_text(json.dumps(metadata))
    return ShardLayout(layout.schema, shards)


def read_shards(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Read the documents, adding or replacing ``shard`` and ``slot`` (the zero-based index within the shard)."""
    offsets = [
        {"uri": file.uri, "shard": shard, "first_slot": first_slot}
        for shard, files in enumerate(layout.shards)
        for file, first_slot in zip(
            files, accumulate((file.rows for file in files), initial=0)
        )
    ]
    offsets_schema = pa.schema(
        {"uri": pa.string(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
    docs_df = _with_row_location(
        _read_files(spark, layout.schema, [entry["uri"] for entry in offsets])
    )
    joined_df = lookup(
        docs_df,
        spark.createDataFrame(pa.Table.from_pylist(offsets, offsets_schema)),
        "uri",
    )
    cols = [
        col("document")[name].alias(name)
        for name in layout.schema.names
        if name.lower() not in ("shard", "slot")
    ]
    return joined_df.select(
        *cols, "shard", (col("first_slot") + col("row")).alias("slot")
    )


def _blocks(
    shard: int, files: Sequence[ShardFile], outflow: np.ndarray
) -> list[list[_Block]]:
    """Map a shard's transfers onto its files, retained bytes first, and return each file's blocks."""
    targets = sorted(
        np.flatnonzero(outflow).tolist(), key=lambda target: target != shard
    )
    bounds = list(accumulate(outflow[targets].tolist(), initial=0))
    return [
        [
            _Block(max(low - start, 0), target)
            for target, low, high in zip(targets, bounds, bounds[1:])
            if low < start + file.size and high > start
        ]
        for file, start in zip(
            files, accumulate((file.size for file in files), initial=0)
        )
    ]


def _rewrite_files(
    spark: SparkSession, schema: StructType, plan: dict[str, list[_Block]], folder: str
) -> list[tuple[int, ShardFile]]:
    """Rewrite the files in ``plan``, partitioned by target shard, and return the new ``(shard, file)`` pairs."""
    split_rows = _find_split_rows(spark, schema, plan)
    plan_rows = [
        {
            "uri": uri,
            "cuts": split_rows.get(uri, []),
            "shards": [block.shard for block in blocks],
        }
        for uri, blocks in plan.items()
    ]
    plan_schema = pa.schema(
        {
            "uri": pa.string(),
            "cuts": pa.list_(pa.int64()),
            "shards": pa.list_(pa.int32()),
        }
    )
    df = _read_files(spark, schema, list(plan))
    docs_df = lookup(
        _with_row_location(df),
        spark.createDataFrame(pa.Table.from_pylist(plan_rows, plan_schema)),
        "uri",
    )
    shard = get(
        "shards", F.size(F.filter("cuts", lambda split_row: split_row <= col("row")))
    )
    shard_col = get_unused_column_name("shard", df)
    docs_df.withColumn(shard_col, shard).select(
        "document.*", shard_col
    ).write.partitionBy(shard_col).parquet(folder)
    new_files = _measure_files(
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)
    )
    return [
        (int(file.uri.split("/")[-2].removeprefix(f"{shard_col}=")), file)
        for file in new_files
    ]


def _find_split_rows(
    spark: SparkSession, schema: StructType, plan: dict[str, list[_Block]]
) -> dict[str, list[int]]:
    """Return, per file, the starting row of each block after the first. Each transfer adds at most one split."""
    splits = [
        {"uri": uri, "position": block.position}
        for uri, blocks in plan.items()
        for block in blocks[1:]
    ]
    if not splits:
        return {}
    docs_df = _with_row_location(
        _read_files(spark, schema, sorted({split["uri"] for split in splits}))
    )
    run = expr(f"row div {_RUN_ROWS} AS run")
    with working_tables(spark) as materialize:
        sizes_df = materialize(
            docs_df.select(
                "uri", run, "row", document_size("document.text").alias("size")
            )
        )
        runs_df = sizes_df.groupBy("uri", "run").agg(F.sum("size").alias("size"))
        runs_df = runs_df.withColumn(
            "end", F.sum("size").over(Window.partitionBy("uri").orderBy("run"))
        )
        splits_df = runs_df.join(
            spark.createDataFrame(pa.Table.from_pylist(splits)), "uri"
        )
        splits_df = splits_df.filter("end - size <= position AND position < end")
        rows_df = sizes_df.join(
            materialize(
                splits_df.selectExpr("uri", "run", "position", "end - size AS start")
            ),
            ["uri", "run"],
        )
        end = col("start") + F.sum("size").over(
            Window.partitionBy("uri", "position").orderBy("row")
        )
        rows_df = rows_df.withColumn(
            "before", 2 * end - col("size") < 2 * col("position")
        )
        results = (
            rows_df.groupBy("uri", "position")
            .agg(F.min("row") + count_if("before"))
            .collect()
        )
    split_rows = defaultdict(list)
    for uri, _, row in sorted(results):
        split_rows[uri].append(row)
    return split_rows


def _read_files(
    spark: SparkSession, schema: StructType, uris: Sequence[str]
) -> DataFrame:
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*escaped_paths)
    )


def _with_row_location(df: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct, alongside its source file ``uri`` and ``row`` index."""
    metadata = df.metadataColumn("_metadata")
    document = struct(*(col(f"`{name}`") for name in df.columns))
    return df.select(
        metadata["row_index"].alias("row"),
        metadata["file_path"].alias("uri"),
        document.alias("document"),
    )


def _measure_files(df: DataFrame) -> list[ShardFile]:
    stats_df = (
        _with_row_location(df)
        .groupBy("uri")
        .agg(count("*"), F.sum(document_size("document.text")))
    )
    return sorted(ShardFile(*row) for row in stats_df.collect())
