"""Write table data to a new directory, validate it, and read it back."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillhouse.runtime.filesystem import HadoopPath
from tillhouse.runtime.parquet import plain_timestamps
from tillhouse.sources.formats import FORMATS
from tillhouse.sources.table import Partitioning, Table

# Rejected rows are stored intact in this struct column and routed to the null partition of the same write.
_REJECTED_COLUMN = "rejected_row"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINGLE_PARTITION = Partitioning("rows", "'accepted'")


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: the directories holding its ``count`` accepted rows, and its rejected rows."""

    spark: SparkSession
    table: Table
    folders: list[str]
    count: int
    rejected: DataFrame
    rejected_count: int

    def read(self) -> DataFrame:
        """Read the accepted rows back from the written files."""
        return read_folders(self.spark, self.table, self.folders)


def write_folder(
    table: Table, df: DataFrame, folder: str, reject: str | None = None
) -> WriteResult:
    """Write ``df`` to a new directory, and raise ``ConstraintViolation`` if it violates a table constraint.

    Rows matching the SQL condition ``reject`` are instead quarantined with all their columns. Routing,
    counting and row-level checks run in the same pass as the write, so nothing is cached or recomputed.
    """
    spark = df.sparkSession
    partitioning = table.partitioning or (_SINGLE_PARTITION if reject else None)
    is_accepted = f"{_REJECTED_COLUMN} IS NULL" if reject else "true"
    is_valid = " AND ".join(f"({rule})" for rule in table.row_rules.values()) or "true"
    metrics = {
        "count": is_accepted,
        "rejected": f"NOT {is_accepted}",
        "broken": f"{is_accepted} AND NOT ({is_valid})",
    }
    observation = Observation()
    output_df = _prepare_for_write(table, df, partitioning, reject).observe(
        observation,
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in metrics.items()
        ),
    )
    if table.sort_by:
        # The writer already sorts by the partition column, so extra sort keys add little cost.
        output_df = output_df.sortWithinPartitions(
            *([partitioning.column] if partitioning else []), *table.sort_by
        )
    options = FORMATS[table.file_format].write_options
    with plain_timestamps(spark):
        output_df.write.save(
            folder,
            table.file_format,
            partitionBy=partitioning and partitioning.column,
            **options,
        )

    counts = observation.get
    paths = (
        [f"{folder}/{name}" for name in HadoopPath(spark, folder).children()]
        if partitioning
        else [folder]
    )
    reject_paths = [path for path in paths if reject and path.endswith(_NULL_PARTITION)]
    data_paths = [path for path in paths if path not in reject_paths]
    result = WriteResult(
        spark,
        table,
        data_paths,
        counts["count"],
        _read_rejected(df, reject_paths),
        counts["rejected"],
    )
    if counts["broken"]:
        table.verify(result.read())
    elif table.unique and result.count > 1:
        table.verify_keys(result.read())
    return result


def read_folders(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Read directories produced by ``write_folder``. The writes must share a parent directory."""
    if not folders:
        return table.empty(spark)
    options = FORMATS[table.file_format].read_options
    reader = (
        spark.read.format(table.file_format).schema(table.schema).options(**options)
    )
    if table.partitioning and not table.partitioning.expression:
        base_path = folders[0].rsplit("/", 2)[0]
        return reader.load(list(folders), basePath=base_path).select(*table.columns)
    return reader.load(list(folders))


def _prepare_for_write(
    table: Table, df: DataFrame, partitioning: Partitioning | None, reject: str | None
) -> DataFrame:
    """Conform ``df`` to the table schema, adding the partition and rejected-row columns where needed."""
    if partitioning is None:
        return table.conform(df)
    if reject is None:
        return partitioning.with_column(table.conform(df))
    tagged_df = table.conform(
        df.selectExpr("*", f"IF({reject}, struct(*), NULL) AS {_REJECTED_COLUMN}"),
        _REJECTED_COLUMN,
    )
    return partitioning.with_column(tagged_df, where=f"{_REJECTED_COLUMN} IS NULL")


def _read_rejected(source_df: DataFrame, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return source_df.limit(0)
    reader = source_df.sparkSession.read.schema(
        f"{_REJECTED_COLUMN} {source_df.schema.simpleString()}"
    )
    return reader.parquet(*folders).select(f"{_REJECTED_COLUMN}.*")
