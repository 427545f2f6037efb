"""A catalog of tables under one root directory, updated with a write-audit-publish pattern.

Overwriting a Parquet directory in place breaks its readers, and loses the data if the job then fails.
Instead, Spark writes every change to a new directory, and a small JSON release manifest lists the
directories that make up each table::

    <root>/releases/0000000007.json
    <root>/<table>/write_id=<id>/[<partition column>=<value>/]part-*.parquet

All changes in a release become visible atomically, and a job that stops before publishing has no effect.
This module never modifies or deletes stored files; ``superseded_folders`` lists what can be cleaned up.
Each root supports one writer job at a time, which may write different tables from multiple threads.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import lookup
from tillhouse.operators.layout import rebalance_by_columns
from tillhouse.runtime.filesystem import HadoopPath
from tillhouse.runtime.scratch import create_scratch_dir
from tillhouse.runtime.session import fits_broadcast
from tillhouse.sources.files import WriteResult, read_folders, write_folder
from tillhouse.sources.table import Partitioning, Table


class ConcurrentWriteError(Exception):
    """Raised when another writer has published a release since this catalog was opened."""


class Catalog:
    """A snapshot of the tables under a root directory, as of the latest release when it was opened.

    If ``root`` is omitted, tables are stored in a scratch directory for the lifetime of the application.
    ``after_write`` is called with each table after its new files are written, before they are published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        after_write: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.root = root or create_scratch_dir(spark)
        self._after_write = after_write
        self._in_release = False
        latest = HadoopPath(spark, f"{self.root}/releases").children()[-1:]
        self._number = int(latest[0].removesuffix(".json")) if latest else 0
        manifest = (
            json.loads(self._release_file(self._number).read_text()) if latest else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._progress: dict[str, int] = manifest.get("progress", {})

    def tables(self) -> list[Table]:
        """Return the stored tables, each with the schema and layout of its last write."""
        return [self._stored(name) for name in sorted(self._tables)]

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return table.name in self._tables

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions, returning an empty DataFrame if the table does not exist.

        The result is a snapshot that later releases do not affect.
        """
        folders = [
            path
            for path in self.paths(table)
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        return read_folders(
            self.spark,
            self._stored(table.name) if self.exists(table) else table,
            folders,
        )

    def read_or(self, table: Table, default_df: DataFrame) -> DataFrame:
        """Read the table, or return ``default_df`` if it does not exist."""
        return self.read(table) if self.exists(table) else default_df

    def paths(self, table: Table) -> list[str]:
        """Return the table's data directories, for use by external readers."""
        return [
            f"{self.root}/{folder}"
            for folder in self._tables.get(table.name, {}).get("folders", ())
        ]

    def progress(self, feed: str) -> int | None:
        """Return the last recorded offset for a feed, or ``None`` if there is none."""
        return self._progress.get(feed)

    def superseded_folders(self) -> list[str]:
        """List directories from replaced or failed writes. They can be deleted once no reader or writer uses them."""
        unreferenced = []
        for table in self.tables():
            active_paths = set(self.paths(table))
            for write_dir in (
                self._subfolders(f"{self.root}/{table.name}") - active_paths
            ):
                child_paths = self._subfolders(write_dir)
                unreferenced += (
                    [write_dir]
                    if child_paths.isdisjoint(active_paths)
                    else child_paths - active_paths
                )
        return sorted(unreferenced)

    @contextmanager
    def release(self) -> Iterator[None]:
        """Publish all changes made in the block atomically, or roll them back if it raises.

        Within the block, this catalog can read its own unpublished changes. A nested block joins the
        outer transaction, and a change made outside any block is published immediately.
        """
        if self._in_release:
            yield
            return
        previous_state = dict(self._tables), dict(self._progress)
        self._in_release = True
        try:
            yield
            if (self._tables, self._progress) != previous_state:
                self._publish()
        except BaseException:
            self._tables, self._progress = previous_state
            raise
        finally:
            self._in_release = False

    def create(self, *tables: Table) -> None:
        """Create each table as an empty table if it does not already exist."""
        with self.release():
            for table in tables:
                if not self.exists(table):
                    self._record(table, [])

    def replace(
        self, table: Table, df: DataFrame, reject: str | None = None
    ) -> WriteResult:
        """Overwrite the table with ``df``, quarantining rows that match the SQL condition ``reject``."""
        result = self._write(table, df, reject)
        self._record(table, result.folders)
        return result

    def append(
        self, table: Table, df: DataFrame, reject: str | None = None
    ) -> WriteResult:
        """Append rows. Only the new rows are validated; the caller must ensure their keys do not already exist."""
        result = self._write(table, df, reject)
        self._record(
            table, self.paths(table) + (result.folders if result.count else [])
        )
        return result

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._record(table, [])

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str],
        reject: str | None = None,
        *,
        append_rest: bool = False,
    ) -> WriteResult:
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched.

        Rows outside those partitions raise an error, or are appended to their own if ``append_rest`` is set.
        """
        if (
            self.paths(table)
            and self._stored(table.name).partitioning != table.partitioning
        ):
            raise ValueError(
                f"{table.name} is stored in other partitions; replace all of it, or use a new root"
            )
        result = self._write(table, df, reject)
        extra_partitions = set(map(_parse_partition_value, result.folders)).difference(
            partitions
        )
        if extra_partitions and not append_rest:
            raise ValueError(
                f"rows for {table.name} lie outside the replaced partitions: {sorted(extra_partitions)}"
            )
        retained_paths = [
            path
            for path in self.paths(table)
            if _parse_partition_value(path) not in partitions
        ]
        self._record(table, retained_paths + result.folders)
        return result

    def replace_rows(
        self, table: Table, key: str, old_df: DataFrame, new_df: DataFrame
    ) -> WriteResult:
        """Delete rows whose keys are in ``old_df`` and insert ``new_df``, rewriting only partitions with deletes.

        For a small delete from large partitions, retained rows skip the shuffle, as they are already partitioned.
        """
        affected_partitions = table.partitioning.values(old_df)
        partition_col = table.partitioning.column
        existing_df = self.read(table, affected_partitions)
        delete_keys_df = old_df.select(key)
        retained_df = table.partitioning.with_column(
            lookup(existing_df, delete_keys_df, key, "left_anti")
        )
        inserts_df = table.partitioning.with_column(table.conform(new_df))
        if fits_broadcast(delete_keys_df) and not fits_broadcast(existing_df):
            merged_df = retained_df.unionByName(
                rebalance_by_columns(inserts_df, partition_col)
            )
        else:
            merged_df = rebalance_by_columns(
                retained_df.unionByName(inserts_df), partition_col
            )
        return self.replace_partitions(
            table, merged_df, affected_partitions, append_rest=True
        )

    def merge(
        self,
        table: Table,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions a batch affects; ``merge_fn`` maps their existing rows to the new contents."""
        affected_partitions = table.partitioning.values(batch_df)
        if affected_partitions:
            self.replace_partitions(
                table,
                merge_fn(self.read(table, affected_partitions)),
                affected_partitions,
            )

    def compact(self, table: Table) -> None:
        """Compact each partition, or an unpartitioned table, that spans multiple write directories."""
        if table.partitioning:
            write_counts = Counter(map(_parse_partition_value, self.paths(table)))
            fragmented = {
                partition for partition, count in write_counts.items() if count > 1
            }
            if fragmented:
                df = table.partitioning.with_column(self.read(table, fragmented))
                self.replace_partitions(
                    table,
                    rebalance_by_columns(df, table.partitioning.column),
                    fragmented,
                )
        elif len(self.paths(table)) > 1:
            self.replace(table, rebalance_by_columns(self.read(table)))

    def record_progress(self, feed: str, offset: int) -> None:
        """Record a feed's processed offset. Call this in the same release that writes the feed's rows."""
        with self.release():
            self._progress[feed] = offset

    def _write(self, table: Table, df: DataFrame, reject: str | None) -> WriteResult:
        result = write_folder(
            table, df, f"{self.root}/{table.name}/write_id=w{uuid4().hex}", reject
        )
        if self._after_write:
            self._after_write(table)
        return result

    def _record(self, table: Table, paths: list[str]) -> None:
        with self.release():
            self._tables[table.name] = {
                "columns": table.types,
                "partitioning": table.partitioning and asdict(table.partitioning),
                "file_format": table.file_format,
                "sort_by": list(table.sort_by),
                "folders": [path.removeprefix(f"{self.root}/") for path in paths],
            }

    def _stored(self, name: str) -> Table:
        entry = self._tables[name]
        partitioning = entry["partitioning"] and Partitioning(**entry["partitioning"])
        layout = {"partitioning": partitioning, "sort_by": entry.get("sort_by", ())}
        return Table(name, entry["columns"], file_format=entry["file_format"], **layout)

    def _subfolders(self, folder: str) -> set[str]:
        return {
            f"{folder}/{name}" for name in HadoopPath(self.spark, folder).children()
        }

    def _publish(self) -> None:
        manifest_json = json.dumps(
            {"tables": self._tables, "progress": self._progress}, indent=1
        )
        try:
            self._release_file(self._number + 1).create_text(manifest_json)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has a newer release; open it again and repeat the job"
            ) from error
        self._number += 1

    def _release_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/releases/{version:010d}.json")


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
