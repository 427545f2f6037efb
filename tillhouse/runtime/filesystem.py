"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._hadoop("Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._system.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return sorted entry names, excluding hidden and marker files, or an empty list if the path is missing."""
        if not self._system.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as ``create_bytes``."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f"_draft-{uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self._path.toString())

    def create_temporary_child(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._hadoop("Path")(self._path, f"tillhouse-{uuid4().hex}")
        self._system.mkdirs(temp_dir)
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield a new, uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.create_temporary_child()
        try:
            yield temp_dir
        finally:
            self._system.delete(self._hadoop("Path")(temp_dir), True)
            self._system.cancelDeleteOnExit(self._hadoop("Path")(temp_dir))

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")
