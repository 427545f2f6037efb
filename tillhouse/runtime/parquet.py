"""Write Parquet timestamps in a format that supports predicate pushdown and data skipping."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from tillhouse.runtime.session import session_settings

_TIMESTAMP_MICROS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_overrides: dict[SparkSession, ExitStack] = {}


@contextmanager
def plain_timestamps(spark: SparkSession) -> Iterator[None]:
    """Temporarily write timestamps as ``TIMESTAMP_MICROS``. Spark's default, ``INT96``, is slower and lacks statistics.

    This can only be set on the session, not per writer. To support concurrent writes, the override is
    reference-counted: the first thread to enter applies it and the last to exit restores the previous value.
    """
    with _lock:
        if not _active_writers[spark]:
            _overrides[spark] = ExitStack()
            _overrides[spark].enter_context(
                session_settings(spark, _TIMESTAMP_MICROS_SETTINGS)
            )
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _overrides.pop(spark).close()
