"""SparkSession creation, configuration and execution helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_HASH_JOIN_LIMIT_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"

# Job results do not depend on these settings. The time zone only affects timestamp display and ad hoc SQL.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    _HASH_JOIN_LIMIT_SETTING: "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Broadcast threshold for lookups, in bytes. Defaults to spark.sql.autoBroadcastJoinThreshold with a 1 MiB floor,
# so disabling automatic broadcast joins does not shuffle all sales just to join a small table such as stores.
BROADCAST_LIMIT_SETTING = "spark.tillhouse.broadcastBytes"
_ALWAYS_SMALL_BYTES = 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If omitted, ``master`` comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins over sort-merge joins when one side's partitions are small enough.

    A threshold already set on the session takes precedence.
    """
    key = _HASH_JOIN_LIMIT_SETTING
    return session_settings(
        spark, {key: spark.conf.get(key, RECOMMENDED_SETTINGS[key])}
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small ones do not leave the cluster idle.

    Waits for all steps to finish, then returns their results or raises the first exception in submission order.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df``, derived from file sizes, is within the broadcast threshold."""
    spark = df.sparkSession
    threshold = spark.conf.get(BROADCAST_LIMIT_SETTING, None)
    if threshold is None:
        threshold = max(
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(),
            _ALWAYS_SMALL_BYTES,
        )
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= int(
        threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
