from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tillhouse.runtime.parquet import plain_timestamps
from tillhouse.runtime.scratch import materialize, get_shared_dir
from tillhouse.runtime.session import run_concurrently, session_settings


def mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_dir_must_be_configured_on_cluster():
    assert (
        get_shared_dir(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files
    assert all(get_shared_dir(spark).removeprefix("file:") in file for file in files)


def test_session_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "1"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == ("8", None)


def test_timestamp_setting_is_restored_only_after_last_writer_exits(spark):
    conf_key = "spark.sql.parquet.outputTimestampType"
    with session_settings(spark, {conf_key: "INT96"}), ExitStack() as first_writer:
        first_writer.enter_context(plain_timestamps(spark))
        with plain_timestamps(spark):
            first_writer.close()
            assert spark.conf.get(conf_key) == "TIMESTAMP_MICROS"
        assert spark.conf.get(conf_key) == "INT96"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
