"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward import generate_edge_case_rows
from tests.support import DataFolder, get_physical_plan
from tillhouse.runtime.session import (
    BROADCAST_LIMIT_SETTING,
    build_session,
    session_settings,
)
from tillhouse.sources.extracts import ALL_EXTRACTS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A large, fractional-hour UTC offset exposes any dependence on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.log.level": "ERROR",
        # The remaining settings are tuned for many small queries, where planning and setup outweigh execution.
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins and AQE shuffle partition coalescing."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Return a list that captures the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor, such as ``sf0.01``, to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def mixed(tmp_path_factory, sample_dir):
    """Combine the smallest sample tables with the edge-case rows. Tests must not modify this shared dataset."""
    data_folder = DataFolder(tmp_path_factory.mktemp("mixed")).add(
        **generate_edge_case_rows()
    )
    for table in ALL_EXTRACTS:
        data_folder.add_file(
            table.name, pq.read_table(f"{sample_dir('sf0.001')}/{table.name}.parquet")
        )
    return data_folder


@pytest.fixture(params=["awkward", "large"])
def folder(request, mixed, sample_dir):
    """Parametrize over two dataset paths: one with edge cases, and one too large for sketches to stay exact."""
    return mixed.path if request.param == "awkward" else sample_dir("sf0.1")


@pytest.fixture
def data(tmp_path):
    """Return a ``DataFolder`` in which all tables are empty."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def root(tmp_path):
    """Return a temporary root path for output tables."""
    return str(tmp_path / "stored")
