"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from assayer.runtime import BROADCAST_SETTING, SHARED_DIR_SETTING, SMALL_DATA_SETTING
from assayer.sources.workspace import Workspace
from tests.odd_tables import write_edge_case_tables
from tests.support import connect_duckdb, get_sample_dir, settings

# Config overrides that run tiny test inputs through the small-data, broadcast and shuffle code paths.
SCALES = {
    "small": {},
    "broadcast": {SMALL_DATA_SETTING: 0},
    "shuffled": {SMALL_DATA_SETTING: 0, BROADCAST_SETTING: 0},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Recovery tests monitor each task through the status tracker and inject stage failures.
        .config("spark.ui.liveUpdate.period", "0")
        .config("spark.stage.maxConsecutiveAttempts", "20")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(SHARED_DIR_SETTING, str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


@pytest.fixture(params=SCALES)
def every_scale(request, spark):
    """Run a test once for each strategy for joining per-key values to their rows."""
    with settings(spark, SCALES[request.param]):
        yield request.param


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a data directory containing the smallest sample tables, each with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(get_sample_dir("sf0.001"), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    with connect_duckdb(odd_dir) as connection:
        yield connection
