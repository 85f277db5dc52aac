"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedmart.session import HOT_KEY_ROWS, build_session, temporary_settings
from tests.awkward_tables import write_edge_case_tables
from tests.rows import write_raw_tables

FORCE_SKEW_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "5"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a shared local Spark session that retries each failed task once."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def crowded(spark: SparkSession) -> Iterator[SparkSession]:
    """Simulate large, skewed data by disabling auto-broadcast and lowering the hot key threshold."""
    with temporary_settings(spark, FORCE_SKEW_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables in three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory populated with edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory containing empty tables."""
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
