"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martflow.operators.skew import MAX_GROUP_ROWS
from martflow.session import get_session
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import add_source_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the smallest sample of the source tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the directory containing a sample large enough to measure estimation accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Create a directory of source tables containing only the hand-written edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    for source, rows in EDGE_CASE_ROWS:
        add_source_file(data_dir, source, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def mixed_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Create a directory of source tables combining the smallest sample and the edge-case rows."""
    data_dir = tmp_path_factory.mktemp("mixed")
    for source, rows in EDGE_CASE_ROWS:
        add_source_file(data_dir, source, pq.read_table(source.path(sample_dir)))
        add_source_file(data_dir, source, rows)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_groups(configure):
    """Lower the skew threshold so that any key with more than five rows is a hot key."""
    configure(
        {MAX_GROUP_ROWS: "5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
