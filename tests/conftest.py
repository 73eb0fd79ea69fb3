"""Shared fixtures for Spark sessions and test data."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starwright.operators.as_of import MAX_JOINED_VERSIONS_OPTION
from starwright.operators.ordered import MAX_WINDOW_ROWS_OPTION
from starwright.session import build_session
from starwright.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", options)


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session in an unusual time zone where even small inputs trigger skew handling."""
    session = spark.newSession()
    options = {
        MAX_WINDOW_ROWS_OPTION: "6",
        MAX_JOINED_VERSIONS_OPTION: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    for option, value in options.items():
        session.conf.set(option, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tables() -> Callable[[str], str]:
    """Return a function that maps a scale factor, such as `sf0.01`, to its test data folder."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / scale)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
