"""Shared fixtures: one Spark session for all tests, config overrides and the test data directory."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from orderlake.session import build_session, override_conf
from orderlake.sources.lake import Lake
from tests.support import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    shared_dir = tmp_path_factory.mktemp("shared")
    session = build_session(
        "orderlake tests",
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(shared_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with override_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def few_tasks(spark) -> Iterator[None]:
    """Use fewer shuffle partitions, since opening a state store for each task is slow."""
    with override_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def any_size(spark, request) -> Iterator[None]:
    with override_conf(spark, LARGE_DATA_CONF if request.param == "split keys" else {}):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
