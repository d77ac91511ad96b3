"""Shared fixtures for the Spark session and the ledger test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerspark import Warehouse
from ledgerspark.operators.joins import BROADCAST_ROWS_SETTING, SKEW_ROWS_SETTING
from tests import awkward_books
from tests.support import settings, write_ledger_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Split skewed keys even in these small test tables.
        .config(SKEW_ROWS_SETTING, "0")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_books() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample books", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_books(tmp_path_factory) -> str:
    return write_ledger_dataset(
        tmp_path_factory.mktemp("odd"), awkward_books.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory) -> str:
    return write_ledger_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_books", "odd_books"])
def books(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the code paths used for large tables."""
    thresholds = {
        BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield
