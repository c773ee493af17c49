"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("headway-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoint))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"
