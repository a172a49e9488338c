"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="carepulse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("carepulse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
