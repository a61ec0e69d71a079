"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("clickflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder of the sf0.01 tables."""
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    """Folder of the small tables with nulls, repeated rows and repeated keys."""
    d = os.path.join(data_dir(), "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return d


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)
