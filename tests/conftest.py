"""Shared fixtures: one local Spark session and the folders of test tables.

Tests that read the sample tables take their parent folder from the
``TEST_DATA_DIR`` environment variable (it holds sf0.001, sf0.01, sf0.1 and
odd); without it those tests are skipped.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="zonal-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("zonal-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="zonal-test-run-")
