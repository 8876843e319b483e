"""Shared fixtures for the Spark session and the test data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("hazecast tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # An unusual time zone and small Arrow batches expose code that assumes UTC or expects a
        # whole series in one batch.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    )
    # Start Spark outside the repository so that workers cannot import the package, as on a
    # cluster where it is not installed.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
