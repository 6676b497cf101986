"""Shared fixtures for the Spark session and sample estates."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

# These options speed up the many small jobs that the tests plan.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps use the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_estate():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


def pytest_addoption(parser):
    parser.addoption(
        "--estates",
        default="sf0.01",
        help="comma-separated sample estates below TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "estate" in metafunc.fixturenames:
        metafunc.parametrize(
            "estate",
            metafunc.config.getoption("estates").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def estate(request):
    """Return the directory of a sample estate used to compare full query results."""
    return str(Path(os.environ["TEST_DATA_DIR"], request.param))
