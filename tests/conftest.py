"""Shared Spark session and data directory fixtures."""

import pytest

from deskgauge.session import build_session
from tests.records import DataFolder, generate_dirty_records

# On tiny inputs the JVM's optimising compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--thorough", action="store_true", help="also run the tests marked thorough"
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("--thorough"):
        deselected = [item for item in items if item.get_closest_marker("thorough")]
        config.hook.pytest_deselected(items=deselected)
        items[:] = [item for item in items if item not in deselected]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session with a large UTC offset to expose time zone bugs."""
    session = build_session(
        "deskgauge-tests",
        {
            "spark.master": "local[8]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "10000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    """Return a data folder whose tables are all empty."""
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    """Return an output path for a job's tables."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory):
    """Return a small data folder with key collisions, missing data and malformed values."""
    return DataFolder(spark, tmp_path_factory.mktemp("messy")).deliver(
        *generate_dirty_records()
    )
