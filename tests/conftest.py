import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from gleanery.operators.ordered import MIN_SLICE_ROWS_KEY
from gleanery.session import build_session, temporary_settings

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="tables to run the queries on: awkward, empty, or folders in TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        # Skipping checksum files halves the time spent on the many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    os.environ.setdefault("JAVA_TOOL_OPTIONS", FAST_STARTUP_JVM_OPTIONS)
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def tiny_slices(configure):
    """Lower the minimum slice size so that keys with only a few rows count as hot keys."""
    configure({MIN_SLICE_ROWS_KEY: "3"})
