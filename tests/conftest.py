import os
from pathlib import Path

import pytest

from marketloom import build_session
from tests.tables import LARGE_TABLE_SETTINGS, generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests that check scan volume read their metrics from the event log.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerStageSubmitted,SparkListenerJobStart",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "300",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    for name, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_TABLE_SETTINGS:
        spark.conf.unset(name)


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), files=3, **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def staged(tmp_path):
    """Return a function that writes rows to a data directory. Repeated calls append files to the same tables."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
