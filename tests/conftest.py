"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from orderline.session import build_session, changed_settings
from orderline.sources.tables import TableFolder
from tests.support import datasets
from tests.support.executions import UNUSED_EVENTS
from tests.support.scale import paths_of_large_tables


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow one retry per task so that tests can inject task failures.
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNUSED_EVENTS),
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path):
    """Return an empty `TableFolder` in a temporary directory."""
    return TableFolder(spark, str(tmp_path / "tables"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_at_scale(spark):
    """Force small tables through the code paths used for large tables."""
    with paths_of_large_tables(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the medium-sized sample tables."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the directory of the sample tables large enough to test models and estimates."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables: nulls, NaN, ties, duplicates, unusual text."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every table exists but is empty."""
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})
