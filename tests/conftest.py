"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from cinegrove.session import build_session
from tests import awkward, planted
from tests.folders import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Apia",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The smallest generated dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """A 10x larger dataset, for tests that need a long tail or high cardinality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small hand-written dataset in which nearly every row is an edge case."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    """The edge-case rows plus enough synthetic movies for trees to learn a known signal."""
    return write_tables(tmp_path_factory.mktemp("planted"), planted.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.TABLES, ())
    )
