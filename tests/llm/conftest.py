"""Fixture for a dataset with enough labelled examples to learn rare words."""

import os

import pytest


@pytest.fixture(scope="session")
def largest_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
