"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pixledger.session import build_session
from tests.hardships import under_strain
from tests.libraries import make_edge_case_library, make_empty_library, write_library


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    with under_strain(spark):
        yield spark


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path of a sample library with a few thousand files."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path of a sample library large enough to evaluate estimates and models."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_library(tmp_path_factory.mktemp("awkward"), make_edge_case_library())


@pytest.fixture(scope="session")
def blank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_library(tmp_path_factory.mktemp("blank"), make_empty_library())
