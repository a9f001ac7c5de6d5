"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from skysift.session import session_builder
from tests import builders


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = (
        session_builder("skysift-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path of a dataset large enough to validate sketches and random sampling."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a directory of small tables filled with edge cases."""
    return builders.write_tables(
        builders.make_edge_case_tables(), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create the same tables with no rows, except for the training set, which encoders need."""
    tables = builders.make_edge_case_tables()
    empty_tables = {
        name: table if name == "training_set" else table[:0]
        for name, table in tables.items()
    }
    return builders.write_tables(empty_tables, tmp_path_factory.mktemp("empty"))
