"""Shared fixtures: the Spark session and the input data folders for the jobs."""

import os
from contextlib import ExitStack, chdir
from pathlib import Path

import pytest

from hopweave.session import build_session, session_setting
from hopweave.storage import Location
from tests.support.tables import make_edge_case_tables, read_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session started outside the source tree, so that tasks cannot import the library."""
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Use four cores and retry a failed task once.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.hadoop.fs.viewfs.mounttable.tests.link./mounted": work_dir.parent.as_uri(),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(work_dir):
        session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the generated sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    return read_tables(sample_dir)


@pytest.fixture(scope="session")
def odd():
    """Small edge-case tables with nulls, duplicates and malformed values."""
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture(scope="session")
def empty_dir(odd, tmp_path_factory) -> str:
    """Path to a data folder in which every table except ``model_weights`` is empty."""
    tables = {
        name: rows if name == "model_weights" else [] for name, rows in odd.items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["odd", "sample"])
def data(request):
    """The folder path and table rows, parametrized over the edge-case and sample datasets."""
    return request.getfixturevalue(f"{request.param}_dir"), request.getfixturevalue(
        request.param
    )


@pytest.fixture
def setting(spark):
    """A function that overrides a Spark config value for the rest of the test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_setting(spark, name, value)
        )


@pytest.fixture
def output(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def mounted(spark, tmp_path) -> Location:
    """``tmp_path`` as a ViewFS URI that resolves only through the session's mount table."""
    return Location(spark, f"viewfs://tests/mounted/{tmp_path.name}")
