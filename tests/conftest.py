"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from registrum.session import build_session, overridden
from tests.support import SKEW_SPLIT_CONF, write_export
from tests.untidy_data import generate_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # Some tests read stage metrics, and Spark evicts stages in an unpredictable order.
            "spark.ui.retainedStages": "100000",
            "spark.sql.ui.retainedExecutions": "20",
            # Far from UTC and with DST, to expose any use of timezone-aware timestamps.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def splitting(spark):
    """Yield the session configured to plan small inputs as if they were large, skewed tables."""
    with overridden(spark, SKEW_SPLIT_CONF):
        yield spark


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("untidy"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def export(tmp_path_factory):
    """Return a factory that writes a data directory from lists of partial rows."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
