"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tabwright.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # The tests run many tiny jobs, for which the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn384m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A time zone far from UTC exposes unintended date shifts.
        "spark.sql.session.timeZone": "Asia/Shanghai",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    """A dataset large enough to evaluate a trained network on a holdout set."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """The small dataset with edge-case rows added, shuffled and split across several files."""
    return odd_tables.write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    """A dataset that is empty except for the declared names and saved models."""
    return odd_tables.write_first_rows(small_dir, tmp_path_factory.mktemp("empty"), 0)
