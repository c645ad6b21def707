"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from resalytics.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tables that jobs maintain, and checkpoints, go to a folder of this test run.
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = local_session(
        cores=4,
        shuffle_partitions=4,
        app="resalytics-tests",
        conf={"spark.sql.warehouse.dir": str(warehouse), "spark.checkpoint.dir": str(warehouse / "_checkpoints")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-rows tables next to the scale folders")
    return str(path)


@pytest.fixture
def scratch(tmp_path: Path) -> str:
    return str(tmp_path)
