"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from civicspark.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="civicspark-tests-")
    session = build_session(
        "local[4]",
        "civicspark-tests",
        shuffle_partitions=4,
        extra={"civicspark.store.dir": os.path.join(work, "store"), "spark.driver.memory": "4g"},
    )
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()
