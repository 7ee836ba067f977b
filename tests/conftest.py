"""Shared fixtures: one local Spark session and the folder of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from parlor.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app="parlor-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="parlor-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="parlor-test-")
