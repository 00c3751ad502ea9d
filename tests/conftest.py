"""Shared Spark session and test-data locations for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest

from spanmetrics.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[*]",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
        extra_conf={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
