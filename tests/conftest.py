"""Shared Spark session for the tests, with its own checkpoint folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from loadcast.session import build_session

    scratch = tempfile.mkdtemp(prefix="loadcast-tests-")
    session = build_session("local[*]", 8, "loadcast-tests",
                            {"spark.driver.memory": "8g", "spark.checkpoint.dir": f"{scratch}/checkpoints",
                             "spark.local.dir": f"{scratch}/local"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="loadcast-case-")
