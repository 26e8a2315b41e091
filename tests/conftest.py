"""Shared fixtures: one local Spark session with a private store, and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ.setdefault("PYTHONPATH", ROOT)
if ROOT not in os.environ["PYTHONPATH"].split(os.pathsep):
    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ["PYTHONPATH"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="blockcast-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    from blockcast.session import build_session
    s = build_session("local[4]", "blockcast-tests", shuffle_partitions=4,
                      extra={"spark.blockcast.store": f"{scratch}/store"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
