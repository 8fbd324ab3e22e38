"""Shared fixtures: one local session for the suite and the test-data folders
named by TEST_DATA_DIR."""

import os
import tempfile

import pytest

from rankcast.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.default.parallelism": "4"}
    session = build_session("rankcast-tests", master="local[4]", shuffle_partitions=4, conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rankcast-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="rankcast-test-")
