"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets (and
``odd``, small tables with NULLs, repeated rows and repeated keys) is read
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from sensorstream.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sensorstream-tests-")
    session = build_session(
        master="local[4]",
        app_name="sensorstream-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "shared")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="sensorstream-case-")
