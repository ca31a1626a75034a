"""Shared fixtures: a local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

from wattgrid.session import local_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="4", shuffle_partitions=8, app="wattgrid-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wattgrid-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root_dir():
    return data_root()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
