"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1; it has no
default. The session keeps a configured ``spark.checkpoint.dir``; only when none is set
does it get a fresh temporary one, as jobs need a checkpoint folder for their state.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from statmart.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="statmart-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_root(session):
        folder = tempfile.mkdtemp(prefix="statmart-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def workdir(spark) -> str:
    """A fresh folder under the session's checkpoint folder for one test."""
    root = checkpoint_root(spark).removeprefix("file:")
    return tempfile.mkdtemp(prefix="test-", dir=root if os.path.isdir(root) else None)
