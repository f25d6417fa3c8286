"""Test session: one local Spark session for the whole run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from farelens.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farelens-test-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh scratch folder per test."""
    return tempfile.mkdtemp(prefix="farelens-run-")
