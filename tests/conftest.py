"""Shared Spark session for the tests (local, small shuffle, scratch checkpoint folder)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

@pytest.fixture(scope="session")
def spark():
    from likewise.session import build_session

    session = build_session("local[4]", shuffle_partitions=4, app_name="likewise-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="likewise-test-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture
def tmp_folder():
    return tempfile.mkdtemp(prefix="likewise-test-", dir="/tmp")
