"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import tempfile

import pytest

from reviewlens.session import CHECKPOINT_CONF, build_session

@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="reviewlens-tests", shuffle_partitions=8)
    if not session.conf.get(CHECKPOINT_CONF, None):
        session.conf.set(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="reviewlens-tests-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="reviewlens-case-")
