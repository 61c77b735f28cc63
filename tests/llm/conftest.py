"""A local session for the text operators; rows are built by the tests."""

from __future__ import annotations

import tempfile

import pytest

from millstat.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="text-tests", shuffle_partitions=4, extra={"spark.driver.memory": "4g"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millstat-text-"))
    session.sparkContext.setLogLevel("ERROR")
    return session
