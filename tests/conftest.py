"""Shared Spark session for the test suite.

The suite runs on a small local session.  Jobs stage files below
``spark.checkpoint.dir``; when the environment does not name one, the tests
give the session a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from brickyard.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("brickyard-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df, order=None):
    """Collected rows as plain tuples, sorted for order-free comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t)) if order is None else out
