"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from vendra.session import build_session
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[*]", "vendra-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch / "checkpoint"),
    })
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("vendra.output.dir", str(scratch / "output"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_dir("sf0.001")
