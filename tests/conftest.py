"""Shared session and small inputs for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from golden_rooms import ROOM_A, ROOM_B

from climate_spark.session import build_session


@pytest.fixture(scope="session")
def spark():
    d = tempfile.mkdtemp(prefix="climate-tests-")
    yield build_session("local[4]", **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": d})


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture(scope="session")
def golden_dir():
    d = tempfile.mkdtemp(prefix="climate-golden-")
    with open(os.path.join(d, "room a_data.csv"), "w", encoding="utf-8") as f:
        f.write(ROOM_A)
    with open(os.path.join(d, "room_b.csv"), "w", encoding="utf-8") as f:
        f.write(ROOM_B)
    return d
