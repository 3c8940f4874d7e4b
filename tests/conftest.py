"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from civiclens.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="civiclens-tests-")
    session = build_session("local[*]", 8, "civiclens-tests", checkpoint_dir=ckpt,
                            warehouse_dir=tempfile.mkdtemp(prefix="civiclens-tables-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
