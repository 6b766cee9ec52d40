"""Shared fixtures: one local Spark session and the sample-table folders."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import timezone

import pytest

from paylens.session import get_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="paylens-test-")
    session = get_session("local[*]", "paylens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sample tables at sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def normalize(value):
    """A value in a form both engines agree on: dates as text, floats rounded."""
    if value is None:
        return None
    if hasattr(value, "hour"):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, 6)
    if hasattr(value, "item"):
        return normalize(value.item())
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in records)


def assert_same_rows(spark_rows, other_rows, columns):
    left, right = rows_of(spark_rows), rows_of(other_rows)
    missing, extra = right - left, left - right
    assert not missing and not extra, (
        f"columns {columns}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
