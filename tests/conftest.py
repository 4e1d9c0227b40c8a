"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pointlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


SCALES = os.environ.get("POINTLAKE_TEST_SCALES", "odd,sf0.001").split(",")


@pytest.fixture(scope="session", params=SCALES)
def data_dir(request) -> str:
    """A table folder: by default the odd rows and the smallest scale."""
    return os.path.join(data_root(), request.param)


def read_table(data_dir: str, name: str) -> list[dict]:
    """A table as Python rows, timestamps as epoch microseconds."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    rows = table.to_pylist()
    for field in table.schema:
        if str(field.type).startswith("timestamp"):
            col = table.column(field.name).cast("int64").to_pylist()
            for r, v in zip(rows, col):
                r[field.name] = v
    return rows


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def collect(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    """Rows of ``df`` as tuples of plain values; timestamps become epoch microseconds."""
    cols = columns or df.columns
    exprs = [
        F.unix_micros(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c)
        for c in cols
    ]
    return [tuple(_plain(v) for v in row) for row in df.select(*exprs).collect()]


def same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Compare two multisets of rows, with a readable difference on failure."""
    a, e = sorted(actual, key=repr), sorted(expected, key=repr)
    if a != e:
        from collections import Counter

        ca, ce = Counter(map(repr, actual)), Counter(map(repr, expected))
        extra = list((ca - ce).elements())[:5]
        missing = list((ce - ca).elements())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected\nunexpected: {extra}\nmissing: {missing}"
        )
