"""Values at the edge of their range, and plans that must not repeat the parsing."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pointlake import schemas
from pointlake.functions.lineproto import parse_line
from pointlake.functions.timeutil import floor_div
from pointlake.sources import read_messages

RECEIVED = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)


def _messages(spark, lines: list[str]):
    rows = [(i, "t", bytearray(json.dumps([{"mode": "line", "data": [x]}]).encode()), RECEIVED, 0, False, False) for i, x in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


def test_floor_division_covers_all_64_bit_values(spark):
    values = [-(2**63), -(2**63) + 1, -1001, -1000, -1, 0, 1, 999, 1000, 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    assert [r[0] for r in df.select(floor_div(F.col("v"), 1000)).collect()] == [v // 1000 for v in values]
