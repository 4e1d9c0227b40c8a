"""Replays replace the output of one bucket and receipt range, and nothing else."""

from __future__ import annotations

import datetime as dt
import json

from pointlake import schemas
from pointlake.plans import log
from tests.conftest import collect
from tests.test_plans import _plan

START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def _messages(spark, rows: list[tuple[int, int, str | None]]):
    """Made-up messages ``(id, day of receipt, line)``; without a line the payload is not JSON."""
    landed = [
        (i, "t", bytearray(json.dumps([{"mode": "line", "data": [line]}]).encode() if line else b"{"), START + day * DAY, 0, False, False)
        for i, day, line in rows
    ]
    return spark.createDataFrame(landed, schemas.MESSAGES)


def test_late_lines_are_chosen_before_copies_are_dropped(spark, data_dir):
    plan = _plan(log.late_points(spark, data_dir))
    assert plan.count("parseJson") == 1
    assert plan.rindex("Aggregate") < plan.index("> 3600000000")
