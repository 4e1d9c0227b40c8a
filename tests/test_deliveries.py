"""Silences and redeliveries against plain versions, over split logs, late rows and restarts."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pointlake import schemas
from pointlake.functions.timeutil import US_PER_HOUR
from pointlake.operators import deliveries
from pointlake.plans import streams
from pointlake.session import fresh_dir
from pointlake.streaming import jobs
from tests.conftest import collect, read_table, same_rows
from tests.test_jobs import _split_log
from tests.test_messages import _point_rows, world

START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def _pairs(rows: list[dict], stamped: Counter) -> list[tuple]:
    messages = {r["msg_id"]: r for r in rows}.values()
    found = []
    for m in messages:
        if m["dup"]:
            earlier = [(o["received_at"], o["msg_id"]) for o in messages if not o["dup"] and (o["topic"], o["payload"]) == (m["topic"], m["payload"])]
            best = max((e for e in earlier if e < (m["received_at"], m["msg_id"])), default=None)
            found.append((m["msg_id"], m["topic"], best and best[1], best and m["received_at"] - best[0], stamped[m["msg_id"]] if best else 0))
    return found


def test_redelivery_pairs(spark, world):
    # A row stamped with the receipt time comes from a line without a time.
    stamped = Counter(row[14] for row in _point_rows(world) if row[4] == row[13] * 1000)
    want = _pairs(read_table(world["dir"], "mqtt_messages"), stamped)
    same_rows(collect(streams.redelivery_pairs(spark, world["dir"])), want)

    target = fresh_dir(spark, "deliveries")
    source = _split_log(spark, world["dir"], 4, only={0, 1})
    jobs.deliveries_stream(spark, source, target, max_files_per_trigger=1)
    _split_log(spark, world["dir"], 4, only={2, 3}, folder=source)
    path = jobs.deliveries_stream(spark, source, target, max_files_per_trigger=1)
    same_rows(collect(deliveries.redelivery_pairs(jobs.read_deliveries(spark, path))), want)


def _landed(spark, rows: list[tuple]):
    """Made-up messages ``(id, topic, hours after the start, dup)`` with one reading without a time."""
    body = bytearray(json.dumps([{"mode": "line", "data": ["m a=1,b=2", "m a=1 5"]}]).encode())
    return spark.createDataFrame([(i, t, body, START + h * HOUR, 0, False, d) for i, t, h, d in rows], schemas.MESSAGES)


def test_the_last_original_before_a_redelivery_counts(spark):
    log = _landed(spark, [(1, "t", 0, False), (2, "t", 30, False), (9, "t", 80, True), (9, "t", 80, True), (3, "t", 80, False), (10, "t", 81, True),
                          (4, "u", 5, True), (5, "$SYS/t", 5, False), (6, "$SYS/t", 6, True), (7, "t", 82, False)])
    found = collect(deliveries.redelivery_pairs(deliveries.delivery_facts(log)))
    hour = US_PER_HOUR
    same_rows(found, [(9, "t", 3, 0, 2), (10, "t", 3, hour, 2), (4, "u", None, None, 0), (6, "$SYS/t", 5, hour, 0)])


def test_a_silence_shows_while_it_lasts_and_late_messages_correct_it(spark, tmp_path):
    source, target = str(tmp_path / "log"), str(tmp_path / "out")

    def after(rows: list[tuple]) -> set[tuple]:
        _landed(spark, rows).write.mode("append").parquet(source)
        path = jobs.heard_topics_stream(spark, source, target, gap_us=24 * US_PER_HOUR)
        silences = collect(deliveries.topic_silences(jobs.read_keyed(spark, path, jobs.HEARD_SPANS), 24 * US_PER_HOUR))
        start = int(START.timestamp()) * 1_000_000
        return {(t, (a - start) // US_PER_HOUR, b and (b - start) // US_PER_HOUR) for t, a, b in silences}

    assert after([(1, "a", 0, False), (2, "b", 24, False)]) == set()
    assert after([(3, "b", 60, False)]) == {("a", 0, None), ("b", 24, 60)}
    assert after([(4, "a", 100, False), (5, "b", 40, False)]) == {("a", 0, 100), ("b", 60, None)}
    assert after([(6, "a", 30, False), (6, "a", 30, False)]) == {("a", 0, 30), ("a", 30, 100), ("b", 60, None)}
