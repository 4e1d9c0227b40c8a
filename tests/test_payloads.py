"""Payloads that hold good lines only are recognized at once, and nothing else is taken for one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pointlake.functions import payloads
from pointlake.operators.messages import analyze_messages

GOOD = '[{"mode":"line","data":["m v=1"]}]'
ALL_GOOD = [
    GOOD,
    ' [ {"data": ["# note", "m,b=1,a=2 v=1,w=\\"x y\\" 5", ""], "seq": 7, "mode": "line"} ,\n' + GOOD[1:],
    '[{"mode":"line","data":[5],"data":["m v=1\\nm v=2"]}]',
]
# Payloads made up for this test: broken, or to be judged envelope by envelope.
OTHERS = [
    GOOD + "]", GOOD + "," + GOOD, GOOD + "]}", GOOD + '],"lists":[' + GOOD, GOOD + " x", GOOD[:-1], GOOD[:-1] + ",]", GOOD.replace('"', "'"),
    "[]", "{}", '""', "", "null", GOOD[1:-1], f"[{GOOD}]", GOOD[:-1] + ",null]", GOOD[:-1] + ",5]", GOOD[:-1] + ',{"mode":"line","data":[]}]',
    '[{"mode":"line","data":["m v=1"],"data":5}]', '[{"mode":"line","data":["m v=1"],"mode":null}]', '[{"mode":"line","data":["m v=1",null]}]',
    '[{"mode":"line","data":["m v=1",{"m v":1}]}]', '[{"mode":"line","data":["m v=1",[\n"m v=1"\n]]}]', '[{"mode":"line","data":["m v=1",7]}]',
    '[{"mode":"line","data":"m v=1"}]', '[{"Mode":"line","data":["m v=1"]}]', '[{"mode":"line","data":["m v=1"],"x":NaN}]', '[{"mode":"line","data":["m v"]}]',
    '[{"mode":"line","data":["m v=1"],"x":' + "9" * 1200 + "}]",
]


def test_only_payloads_of_good_lines_are_recognized_at_once(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(ALL_GOOD + OTHERS)], "i int, t string").withColumn("h", F.xxhash64("t"))
    read = texts.withColumn("r", payloads.typed_parse(F.col("t"), F.col("h")))
    plain = read.withColumn("p", payloads.plain_envelopes(F.col("r"), F.col("h")))
    assert {r.i for r in plain.select("i", "p").collect() if r.p is not None} == set(range(len(ALL_GOOD)))


def test_both_ways_to_judge_a_payload_agree(spark):
    received = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(i, received, bytearray(t.encode())) for i, t in enumerate(ALL_GOOD + OTHERS)]
    messages = spark.createDataFrame(rows, "msg_id long, received_at timestamp, payload binary")
    quick, full = (
        analyze_messages(messages, parsed).withColumn("envs", F.transform("envs", lambda e: F.struct(*[e[c] for c in ("env_idx", "kind", "mode", "n_data", "batch", "verdict")])))
        for parsed in (False, True)
    )
    assert sorted(map(repr, quick.collect())) == sorted(map(repr, full.collect()))
