"""Ingestion jobs, streams and sketches: routing, merging, replays, stream
equals batch (also across restarts and split inputs), estimates within their
stated error, and the export round trip."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointlake.operators import store as S
from pointlake.plans import log, store, streams
from pointlake.session import fresh_dir
from pointlake.sources import read_stored_points, table_path
from pointlake.streaming import jobs
from tests import brute
from tests.conftest import collect, read_table, same_rows
from tests.test_messages import _point_rows, world

KEY = ["org", "bucket", "series_key", "time_ns", "field"]


def test_invalid_filter_raises(spark, data_dir):
    for bad in ["", "a/#/b", "a+/b", "#x"]:
        with pytest.raises(ValueError):
            log.filter_topic(spark, data_dir, bad)


def test_latest_points_is_idempotent(spark, data_dir):
    current = store.latest_points(spark, data_dir)
    again = S.latest_points(current.withColumn("write_seq", current["write_seq"]))
    same_rows(collect(again), collect(current))
    assert len(collect(current)) == len({r[:2] + r[3:6] for r in collect(current)})


def _split_log(spark, data_dir: str, parts: int, only=None, folder: str | None = None) -> str:
    """Write the log as several files so that copies of a message land in different ones.

    ``only`` limits which of the ``parts`` files are written, so a test can
    land the log in several steps into the same ``folder``.
    """
    table = pq.read_table(table_path(data_dir, "mqtt_messages"))
    if folder is None:
        folder = fresh_dir(spark, "split-log")
        os.makedirs(folder)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    for k in range(parts):
        if only is not None and k not in only:
            continue
        pick = order[k::parts]
        pq.write_table(table.take(pa.array(pick)), os.path.join(folder, f"part-{k:03d}.parquet"))
    return folder


def test_stream_resumes_as_the_log_grows(spark, world):
    from pointlake.sources import sinks

    source = _split_log(spark, world["dir"], 4, only={0, 1})
    target = fresh_dir(spark, "stream-grow")
    paths = jobs.ingest_stream(spark, source, target, max_files_per_trigger=1)
    partial = collect(sinks.read_points(spark, paths["points"]))
    assert 0 < len(partial) < len(_point_rows(world))
    _split_log(spark, world["dir"], 4, only={2, 3}, folder=source)
    jobs.ingest_stream(spark, source, target, max_files_per_trigger=1)
    same_rows(collect(sinks.read_points(spark, paths["points"])), _point_rows(world))
    receipts = collect(spark.read.parquet(paths["receipts"]))
    same_rows(receipts, [(m, r["received_at"], r["topic"]) for m, r in world["msgs"].items()
                         if brute.topic_matches(r["topic"], "#")])


def test_stream_equals_batch_across_batches_and_restarts(spark, world):
    source = _split_log(spark, world["dir"], 4)
    target = fresh_dir(spark, "stream-test")
    paths = jobs.ingest_stream(spark, source, target, max_files_per_trigger=1)
    from pointlake.sources import sinks

    first = collect(sinks.read_points(spark, paths["points"]))
    same_rows(first, _point_rows(world))
    jobs.ingest_stream(spark, source, target, max_files_per_trigger=1)
    same_rows(collect(sinks.read_points(spark, paths["points"])), first)
    rejects = collect(sinks.read_rejects(spark, paths["rejects"]))
    want = [r for r in collect(log.reject_messages(spark, world["dir"])) if brute.topic_matches(r[1], "#")]
    same_rows(rejects, want)


def test_stream_dedupe_and_counts(spark, world):
    source = _split_log(spark, world["dir"], 3)
    target = fresh_dir(spark, "stream-dedupe")
    path = jobs.dedupe_stream(spark, source, target, max_files_per_trigger=1)
    got = collect(spark.read.parquet(path))
    same_rows(got, collect(log.dedupe_messages(spark, world["dir"])))

    hourly = jobs.topic_hourly_counts_stream(spark, source, fresh_dir(spark, "hourly"), max_files_per_trigger=1)
    agg = defaultdict(lambda: [0, 0, 0])
    for m, a in world["an"].items():
        r = world["msgs"][m]
        s = agg[(r["topic"], r["received_at"] // 3_600_000_000 * 3_600_000_000)]
        s[0] += 1
        s[1] += a.reason is not None
        s[2] += sum(len(e.items) for e in a.envelopes[: a.n_kept])
    got = collect(jobs.read_keyed(spark, hourly, jobs.HOURLY_COUNTS), ["topic", "hour", "n_messages", "n_rejected", "n_points"])
    same_rows(got, [(*k, *v) for k, v in agg.items()])


def test_stream_reject_alerts_and_latest(spark, world):
    windows = defaultdict(list)
    for m, a in world["an"].items():
        if a.reason:
            r = world["msgs"][m]
            windows[(r["topic"], r["received_at"] // 300_000_000 * 300_000_000)].append(a.reason)
    want = []
    for k, reasons in windows.items():
        if len(reasons) >= 3:
            top = min(Counter(reasons).items(), key=lambda kv: (-kv[1], kv[0]))[0]
            want.append((*k, len(reasons), top))
    same_rows(collect(streams.stream_reject_alerts(spark, world["dir"])), want)

    latest = {}
    for row in _point_rows(world):
        key = (row[0], row[1], row[3], row[6])
        order = (row[4], row[13], row[14], row[15], row[16])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, (*key, row[4], *row[7:13], row[14]))
    same_rows(collect(streams.stream_latest_values(spark, world["dir"])), [v[1] for v in latest.values()])


def _exact_rank_ok(values, q, reported):
    v = sorted(values)
    n = len(v)
    lo = min(max(int((q - 0.01) * n // 1), 1), n)
    hi = min(max(-(-(q + 0.01) * n // 1), 1), n)
    return v[int(lo) - 1] <= reported <= v[int(hi) - 1]


def test_sketches_within_error(spark, world):
    rows = collect(store.load_store_export(spark, world["dir"]))
    exact = defaultdict(set)
    for r in rows:
        exact[(r[1], r[2], r[3])].add(r[4])
    for org, bucket, meas, est in collect(store.approx_series_cardinality(spark, world["dir"])):
        n = len(exact[(org, bucket, meas)])
        assert abs(est - n) <= 0.05 * n
    per_day = defaultdict(set)
    for r in world["msgs"].values():
        per_day[(dt.date(1970, 1, 1) + dt.timedelta(microseconds=r["received_at"])).isoformat()].add(r["topic"])
    for day, n_messages, est in collect(log.approx_distinct_topics(spark, world["dir"])):
        assert abs(est - len(per_day[day])) <= 0.05 * len(per_day[day])
    lags = defaultdict(list)
    for msg, e, i, p in _accepted_point_lines(world):
        if p.time_ns is not None:
            lags[msg["topic"]].append(msg["received_at"] - p.time_ns // 1000)
    got = collect(log.approx_lag_quantiles(spark, world["dir"]))
    assert {g[0] for g in got} == set(lags)
    for topic, n, p50, p95, p99 in got:
        assert n == len(lags[topic])
        for q, v in [(0.5, p50), (0.95, p95), (0.99, p99)]:
            assert _exact_rank_ok(lags[topic], q, v)
    current = collect(store.latest_points(spark, world["dir"]))
    floats = defaultdict(list)
    for r in current:
        if r[6] == "float" and r[7] is not None:
            floats[(r[0], r[1], r[2], r[5])].append(r[7])
    got = collect(store.approx_value_quantiles(spark, world["dir"]))
    assert {g[:4] for g in got if g[4]} == set(floats)
    for org, bucket, meas, field, n, p50, p90, p99 in got:
        if n == 0:
            continue
        vals = floats[(org, bucket, meas, field)]
        assert n == len(vals)
        for q, v in [(0.5, p50), (0.9, p90), (0.99, p99)]:
            assert _exact_rank_ok(vals, q, v)


def _accepted_point_lines(world):
    for m, a in world["an"].items():
        for e in a.envelopes[: a.n_kept]:
            for i, p in enumerate(e.lines):
                if p.status == "point":
                    yield world["msgs"][m], e, i, p


def test_export_line_protocol_round_trip(spark, data_dir):
    current = collect(store.latest_points(spark, data_dir))
    fields = defaultdict(dict)
    for r in current:
        vt = r[6]
        value = {"float": r[7], "integer": r[8], "unsigned": r[9], "boolean": r[10], "string": r[11]}.get(vt)
        if value is None or (vt == "float" and not math.isfinite(value)):
            continue
        fields[(r[0], r[1], r[3], r[4])][r[5]] = (vt, value)
    got = collect(store.export_line_protocol(spark, data_dir))
    assert {g[:4] for g in got} == set(fields)
    for org, bucket, sk, t, line in got:
        p = brute.parse_line(line)
        assert p.status == "point", line
        assert (p.series_key, p.time_ns) == (sk, t)
        want = fields[(org, bucket, sk, t)]
        assert {k: (vt, v + 0.0 if vt == "float" else v) for k, (vt, v) in p.fields.items()} == {
            k: (vt, v + 0.0 if vt == "float" else v) for k, (vt, v) in want.items()
        }
