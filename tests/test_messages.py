"""Message-log queries against the plain-Python statement in ``brute``.

Each test runs a query over a whole test table folder (the small scale and the
folder of odd rows with nulls, repeats and broken payloads) and compares every
row with what ``brute`` derives from the same Parquet file.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from pointlake.plans import catalog, log
from tests import brute
from tests.conftest import collect, read_table, same_rows

NS_PER_DAY = 86_400 * 10**9


@pytest.fixture(scope="module")
def world(data_dir):
    rows = read_table(data_dir, "mqtt_messages")
    distinct = {}
    for r in rows:
        distinct.setdefault(r["msg_id"], r)
    analyzed = {m: brute.analyze(m, r["payload"]) for m, r in distinct.items()}
    return {"rows": rows, "msgs": distinct, "an": analyzed, "dir": data_dir}


def _accepted(world):
    for m, a in world["an"].items():
        for e in a.envelopes[: a.n_kept]:
            yield world["msgs"][m], e


def _point_lines(world):
    for msg, e in _accepted(world):
        for i, p in enumerate(e.lines):
            if p.status == "point":
                yield msg, e, i, p


def _day(ns: int) -> str:
    return (dt.date(1970, 1, 1) + dt.timedelta(days=ns // NS_PER_DAY)).isoformat()


def test_parse_payloads(spark, world):
    want = [(a.msg_id, a.status, a.top_kind, a.n_elements) for a in world["an"].values()]
    same_rows(collect(log.parse_payloads(spark, world["dir"])), want)


def test_envelope_views(spark, world):
    envs = [(m, e) for m, a in world["an"].items() for e in a.envelopes]
    same_rows(collect(log.explode_envelopes(spark, world["dir"])),
              [(m, e.env_idx, e.kind, e.mode, e.n_data) for m, e in envs])
    same_rows(collect(log.check_mode(spark, world["dir"])), [(m, e.env_idx, e.mode_ok) for m, e in envs])
    same_rows(collect(log.check_data(spark, world["dir"])),
              [(m, e.env_idx, e.data_ok, e.all_strings) for m, e in envs])


def test_accept_prefix_and_rejects(spark, world):
    an = world["an"].values()
    same_rows(collect(log.accept_prefix(spark, world["dir"])),
              [(a.msg_id, a.n_envelopes, a.n_kept, a.reason, a.failed_env_idx) for a in an])
    want = []
    for a in an:
        if a.reason is not None:
            r = world["msgs"][a.msg_id]
            want.append((a.msg_id, r["topic"], r["received_at"], a.reason, a.failed_env_idx, a.n_kept, r["payload"]))
    same_rows(collect(log.reject_messages(spark, world["dir"])), want)
    assert {w[3] for w in want} <= set(brute_reasons())


def brute_reasons():
    return ["invalid_utf8", "invalid_json", "not_array", "not_object", "bad_mode", "bad_data",
            "non_string_line", "bad_line"]


def test_receipts_batches_and_counts(spark, world):
    msgs = world["msgs"]
    same_rows(collect(log.receipt_log(spark, world["dir"])),
              [(m, r["received_at"], r["topic"]) for m, r in msgs.items()])
    acc = list(_accepted(world))
    same_rows(collect(log.join_lines(spark, world["dir"])),
              [(r["msg_id"], e.env_idx, "\n".join(e.items), len(e.items)) for r, e in acc])
    same_rows(collect(log.count_points(spark, world["dir"])),
              [(r["msg_id"], r["topic"], e.env_idx, len(e.items)) for r, e in acc])


def test_parse_points(spark, world):
    want = []
    for m, a in world["an"].items():
        for e in a.envelopes:
            for i, p in enumerate(e.lines or []):
                want.append((m, e.env_idx, i, p.line, p.status, p.measurement, p.series_key, p.n_fields, p.time_ns))
    same_rows(collect(log.parse_points(spark, world["dir"])), want)
    assert Counter(w[4] for w in want)["point"] > 0


def _point_rows(world, pattern="#", org="orion-metals", bucket="telemetry"):
    out = []
    for msg, e, i, p in _point_lines(world):
        if pattern is not None and not brute.topic_matches(msg["topic"], pattern):
            continue
        t = p.time_ns if p.time_ns is not None else msg["received_at"] * 1000
        for k, (vt, v) in p.fields.items():
            vals = {"float": None, "integer": None, "unsigned": None, "boolean": None, "string": None}
            vals[vt] = v
            out.append((org, bucket, p.measurement, p.series_key, t, _day(t), k, vt, vals["float"],
                        vals["integer"], vals["unsigned"], vals["boolean"], vals["string"],
                        msg["received_at"], msg["msg_id"], e.env_idx, i))
    return out


def test_points_per_topic(spark, world):
    agg = defaultdict(lambda: [0, 0, 0, 0])
    for m, a in world["an"].items():
        t = world["msgs"][m]["topic"]
        s = agg[t]
        s[0] += 1
        s[1] += a.reason is not None
        s[2] += a.n_kept
        s[3] += sum(len(e.items) for e in a.envelopes[: a.n_kept])
    same_rows(collect(log.points_per_topic(spark, world["dir"])), [(t, *v) for t, v in agg.items()])


def test_accepted_lines_by_topic_day(spark, world):
    agg = defaultdict(lambda: [0, 0, 0])
    for msg, e, i, p in _point_lines(world):
        s = agg[(msg["topic"], _day(msg["received_at"] * 1000))]
        s[0] += 1
        s[1] += p.n_fields
        s[2] += p.time_ns is None
    same_rows(collect(log.accepted_lines_by_topic_day(spark, world["dir"])), [(*k, *v) for k, v in agg.items()])


def test_reject_summary_and_rates(spark, world):
    by_reason = defaultdict(list)
    by_topic = defaultdict(list)
    for m, a in world["an"].items():
        r = world["msgs"][m]
        by_topic[r["topic"]].append(a.reason)
        if a.reason:
            by_reason[a.reason].append((r, a))
    want = [
        (reason, len(v), len({r["topic"] for r, _ in v}), sum(a.n_kept for _, a in v),
         min(r["received_at"] for r, _ in v), max(r["received_at"] for r, _ in v))
        for reason, v in by_reason.items()
    ]
    same_rows(collect(log.reject_summary(spark, world["dir"])), want)
    rates = []
    for t, reasons in by_topic.items():
        bad = [x for x in reasons if x]
        top = min(Counter(bad).items(), key=lambda kv: (-kv[1], kv[0]))[0] if bad else None
        rates.append((t, len(reasons), len(bad), len(bad) / len(reasons), top))
    same_rows(collect(log.reject_rate_by_topic(spark, world["dir"])), rates)


def test_traffic_profiles(spark, world):
    msgs = world["msgs"].values()
    sizes = defaultdict(list)
    for r in msgs:
        sizes[r["topic"]].append(len(r["payload"]))
    same_rows(collect(log.message_size_by_topic(spark, world["dir"])),
              [(t, len(v), sum(v), min(v), max(v), sum(v) / len(v)) for t, v in sizes.items()])
    counts = {t: len(v) for t, v in sizes.items()}
    ranks = {t: 1 + sum(1 for c in counts.values() if c > n) for t, n in counts.items()}
    same_rows(collect(log.top_topics(spark, world["dir"])),
              [(t, counts[t], ranks[t]) for t in counts if ranks[t] <= 10])
    minute = defaultdict(list)
    for r in msgs:
        minute[r["received_at"] // 60_000_000 * 60_000_000].append(r)
    same_rows(collect(log.messages_per_minute(spark, world["dir"])),
              [(k, len(v), sum(len(r["payload"]) for r in v), len({r["topic"] for r in v}),
                sum(1 for r in v if r["dup"])) for k, v in minute.items()])
    prefixes = Counter()
    for r in msgs:
        levels = r["topic"].split("/")
        for d in range(1, len(levels) + 1):
            prefixes[("/".join(levels[:d]), d)] += 1
    same_rows(collect(log.topic_level_rollup(spark, world["dir"])), [(*k, v) for k, v in prefixes.items()])


def test_duplicate_deliveries(spark, world):
    groups = defaultdict(list)
    for r in world["msgs"].values():
        groups[(r["topic"], r["payload"])].append(r)
    want = []
    for (topic, _), v in groups.items():
        if len(v) > 1:
            ids = sorted(r["msg_id"] for r in v)
            want.append((ids[0], topic, len(v), tuple(ids), min(r["received_at"] for r in v),
                         max(r["received_at"] for r in v), sum(1 for r in v if r["dup"])))
    same_rows(collect(log.duplicate_deliveries(spark, world["dir"])), want)


def test_filter_topic(spark, world):
    pattern = "site/+/+/telemetry"
    want = [(r["msg_id"], r["topic"], r["received_at"]) for r in world["rows"]
            if brute.topic_matches(r["topic"], pattern)]
    same_rows(collect(log.filter_topic(spark, world["dir"])), want)


def test_lag_views(spark, world):
    lags = defaultdict(list)
    late, ahead, untimed = [], [], defaultdict(lambda: [0, 0])
    for msg, e, i, p in _point_lines(world):
        u = untimed[msg["topic"]]
        u[0] += 1
        u[1] += p.time_ns is None
        if p.time_ns is None:
            continue
        lag = msg["received_at"] - p.time_ns // 1000
        lags[msg["topic"]].append(lag)
        row = (msg["msg_id"], e.env_idx, i, msg["topic"], p.series_key, p.time_ns, msg["received_at"])
        if lag > 3_600_000_000:
            late.append((*row, lag))
        if lag < 0:
            ahead.append((*row, -lag))

    def rank(v, q):
        v = sorted(v)
        k = max(1, -(-q * len(v) // 100))
        return v[k - 1]

    same_rows(collect(log.point_lag_by_topic(spark, world["dir"])),
              [(t, len(v), min(v), rank(v, 50), rank(v, 99), max(v)) for t, v in lags.items()])
    same_rows(collect(log.late_points(spark, world["dir"])), late)
    same_rows(collect(log.future_points(spark, world["dir"])), ahead)
    same_rows(collect(log.untimed_points(spark, world["dir"])),
              [(t, n, u, u / n) for t, (n, u) in untimed.items()])


def test_device_sessions(spark, world):
    by_topic = defaultdict(list)
    for r in world["msgs"].values():
        by_topic[r["topic"]].append(r["received_at"])
    want = []
    for t, times in by_topic.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for x in times:
            if x - prev > 300_000_000:
                want.append((t, start, prev, n))
                start, n = x, 0
            prev = x
            n += 1
        want.append((t, start, prev, n))
    same_rows(collect(log.device_sessions(spark, world["dir"])), want)


def test_subscription_matching(spark, world):
    subs = [s for s in read_table(world["dir"], "subscriptions") if s["enabled"] and brute.filter_valid(s["topic_filter"])]
    want = [(m, s["sub_id"], r["topic"], s["topic_filter"]) for m, r in world["msgs"].items() for s in subs
            if brute.topic_matches(r["topic"], s["topic_filter"])]
    same_rows(collect(catalog.topic_subscription_matches(spark, world["dir"])), want)
    matched = {w[2] for w in want}
    agg = defaultdict(list)
    for r in world["msgs"].values():
        if r["topic"] not in matched:
            agg[r["topic"]].append(r["received_at"])
    same_rows(collect(catalog.unmatched_topics(spark, world["dir"])),
              [(t, len(v), min(v), max(v)) for t, v in agg.items()])


def test_reject_reasons_by_day(spark, world):
    agg = defaultdict(list)
    for m, a in world["an"].items():
        if a.reason:
            r = world["msgs"][m]
            agg[(_day(r["received_at"] * 1000), r["topic"], a.reason)].append((r, a))
    want = [(*k, len(v), sum(a.n_kept for _, a in v), min(r["received_at"] for r, _ in v),
             max(r["received_at"] for r, _ in v)) for k, v in agg.items()]
    same_rows(collect(log.reject_reasons_by_day(spark, world["dir"])), want)
