"""Faults, level shifts, signals, charts and sketches on small made-up series, and laws that hold for all of them."""

from __future__ import annotations

import itertools
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointlake.functions.timeutil import NS_PER_DAY
from pointlake.operators import faults, shifts, signals
from pointlake.plans import machines
from tests.conftest import collect, same_rows

CURRENT = (
    "org string, bucket string, measurement string, series_key string, time_ns long, field string, value_type string, "
    "value_double double, value_long long, site string, device string"
)


def _reports(spark, reports: list[tuple]):
    """Fault codes ``device, time, code`` of one site; a fourth entry names another series."""
    rows = [("o", "b", "machine_state", r[3] if len(r) > 3 else r[0], r[1], "fault_code", "integer", None, r[2], "s", r[0]) for r in reports]
    return spark.createDataFrame(rows, CURRENT)


def test_periods_of_shared_faults(spark):
    day = NS_PER_DAY
    found = faults.concurrent_faults(_reports(spark, [
        ("a", 10, 1), ("a", 3 * day, 0), ("b", 20, 2), ("b", 30, 0), ("b", 30, 5, "zz"), ("b", 40, 0),  # b: at 30 the larger series key counts
        ("c", 2 * day, 7), ("c", 2 * day + 5, 7), ("c", 4 * day, 0), ("d", 2 * day + 3, 1), ("d", 2 * day + 4, 0),
        ("e", 3 * day, 1), ("e", 5 * day, 1), ("f", 25, 9),  # a and e change over at once; f's last report holds for no time
    ]))
    assert [tuple(r)[3:] for r in found.orderBy("start_ns").collect()] == [(20, 40, 2, 20, 2), (2 * day, 4 * day, 3, 2 * day + 3, 4)]


def test_repeated_fault_codes_change_nothing(spark):
    rng = random.Random(2)
    reports = {(rng.choice("abcd"), rng.randrange(40) * NS_PER_DAY // 7): rng.choice([0, 0, 3]) for _ in range(120)}
    once = [(d, t, code) for (d, t), code in reports.items()]
    again = []
    for device in "abcd":
        own = sorted((t, code) for d, t, code in once if d == device)
        again += [(device, (t + later) // 2, code) for (t, code), (later, _) in zip(own, own[1:])]
    before, after = (set(collect(faults.concurrent_faults(_reports(spark, rows)))) for rows in (once, once + again))
    assert before == after and before


def _best_cuts(x: list[float], least: int) -> list[int]:
    """Every way to cut the sequence."""
    n = len(x)
    price = 3 * np.mean(np.diff(x) ** 2) / 2 * math.log(n)
    ways = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                cost = sum(np.var(x[a:b]) * (b - a) for a, b in zip(edges, edges[1:])) + price * k
                ways.append((round(cost, 9), k, cuts))
    return list(min(ways)[2])


@pytest.mark.parametrize("least", [1, 2, 3])
def test_level_cuts_are_the_best_of_all_ways(least):
    rng = random.Random(least)
    for _ in range(60):
        x = [float(rng.choice([0, 0, 5, 9]) + rng.choice([0, 0, 1])) for _ in range(rng.randrange(2 * least, 12))]
        if len(set(x)) > 1:
            assert shifts.level_cuts(np.array(x), least) == _best_cuts(x, least), x


def test_cuts_survive_scaling_and_long_series():
    rng = np.random.default_rng(3)
    x = np.repeat([10.0, 14.0, 9.0], [700, 1500, 800]) + rng.standard_normal(3000) * 0.5
    assert shifts.level_cuts(x, 6) == shifts.level_cuts(x * 1e-7, 6) == [700, 2200]
    assert shifts.level_cuts(np.full(50, 0.1) + np.array([0, 1e-17] * 25), 6) == []


def test_the_earlier_signal_leads(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal(80).cumsum()
    late = [(h, ("m", "late"), float(-x[h - 3] * 5 + 100)) for h in range(3, 80)]
    rows = [(h, ("m", "early"), float(v)) for h, v in enumerate(x)] + late + [(h, ("m", "still"), 7.1) for h in range(80)] + [(h, ("a", "few"), float(h)) for h in range(20)]
    table = spark.createDataFrame([("o", "b", "s", "d", m, f, h, v) for h, (m, f), v in rows],
                                  "org string, bucket string, site string, device string, measurement string, field string, hour long, value double")
    (row,) = signals.leading_series(table).collect()
    assert (row.field_a, row.field_b, row.shift_hours, row.n_hours) == ("early", "late", 3, 77) and abs(row.r + 1) < 1e-12


def test_estimated_series_are_near_the_exact_counts(spark, data_dir):
    from pointlake.plans import store

    active = defaultdict(set)
    for org, bucket, key, day in store.load_store_export(spark, data_dir).select("org", "bucket", "series_key", F.unix_date("day")).distinct().collect():
        active[org, bucket, day].add(key)
    rows = machines.sketch_rollups(spark, data_dir).withColumn("day", F.unix_date("day")).collect()
    assert {(r.org, r.bucket, r.day) for r in rows} == set(active) and len(rows) == len(active)
    close = 0
    for r in rows:
        for days, estimate in ((1, r.est_1d), (7, r.est_7d), (30, r.est_30d)):
            exact = len(set().union(*(active.get((r.org, r.bucket, r.day - i), ()) for i in range(days))))
            assert abs(estimate - exact) <= max(1, exact * 0.05)
            close += abs(estimate - exact) <= max(1, exact * 0.025)
    assert close >= 0.95 * 3 * len(rows)


def test_measurements_that_differ_in_case_or_accents_become_one(spark, data_dir):
    from pointlake.plans import store

    def bare(name: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", name) if not "\u0300" <= c <= "\u036f").lower()

    current = collect(store.latest_points(spark, data_dir))
    sizes = Counter(r[:3] for r in current)
    spelling = {}
    for (org, bucket, name), n in sorted(sizes.items(), key=lambda item: (-item[1], item[0][2])):
        spelling.setdefault((org, bucket, bare(name)), name)
    escaped = {name: re.sub("([, ])", r"\\\1", name) for _, _, name in sizes}
    want = {}
    for org, bucket, name, key, time_ns, field, *rest in current:
        new = spelling[org, bucket, bare(name)]
        row = (org, bucket, new, escaped[new] + key[len(escaped[name]):], time_ns, field, *rest)
        point = row[:2] + row[3:6]
        if point not in want or row[-2:] > want[point][-2:]:
            want[point] = row
    found = store.unify_measurements(spark, data_dir).select(*store.latest_points(spark, data_dir).columns)
    same_rows(collect(found), list(want.values()))
    assert len({(o, b, bare(m)) for o, b, m, *_ in want.values()}) == len({r[:3] for r in want.values()}) <= len(sizes)
