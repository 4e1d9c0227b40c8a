"""A machine's readings compared with each other over time: which one moves first, and which days were alike.

A signal is one field of one measurement of a machine, reduced to its mean in
every hour. What a task holds for a machine grows with the hours since it was
installed and the number of its signals, not with the number of readings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.functions.timeutil import NS_PER_HOUR, floor_div

MACHINE = ["org", "bucket", "site", "device"]
SIGNAL = ["measurement", "field"]
# Means of equal values may differ by this share of their size.
ROUNDING = 1e-12


def hourly_signals(current: DataFrame) -> DataFrame:
    """``org, bucket, site, device, measurement, field, hour, value``: means per hour since the epoch, from all series of a machine.

    ``current`` has the tags ``site`` and ``device``; rows without either, and values that are not finite, are left out.
    """
    value = F.col("value_double")
    finite = (F.col("value_type") == "float") & value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    named = current.where(finite & F.col("site").isNotNull() & F.col("device").isNotNull())
    return named.groupBy(*MACHINE, *SIGNAL, floor_div(F.col("time_ns"), NS_PER_HOUR).alias("hour")).agg(F.avg("value_double").alias("value"))


def _correlation(a: np.ndarray, b: np.ndarray) -> float | None:
    """Pearson's correlation, None if either side is constant."""
    if any(np.ptp(x) <= ROUNDING * np.abs(x).max() for x in (a, b)):
        return None
    a, b = a - a.mean(), b - b.mean()
    return float(np.clip((a / np.linalg.norm(a)) @ (b / np.linalg.norm(b)), -1, 1))


def best_shifts(hours: np.ndarray, values: np.ndarray, max_shift: int, min_hours: int) -> Iterator[tuple[int, int, int, float, int]]:
    """``a, b, shift, r, n`` for each two columns of ``values`` that have a counting shift.

    Rows of ``values`` belong to the sorted ``hours``; missing values are NaN. Only pairs
    that have enough hours in common at a shift are correlated there.
    """
    present = ~np.isnan(values)
    found: dict[tuple[int, int], list[tuple[int, float, int]]] = {}
    for shift in range(-max_shift, max_shift + 1):
        at = np.searchsorted(hours, hours + shift)
        here = np.flatnonzero(hours[np.minimum(at, len(hours) - 1)] == hours + shift)
        there = at[here]
        common = present[here].T.astype(np.float32) @ present[there].astype(np.float32)
        for a, b in zip(*np.nonzero(np.triu(common >= min_hours, 1))):
            both = present[here, a] & present[there, b]
            r = _correlation(values[here[both], a], values[there[both], b])
            if r is not None:
                found.setdefault((a, b), []).append((shift, r, int(both.sum())))
    for (a, b), shifts in sorted(found.items()):
        largest = max(abs(r) for _, r, _ in shifts)
        shift, r, n = min((s for s in shifts if abs(s[1]) >= largest - 1e-9), key=lambda s: (abs(s[0]), -s[0]))
        yield a, b, shift, r, n


def leading_series(signals: DataFrame, max_shift: int = 24, min_hours: int = 24) -> DataFrame:
    """For each two signals of a machine, the shift in hours at which they are most strongly correlated.

    A positive shift means that the first signal (by measurement and field) moves first. Shifts count with at
    least ``min_hours`` common hours and neither side constant. Of equal correlations the smallest shift wins.
    """
    names = ["measurement_a", "field_a", "measurement_b", "field_b"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="hour", columns=SIGNAL, values="value").sort_index().sort_index(axis=1)
        own = tuple(rows[MACHINE].iloc[0])
        found = [
            (*own, *table.columns[a], *table.columns[b], shift, r, n)
            for a, b, shift, r, n in best_shifts(table.index.to_numpy(), table.to_numpy(), max_shift, min_hours)
        ]
        return pd.DataFrame(found, columns=[*MACHINE, *names, "shift_hours", "r", "n_hours"])

    text = ", ".join(f"{c} string" for c in [*MACHINE, *names])
    # A signal with fewer hours can have no counting shift.
    enough = signals.groupBy(*MACHINE, *SIGNAL).agg(F.count("*").alias("n")).where(F.col("n") >= min_hours).drop("n")
    return signals.join(enough, [*MACHINE, *SIGNAL], "left_semi").groupBy(*MACHINE).applyInPandas(compare, f"{text}, shift_hours int, r double, n_hours long")


def _day(hour: Column) -> Column:
    return floor_div(hour, 24)


def similar_days(signals: DataFrame, day: dt.date, k: int = 5, min_pairs: int = 12) -> DataFrame:
    """For each machine, the ``k`` days before ``day`` on which its signals ran most like on that day.

    Signals are scaled by their own mean and deviation up to the end of ``day``, so units don't matter.
    ``distance`` is the root of the mean squared difference over the signals' hours that both days
    have; days with fewer than ``min_pairs`` such hours are left out. Equal distances rank the later day first.
    """
    number = (day - dt.date(1970, 1, 1)).days
    known = signals.where(F.col("hour") < (number + 1) * 24)
    spread = F.max("value") - F.min("value")
    scales = known.groupBy(*MACHINE, *SIGNAL).agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"), (spread > ROUNDING * F.max(F.abs("value"))).alias("varies")
    )
    scaled = known.join(scales.where("varies"), [*MACHINE, *SIGNAL]).select(
        *MACHINE, *SIGNAL, _day(F.col("hour")).alias("d"), F.pmod("hour", F.lit(24)).alias("h"), ((F.col("value") - F.col("mean")) / F.col("deviation")).alias("z")
    )
    that_day = scaled.where(F.col("d") == number).select(*MACHINE, *SIGNAL, "h", F.col("z").alias("z_day"))
    pairs = scaled.where(F.col("d") < number).join(that_day, [*MACHINE, *SIGNAL, "h"])
    days = pairs.groupBy(*MACHINE, "d").agg(F.sqrt(F.avg(F.pow(F.col("z") - F.col("z_day"), 2))).alias("distance"), F.count("*").alias("n_pairs"))
    # Sums of the same numbers in another order differ in their last digits.
    nearest = Window.partitionBy(*MACHINE).orderBy(F.round("distance", 12), F.desc("d"))
    ranked = days.where(F.col("n_pairs") >= min_pairs).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select(*MACHINE, "rank", F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "distance", "n_pairs")
