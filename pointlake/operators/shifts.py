"""Lasting changes of a sensor's normal level.

A series' hourly means are cut into runs with a level of their own, so that the
squared differences from the levels plus a price for every cut are least. The
price follows from the noise between neighbouring hours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointlake.operators.series import SERIES_FIELD

# Sums that differ by this share of all squared differences count as equal.
ROUNDING = 1e-11


def level_cuts(means: np.ndarray, least: int) -> list[int]:
    """The places where a new run of at least ``least`` means begins.

    The best way to cut the first ``end`` means follows from the best ways to cut fewer. A place
    that has become worse than a later one stays so and isn't tried again (Killick,
    Fearnhead and Eckley, 2012). Of equally good ways the one with fewest cuts counts, then the one with the earliest.
    """
    n = len(means)
    if n < 2 * least or np.ptp(means) <= 1e-12 * np.abs(means).max():
        return []
    x = (means - means.mean()) / np.abs(means - means.mean()).max()
    price = 3 * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x * x)]
    slack = ROUNDING * squares[-1]
    best, n_cuts, last = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = -price

    def cuts_before(end: int) -> list[int]:
        cuts = []
        while last[end]:
            end = int(last[end])
            cuts.append(end)
        return cuts[::-1]

    until = np.full(n + 1, n + 1)
    tried = np.array([0])
    for end in range(least, n + 1):
        if end - least >= least:
            tried = np.append(tried, end - least)
        tried = tried[until[tried] > end]
        total = best[tried] + squares[end] - squares[tried] - (sums[end] - sums[tried]) ** 2 / (end - tried) + price
        best[end] = total.min()
        equal = tried[total <= best[end] + slack]
        cuts = n_cuts[equal] + (equal > 0)
        fewest = equal[cuts == cuts.min()]
        last[end] = fewest[0] if len(fewest) == 1 else min(map(int, fewest), key=lambda start: cuts_before(start) + [start])
        n_cuts[end] = cuts.min()
        worse = tried[total - price > best[end] + slack]
        until[worse] = np.minimum(until[worse], end + least)
    return cuts_before(n)


def level_shifts(hourly: DataFrame, least: int = 6) -> DataFrame:
    """Each lasting change of level in a series' hourly means (``series.downsample_hourly``), with the levels around it.

    Levels last at least ``least`` hours with values. Shorter series, constant ones and those with a mean that
    isn't finite have no changes. One row per series holds its means: they grow with the hours, not with the points.
    """

    @F.pandas_udf("array<struct<at:int,before:double,after:double>>")
    def shifts(means: pd.Series) -> pd.Series:
        found = []
        for x in means:
            cuts = level_cuts(np.asarray(x, float), least)
            levels = [float(np.mean(run)) for run in np.split(x, cuts)]
            found.append([{"at": at, "before": a, "after": b} for at, a, b in zip(cuts, levels, levels[1:])])
        return pd.Series(found)

    hours = hourly.groupBy(*SERIES_FIELD).agg(F.array_sort(F.collect_list(F.struct("hour", "mean"))).alias("hours"))
    finite = F.forall("hours.mean", lambda m: ~F.isnan(m) & (F.abs(m) != F.lit(float("inf"))))
    long_enough = hours.where((F.size("hours") >= 2 * least) & finite)
    found = long_enough.select(*SERIES_FIELD, "hours.hour", F.explode(shifts("hours.mean")).alias("s"))
    return found.select(
        *SERIES_FIELD, F.get("hour", "s.at").alias("shift_hour"), F.col("s.before").alias("level_before"), F.col("s.after").alias("level_after")
    )
