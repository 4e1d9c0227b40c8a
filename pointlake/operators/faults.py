"""When several machines of a site are faulty at once.

A sweep line over the machines' changes between sound and faulty: every change
adds or takes one, and running totals give the number of faulty machines at any
moment. Totals are carried from day to day in one summary row per day, so no
task holds the history of a machine or a site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.functions.timeutil import NS_PER_DAY, floor_div

SITE = ["org", "bucket", "site"]
MACHINE = [*SITE, "device"]


def running_total(rows: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` (with ``time_ns`` and its day ``d``) with the sum of ``value`` up to each row's time."""
    valued = rows.withColumn("value", value.cast("long"))
    days = valued.groupBy(*keys, "d").agg(F.sum("value").alias("held"))
    earlier = Window.partitionBy(*keys).orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "d", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy(*keys, "d").orderBy("time_ns").rowsBetween(Window.unboundedPreceding, 0)
    summed = valued.withColumn("within", F.sum("value").over(so_far)).join(carried, [*keys, "d"])
    return summed.withColumn(name, F.col("carried") + F.col("within")).drop("value", "within", "carried")


def fault_changes(current: DataFrame) -> DataFrame:
    """``org, bucket, site, device, time_ns, d, change``: 1 where a machine becomes faulty, -1 where it is sound again.

    A report holds until the machine's next one, and the last one for no time, so every
    fault ends. Of several series at one time, the one with the largest key counts.
    """
    fault_code = (F.col("measurement") == "machine_state") & (F.col("field") == "fault_code") & (F.col("value_type") == "integer")
    named = F.col("site").isNotNull() & F.col("device").isNotNull() & F.col("value_long").isNotNull()
    reports = current.where(fault_code & named).groupBy(*MACHINE, "time_ns").agg(F.max_by(F.col("value_long") != 0, "series_key").alias("faulty"))
    reports = reports.withColumn("d", floor_div(F.col("time_ns"), NS_PER_DAY))
    days = reports.groupBy(*MACHINE, "d").agg(F.max("time_ns").alias("last_ns"), F.max_by("faulty", "time_ns").alias("at_end"))
    by_day = Window.partitionBy(*MACHINE).orderBy("d")
    edges = days.select(
        *MACHINE, "d", F.lag("at_end").over(by_day).alias("before_day"), F.when(F.lead("d").over(by_day).isNull(), F.col("last_ns")).alias("final_ns")
    )
    in_day = Window.partitionBy(*MACHINE, "d").orderBy("time_ns")
    seen = reports.withColumn("before", F.lag("faulty").over(in_day)).join(edges, [*MACHINE, "d"])
    before = F.coalesce("before", "before_day", F.lit(False))
    now = F.col("faulty") & ~F.col("time_ns").eqNullSafe(F.col("final_ns"))
    return seen.where(now != before).select(*MACHINE, "time_ns", "d", F.when(now, 1).otherwise(-1).alias("change"))


def concurrent_faults(current: DataFrame, at_least: int = 2) -> DataFrame:
    """The longest unbroken periods in which at least ``at_least`` machines of a site were faulty.

    ``peak_ns`` is the first moment with the most faulty machines, and ``n_machines`` counts
    all that were faulty at any time of the period. ``current`` has the tags ``site`` and ``device``.
    """
    changes = fault_changes(current)
    moments = changes.groupBy(*SITE, "time_ns", "d").agg(F.sum("change").alias("net"))
    levels = running_total(moments, SITE, F.col("net"), "n_faulty")
    many, before = F.col("n_faulty") >= at_least, F.col("n_faulty") - F.col("net") >= at_least
    levels = levels.withColumns({"many": many, "begins": many & ~before, "ends": ~many & before})
    levels = running_total(levels, SITE, F.col("begins"), "period")
    periods = levels.where("many or ends").groupBy(*SITE, "period").agg(
        F.min(F.when(F.col("begins"), F.col("time_ns"))).alias("start_ns"),
        F.max(F.when(F.col("ends"), F.col("time_ns"))).alias("end_ns"),
        F.max(F.when(F.col("many"), F.col("n_faulty"))).alias("max_faulty"),
        F.min_by("time_ns", F.struct(-F.col("n_faulty"), "time_ns")).alias("peak_ns"),
    )
    # Each fault of a machine runs from a first period that it touches to a last one.
    faults = running_total(changes, MACHINE, F.col("change") > 0, "fault").join(levels.drop("d", "net"), [*SITE, "time_ns"])
    first = F.when(F.col("change") > 0, F.col("period") + F.when(F.col("many"), 0).otherwise(1))
    last = F.when(F.col("change") < 0, F.col("period") - F.col("begins").cast("int"))
    touched = faults.groupBy(*MACHINE, "fault").agg(F.max(first).alias("first"), F.max(last).alias("last")).where("first <= last")
    machines = touched.select(*MACHINE, F.explode(F.sequence("first", "last")).alias("period")).distinct()
    counts = machines.groupBy(*SITE, "period").agg(F.count("*").alias("n_machines"))
    return periods.join(counts, [*SITE, "period"]).select(*SITE, "start_ns", "end_ns", "max_faulty", "peak_ns", "n_machines")
