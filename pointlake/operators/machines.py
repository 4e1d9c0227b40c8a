"""Machine data from the store's current contents: wide tables, the readings
before faults, and how long states lasted; and what a store lacks of the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.functions.timeutil import NS_PER_DAY, day_of_ns, floor_div
from pointlake.operators.store import latest_points

VALUE_OF_TYPE = {
    "float": "value_double", "integer": "value_long", "unsigned": "value_ulong", "boolean": "value_bool", "string": "value_string",
}
MACHINE = ["org", "bucket", "site", "device"]
SERIES_FIELD = ["org", "bucket", "series_key", "field"]


def pivot_measurement(rows: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per series and time with a column for each of ``fields`` (name to type).

    ``rows`` are store rows of one measurement with its tags ``site`` and
    ``device``. Double columns also take integers. A value that is absent or of
    another type is null.
    """
    held = {
        "double": F.coalesce("value_double", F.col("value_long").cast("double")),
        "bigint": F.col("value_long"),
        "decimal(20,0)": F.col("value_ulong"),
    }
    # Placed by point, rows need no second shuffle to be de-duplicated and widened.
    current = latest_points(rows.repartition("org", "bucket", "series_key", "time_ns"), "site", "device")
    columns = [F.max(F.when(F.col("field") == name, held[kind])).alias(name) for name, kind in fields.items()]
    wide = current.groupBy("org", "bucket", "series_key", "time_ns", "site", "device").agg(*columns)
    return wide.select("series_key", "time_ns", "site", "device", *fields)


def fault_context(current: DataFrame) -> DataFrame:
    """Every machine fault with the machine's last temperature reading up to its time.

    ``current`` has the tags ``site`` and ``device``. Readings are looked up
    within a machine's day first; a day's earlier readings come from one summary
    row per machine and day, so no task holds a machine's whole history. ``age_ns`` is null beyond 64 bits.
    """
    of_machine = current.where(F.col("site").isNotNull() & F.col("device").isNotNull())
    fault = (F.col("measurement") == "machine_state") & (F.col("field") == "fault_code") & (F.col("value_type") == "integer") & (F.col("value_long") != 0)
    reading = (F.col("measurement") == "temperature") & (F.col("field") == "value") & (F.col("value_type") == "float") & F.col("value_double").isNotNull()
    events = of_machine.where(fault | reading).select(
        F.struct(*MACHINE).alias("machine"), "series_key", "time_ns", F.when(fault, F.col("value_long")).alias("fault_code"),
        F.when(reading, F.struct("time_ns", "series_key", "value_double")).alias("reading"),
        floor_div(F.col("time_ns"), NS_PER_DAY).alias("d"),
    )
    so_far = Window.partitionBy("machine", "d").orderBy("time_ns", F.col("fault_code").isNotNull(), "series_key")
    in_day = events.withColumn("near", F.last("reading", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    days = events.groupBy("machine", "d").agg(F.max("reading").alias("last_reading"))
    before = Window.partitionBy("machine").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("machine", "d", F.last("last_reading", ignorenulls=True).over(before).alias("earlier"))
    found = in_day.where("fault_code is not null").join(carried, ["machine", "d"]).withColumn("r", F.coalesce("near", "earlier"))
    return found.select(
        "machine.org", "machine.bucket", "series_key", "time_ns", "fault_code", F.col("r.time_ns").alias("reading_ns"),
        F.col("r.value_double").alias("reading"), F.try_subtract("time_ns", "r.time_ns").alias("age_ns"),
    )


def state_durations(current: DataFrame) -> DataFrame:
    """How long each boolean field was true and false on each UTC day.

    A value holds until the field's next report. Reports are paired within a
    day; what holds over midnight comes from one summary row per day with reports.
    """
    states = current.where("value_type = 'boolean' and value_bool is not null").select(
        *SERIES_FIELD, "time_ns", "value_bool", floor_div(F.col("time_ns"), NS_PER_DAY).alias("d")
    )
    next_in_day = F.lead("time_ns").over(Window.partitionBy(*SERIES_FIELD, "d").orderBy("time_ns"))
    within = states.select(*SERIES_FIELD, "d", "value_bool", (next_in_day - F.col("time_ns")).alias("ns")).where("ns > 0")
    days = states.groupBy(*SERIES_FIELD, "d").agg(
        F.max("time_ns").alias("from_ns"), F.min("time_ns").alias("first_ns"), F.max_by("value_bool", "time_ns").alias("value_bool")
    )
    later = Window.partitionBy(*SERIES_FIELD).orderBy("d")
    nights = days.withColumns({"to_ns": F.lead("first_ns").over(later), "to_d": F.lead("d").over(later)}).where("to_d is not null")
    # The held time of each day from the last report to the next: first part, whole days, last part.
    start, end = F.col("day_no") * NS_PER_DAY, (F.col("day_no") + 1) * NS_PER_DAY
    lasted = F.when(F.col("day_no") == F.col("d"), end - F.col("from_ns")).when(F.col("day_no") == F.col("to_d"), F.col("to_ns") - start)
    over = nights.withColumn("day_no", F.explode(F.sequence("d", "to_d"))).select(
        *SERIES_FIELD, F.col("day_no").alias("d"), "value_bool", lasted.otherwise(F.lit(NS_PER_DAY)).alias("ns")
    )
    total = within.unionByName(over).where("ns > 0").groupBy(*SERIES_FIELD, F.date_from_unix_date(F.col("d").cast("int")).alias("day"))
    return total.agg(
        F.sum(F.when(F.col("value_bool"), F.col("ns")).otherwise(0)).alias("true_ns"),
        F.sum(F.when(F.col("value_bool"), 0).otherwise(F.col("ns"))).alias("false_ns"),
    )


def _same_value(a: str, b: str) -> Column:
    """Whether two values have the same type and are equal; a missing value equals none."""
    same = F.lit(False)
    for kind, column in VALUE_OF_TYPE.items():
        same = same | ((F.col(f"{a}.value_type") == kind) & (F.col(f"{a}.{column}") == F.col(f"{b}.{column}")))
    return F.coalesce((F.col(f"{a}.value_type") == F.col(f"{b}.value_type")) & same, F.lit(False))


def store_reconciliation(ingested: DataFrame, stored: DataFrame) -> DataFrame:
    """Per series and day, ingested points that the store lacks or holds with another value.

    Both sides hold rows of the same bucket. The last write of a point counts.
    One shuffle brings both together by point.
    """
    value = F.struct("value_type", *VALUE_OF_TYPE.values())
    point = ["series_key", "time_ns", "field"]
    sent = ingested.select(*point, value.alias("sent"), F.struct("received_at", "msg_id", "env_idx", "line_idx").alias("sent_order"))
    kept = stored.select(*point, value.alias("kept"), F.struct("written_at", "write_seq").alias("kept_order"))
    both = sent.unionByName(kept, allowMissingColumns=True).groupBy(*point).agg(
        F.max_by("sent", "sent_order").alias("sent"), F.max_by("kept", "kept_order").alias("kept")
    )
    compared = both.where("sent is not null").select(
        "series_key", day_of_ns(F.col("time_ns")).alias("day"), F.col("kept").isNull().alias("missing"), _same_value("sent", "kept").alias("same")
    )
    counts = compared.groupBy("series_key", "day").agg(
        F.count("*").alias("n_points"), F.count_if("missing").alias("n_missing"), F.count_if(~F.col("missing") & ~F.col("same")).alias("n_different")
    )
    return counts.where("n_missing + n_different > 0")


def overwritten_points(points: DataFrame) -> DataFrame:
    """Ingested values that a later write of the same series, time and field replaced by another one.

    ``points`` have the ``topic`` of their message. Read them from a written table: they are used twice.
    """
    line = ["msg_id", "env_idx", "line_idx"]
    value = F.struct("value_type", *VALUE_OF_TYPE.values())
    writes = points.select("series_key", "time_ns", "field", value.alias("sent"), "topic", "received_at", *line)
    last = F.max_by(F.struct("sent", "topic", *line), F.struct("received_at", *line))
    several = writes.groupBy("series_key", "time_ns", "field").agg(last.alias("kept"), F.count("*").alias("n")).where("n > 1")
    both = writes.join(several, ["series_key", "time_ns", "field"]).withColumn("held", F.col("kept.sent"))
    lost = both.where(~_same_value("sent", "held"))
    return lost.select(*line, "field", "topic", "series_key", "time_ns", *[F.col(f"kept.{c}").alias(f"kept_{c}") for c in [*line, "topic"]])
