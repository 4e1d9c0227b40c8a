"""Line and point operators: parse every line, and turn accepted lines into
typed time-series points (one row per distinct field of a point)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointlake import schemas
from pointlake.functions.lineproto import is_skipped, line_states, point_parts, typed_field
from pointlake.functions.timeutil import day_of_ns, ns_of
from pointlake.operators.envelopes import accepted_envelopes


def parse_points(analyzed: DataFrame) -> DataFrame:
    """Every line of every structurally valid envelope, with its parse status.

    Lines come from joining an envelope's items with newlines and splitting
    the batch again, so an item holding a newline gives two lines. Envelopes
    after a failing one are parsed too; acceptance is ``accept_prefix``'s job.
    """
    envs = analyzed.select("msg_id", F.explode_outer("envs").alias("e")).filter(F.col("e").isNotNull())
    lines = envs.select(
        "msg_id",
        F.col("e.env_idx").cast("int").alias("env_idx"),
        F.posexplode("e.lines").alias("line_idx", "p"),
    )
    return lines.select(
        "msg_id",
        "env_idx",
        F.col("line_idx").cast("int").alias("line_idx"),
        F.col("p.line").alias("line"),
        F.col("p.status").alias("status"),
        F.col("p.measurement").alias("measurement"),
        F.col("p.series_key").alias("series_key"),
        F.col("p.n_fields").cast("int").alias("n_fields"),
        F.col("p.time_ns").alias("time_ns"),
    )


def accepted_lines(analyzed: DataFrame, *keep: str) -> DataFrame:
    """Lines with status ``point`` of accepted envelopes, one row per line.

    Columns: ``keep``, ``env_idx``, ``line_idx`` and the parsed line ``p``.
    """
    # The lines are taken out of the envelope first, or each line's row would carry a copy of all of it.
    envs = accepted_envelopes(analyzed, *keep).select(*keep, F.col("e.env_idx").cast("int").alias("env_idx"), F.col("e.lines").alias("lines"))
    lines = envs.select(*keep, "env_idx", F.posexplode("lines").alias("line_idx", "p"))
    return lines.filter(F.col("p.status") == "point").withColumn("line_idx", F.col("line_idx").cast("int"))


def _lines_of(envs: DataFrame, *keep: str) -> DataFrame:
    """The text of every line of the envelopes ``e``, not blank and no comment: ``keep, env_idx, line_idx, line``."""
    texts = envs.select(*keep, F.col("e.env_idx").cast("int").alias("env_idx"), F.col("e.batch").alias("batch"))
    # For ``posexplode`` the optimizer would split every text once more, in a filter.
    lines = texts.select(*keep, "env_idx", F.posexplode_outer(F.split("batch", "\n", -1)).alias("line_idx", "line"))
    return lines.where(F.col("line").isNotNull() & ~is_skipped(F.col("line"))).withColumn("line_idx", F.col("line_idx").cast("int"))


def extract_points(analyzed: DataFrame, org: str | None, bucket: str | None, keep: list[str] = (), by_day: bool = False) -> DataFrame:
    """Typed point rows of the accepted lines, in the ``schemas.POINTS`` layout.

    A line without a time is stamped with the message's receipt time, so a
    replay gives the same rows. Columns named in ``keep`` are carried along
    after the point columns. With ``by_day`` the rows of a measurement and day come
    together, for a partitioned write: lines are shuffled for that before they become several wider rows.
    """
    columns = ["msg_id", "received_at", *keep]
    return typed_fields(_lines_of(accepted_envelopes(analyzed, *columns), *columns), org, bucket, keep, by_day)


def salvaged_points(analyzed: DataFrame, org: str, bucket: str) -> DataFrame:
    """Point rows, with their message's ``reason``, of the good lines that ingestion drops with a rejected message.

    These are the good lines beside a bad one, and those of good envelopes after the first failing one.
    Envelopes that fail for their mode, data or items give nothing.
    """
    refused = F.filter("envs", lambda e, i: (i >= F.col("n_kept")) & (e["verdict"].isNull() | (e["verdict"] == "bad_line")))
    envs = analyzed.select("msg_id", "received_at", "reason", F.explode_outer(refused).alias("e")).where(F.col("e").isNotNull())
    lines = _lines_of(envs, "msg_id", "received_at", "reason")
    good = lines.withColumn("status", line_states(F.array("line"))[0]["status"]).where("status = 'point'")
    return typed_fields(good, org, bucket, ["reason"])


def typed_fields(lines: DataFrame, org: str | None, bucket: str | None, keep: list[str] = (), by_day: bool = False) -> DataFrame:
    """A row per distinct field of each ``line``, which must be a point, in the ``schemas.POINTS`` layout and with the columns ``keep``."""
    keep = list(keep)
    read = point_parts(lines.select(*keep, "msg_id", "received_at", "env_idx", "line_idx", "line"), F.col("line"))
    dated = read.withColumn("time_ns", F.coalesce("time_ns", ns_of(F.col("received_at")))).withColumn("day", day_of_ns(F.col("time_ns")))
    if by_day:
        dated = dated.hint("rebalance", "measurement", "day")
    # A point has a field. For ``explode`` the optimizer would copy the whole parse into a filter on the number of fields.
    fields = typed_field(dated.select(
        *keep, "msg_id", "received_at", "env_idx", "line_idx", "measurement", "series_key", "time_ns", "day", F.explode_outer("fields").alias("f"),
    ), "f")
    return fields.select(
        F.lit(org).cast("string").alias("org"),
        F.lit(bucket).cast("string").alias("bucket"),
        "measurement",
        "series_key",
        "time_ns",
        "day",
        "field",
        *schemas.VALUE_COLUMNS,
        "received_at",
        "msg_id",
        "env_idx",
        "line_idx",
        *keep,
    )
