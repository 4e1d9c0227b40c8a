"""Arrival timing of accepted points: lag between a point's own time and its
receipt, late and future points, and lines stamped at receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointlake.functions.timeutil import day_of_ts, ns_to_us
from pointlake.operators.points import accepted_lines
from pointlake.operators.stats import exact_percentiles

HOUR_US = 3600 * 1_000_000
LINE_KEY = ["msg_id", "env_idx", "line_idx"]


def landed_lines(analyzed: DataFrame) -> DataFrame:
    """Accepted point lines with topic, receipt time, series, time and lag in microseconds.

    ``lag_us`` is the receipt time in microseconds minus ``floor(time_ns / 1000)``;
    negative when the device clock runs ahead, null for untimed lines. A
    message that landed several times gives its lines as often.
    """
    lines = accepted_lines(analyzed, "msg_id", "topic", "received_at")
    return lines.select(
        "msg_id",
        "env_idx",
        "line_idx",
        "topic",
        "received_at",
        F.col("p.series_key").alias("series_key"),
        F.col("p.n_fields").alias("n_fields"),
        F.col("p.time_ns").alias("time_ns"),
        (F.unix_micros("received_at") - ns_to_us(F.col("p.time_ns"))).alias("lag_us"),
    )


def point_lines(analyzed: DataFrame) -> DataFrame:
    """``landed_lines`` once per message; only these narrow rows are shuffled."""
    return landed_lines(analyzed).dropDuplicates(LINE_KEY)


def accepted_lines_by_topic_day(outcomes: DataFrame) -> DataFrame:
    """Accepted point lines and field values per topic and UTC receipt day.

    Reads ``envelopes.outcomes`` rows, which already hold each message's
    line counts, so no line is exploded or shuffled.
    """
    return (
        outcomes.filter(F.col("n_lines") > 0)
        .groupBy("topic", day_of_ts(F.col("received_at")).alias("day"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_fields").alias("n_fields"),
            F.sum("n_untimed").alias("n_untimed"),
        )
    )


def point_lag_by_topic(lines: DataFrame) -> DataFrame:
    """Per topic: lines with a time and their exact minimum, median, 99th percentile and maximum lag."""
    timed = lines.filter(F.col("time_ns").isNotNull())
    bounds = timed.groupBy("topic").agg(F.min("lag_us").alias("min_lag_us"), F.max("lag_us").alias("max_lag_us"))
    pct = exact_percentiles(timed, ["topic"], "lag_us", {"p50_lag_us": 50.0, "p99_lag_us": 99.0})
    return pct.join(bounds, "topic").select(
        "topic", F.col("n").alias("n_lines"), "min_lag_us", "p50_lag_us", "p99_lag_us", "max_lag_us"
    )


def late_points(lines: DataFrame, threshold_us: int = HOUR_US) -> DataFrame:
    """Accepted point lines received more than ``threshold_us`` after their own time.

    Takes ``landed_lines``: copies are dropped among the late lines alone.
    """
    return lines.filter(F.col("lag_us") > F.lit(int(threshold_us))).select(
        "msg_id", "env_idx", "line_idx", "topic", "series_key", "time_ns", "received_at", "lag_us"
    ).dropDuplicates(LINE_KEY)


def future_points(lines: DataFrame) -> DataFrame:
    """Accepted point lines stamped later than their receipt, from ``landed_lines`` like ``late_points``."""
    return lines.filter(F.col("lag_us") < 0).select(
        "msg_id",
        "env_idx",
        "line_idx",
        "topic",
        "series_key",
        "time_ns",
        "received_at",
        (-F.col("lag_us")).alias("ahead_us"),
    ).dropDuplicates(LINE_KEY)


def untimed_points(outcomes: DataFrame) -> DataFrame:
    """Per topic: accepted point lines, those without a time, and their share."""
    out = (
        outcomes.filter(F.col("n_lines") > 0)
        .groupBy("topic")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_untimed").alias("n_untimed"))
    )
    return out.withColumn("untimed_share", (F.col("n_untimed") / F.col("n_lines")).cast("double"))


def approx_lag_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: exact line count and estimated 50th, 95th and 99th lag percentiles."""
    timed = lines.filter(F.col("time_ns").isNotNull())
    q = F.percentile_approx("lag_us", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("topic").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q")).select(
        "topic",
        "n_lines",
        F.col("q")[0].cast("bigint").alias("p50_lag_us"),
        F.col("q")[1].cast("bigint").alias("p95_lag_us"),
        F.col("q")[2].cast("bigint").alias("p99_lag_us"),
    )
