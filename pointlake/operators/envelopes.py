"""Envelope-level views of validated messages: shapes, checks, the accepted
prefix, dead letters, write batches and item counts.

All of them read the output of ``messages.analyze_messages``; each exploded
view keeps the ``env_idx`` position from 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointlake.operators.messages import analyze_messages, dedupe_messages, spread_by_message


def validated(messages: DataFrame, columns: list[str], parsed: bool = False) -> DataFrame:
    """De-duplicate, keep ``columns`` plus the payload, and validate.

    Used where the output carries payload-sized data (points, lines, dead
    letters): the log is shuffled once on ``msg_id`` and all later work is
    per message. Lines have their full parse only if ``parsed``.
    """
    wanted = list(dict.fromkeys(["msg_id", *columns, "payload"]))
    return analyze_messages(dedupe_messages(spread_by_message(messages.select(*wanted))), parsed)


def analyzed_rows(messages: DataFrame, columns: list[str], parsed: bool = True) -> DataFrame:
    """Validate every landed row without de-duplicating first.

    Copies of a message are identical, so validating each copy gives
    identical verdicts; callers reduce to narrow per-message or per-line rows
    and de-duplicate those, which shuffles a few dozen bytes per message
    instead of its payload.
    """
    wanted = list(dict.fromkeys(["msg_id", *columns, "payload"]))
    return analyze_messages(spread_by_message(messages.select(*wanted)), parsed)


def without_good_payloads(analyzed: DataFrame) -> DataFrame:
    """``analyzed`` with the payloads of rejected messages only: the envelopes hold the text of all others."""
    return analyzed.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))


def _kept(col: str = "envs"):
    return F.slice(col, 1, F.greatest(F.col("n_kept"), F.lit(0)))


def _sum_over(arr, fn):
    return F.coalesce(F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + fn(x)), F.lit(0).cast("bigint"))


def outcomes(messages: DataFrame, *keep: str) -> DataFrame:
    """One narrow row per distinct message with its verdict and what it wrote.

    Columns: ``msg_id``, ``keep``, ``reason``, ``n_envelopes``, ``n_kept``,
    ``failed_env_idx``, ``n_items`` (data items of accepted envelopes),
    ``n_lines`` (point lines of accepted envelopes), ``n_fields`` (their
    distinct field keys) and ``n_untimed`` (point lines without a time).
    Counts are computed inside the message's arrays, so no line is exploded.
    """
    rows = analyzed_rows(messages, list(keep))
    kept = _kept()

    def point_lines(e):
        return F.filter(e["lines"], lambda p: p["status"] == "point")

    summary = rows.select(
        "msg_id",
        *keep,
        "reason",
        "n_envelopes",
        "n_kept",
        "failed_env_idx",
        _sum_over(kept, lambda e: e["n_data"]).alias("n_items"),
        _sum_over(kept, lambda e: F.size(point_lines(e))).alias("n_lines"),
        _sum_over(kept, lambda e: F.coalesce(
            F.aggregate(point_lines(e), F.lit(0).cast("bigint"), lambda a, p: a + p["n_fields"]),
            F.lit(0).cast("bigint"))).alias("n_fields"),
        _sum_over(kept, lambda e: F.size(F.filter(point_lines(e), lambda p: p["time_ns"].isNull()))).alias(
            "n_untimed"
        ),
    )
    return summary.dropDuplicates(["msg_id"])


def _explode_envs(analyzed: DataFrame, *keep: str) -> DataFrame:
    """One row per envelope.

    ``explode_outer`` plus a filter on the exploded value, rather than
    ``explode``: for ``explode`` the optimizer infers a ``size(envs) > 0``
    filter below the generator and inlines the whole validation expression
    into it, so every payload would be parsed several times.
    """
    exploded = analyzed.select(*keep, "n_kept", F.explode_outer("envs").alias("e"))
    return exploded.filter(F.col("e").isNotNull())


def explode_envelopes(analyzed: DataFrame) -> DataFrame:
    """One row per element of each payload array: position, kind, mode and data length."""
    return _explode_envs(analyzed, "msg_id").select(
        "msg_id",
        F.col("e.env_idx").cast("int").alias("env_idx"),
        F.col("e.kind").alias("kind"),
        F.col("e.mode").alias("mode"),
        F.col("e.n_data").cast("int").alias("n_data"),
    )


def check_mode(analyzed: DataFrame) -> DataFrame:
    """Per envelope: true iff it is an object whose ``mode`` is the JSON string ``line``."""
    return _explode_envs(analyzed, "msg_id").select(
        "msg_id",
        F.col("e.env_idx").cast("int").alias("env_idx"),
        ((F.col("e.kind") == "object") & F.col("e.mode_ok")).alias("mode_ok"),
    )


def check_data(analyzed: DataFrame) -> DataFrame:
    """Per envelope: whether ``data`` is a non-empty list, and whether all items are strings."""
    return _explode_envs(analyzed, "msg_id").select(
        "msg_id",
        F.col("e.env_idx").cast("int").alias("env_idx"),
        F.col("e.data_ok").alias("data_ok"),
        F.col("e.all_strings").alias("all_strings"),
    )


def accept_prefix(analyzed: DataFrame) -> DataFrame:
    """Per message: envelopes seen, envelopes kept, and why the rest were refused."""
    return analyzed.select("msg_id", "n_envelopes", "n_kept", "reason", "failed_env_idx")


def reject_messages(analyzed: DataFrame) -> DataFrame:
    """Dead-letter rows: one reason per failed message, with its original payload.

    The verdict passes through ``explode_outer`` before the filter, because a
    filter on ``reason`` itself would be copied below the validation.
    """
    failed = F.when(F.col("reason").isNotNull(), F.array(F.struct("reason", F.col("failed_env_idx").alias("env_idx"), "n_kept")))
    rows = analyzed.select("msg_id", "topic", "received_at", "payload", F.explode_outer(failed).alias("f"))
    return rows.filter(F.col("f").isNotNull()).select("msg_id", "topic", "received_at", "f.reason", "f.env_idx", "f.n_kept", "payload")


def accepted_envelopes(analyzed: DataFrame, *keep: str) -> DataFrame:
    """One row per accepted envelope (those before the first failing one)."""
    exploded = analyzed.select(
        *keep, F.explode_outer(F.slice("envs", 1, F.greatest(F.col("n_kept"), F.lit(0)))).alias("e")
    )
    return exploded.filter(F.col("e").isNotNull())


def join_lines(analyzed: DataFrame) -> DataFrame:
    """Write batch of each accepted envelope: its items joined by single newlines."""
    return accepted_envelopes(analyzed, "msg_id").select(
        "msg_id",
        F.col("e.env_idx").cast("int").alias("env_idx"),
        F.col("e.batch").alias("batch"),
        F.col("e.n_data").cast("int").alias("n_items"),
    )


def count_points(analyzed: DataFrame) -> DataFrame:
    """Items written by each accepted envelope; counts list items, not stored points."""
    return accepted_envelopes(analyzed, "msg_id", "topic").select(
        "msg_id",
        "topic",
        F.col("e.env_idx").cast("int").alias("env_idx"),
        F.col("e.n_data").cast("int").alias("n_points"),
    )
