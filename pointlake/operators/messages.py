"""Operators on the message log: de-duplication, topic filters, receipts and
the per-message validation that everything downstream builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointlake.functions import payloads as P
from pointlake.functions.topics import topic_matches
from pointlake.session import ensure_settings


def spread_by_message(messages: DataFrame) -> DataFrame:
    """Hash-partition a batch log on ``msg_id`` before the CPU-bound parsing.

    Parsing then uses every core however many files the log landed in, and a
    later de-duplication on ``msg_id`` needs no second shuffle.
    """
    return messages if messages.isStreaming else messages.repartition("msg_id")


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``.

    Rows sharing a ``msg_id`` are landed copies of one message, so any one is
    kept. Broker redeliveries carry a new ``msg_id`` and stay. This is the
    one shuffle of ingestion (hash-partitioned on ``msg_id``, with map-side
    partial de-duplication); everything after it is per message.
    """
    return messages.dropDuplicates(["msg_id"])


def filter_topic(messages: DataFrame, pattern: str) -> DataFrame:
    """Rows whose topic matches a subscription filter; raises for an invalid filter."""
    return messages.filter(topic_matches(F.col("topic"), pattern))


def receipt_log(messages: DataFrame) -> DataFrame:
    """Time and topic of every delivered message, valid or not; the payload is never read."""
    return dedupe_messages(messages.select("msg_id", "received_at", "topic"))


def analyze_messages(messages: DataFrame, parsed: bool = True) -> DataFrame:
    """Add the validation verdict of each message row.

    Added columns: ``status`` (``ok``, ``invalid_utf8``, ``invalid_json``),
    ``top_kind``, ``n_elements``, ``n_envelopes``, ``n_kept``, ``reason``,
    ``failed_env_idx`` and ``envs`` (see ``payloads.envelopes``). Checks run in
    order and the first failure ends the message; the envelopes before it are
    kept. Top levels ``[]``, ``{}`` and ``""`` pass with nothing. Unless ``parsed``,
    envelopes have their text only, not parsed lines, which takes much less time.
    """
    ensure_settings(messages.sparkSession)
    base = messages.columns
    text = messages.withColumn("_text", P.strict_text(F.col("payload")))
    hashed = text.withColumn("_hash", F.xxhash64("_text"))
    if parsed:
        quick = hashed.withColumn("_plain", F.lit(None))
    else:
        # Most payloads hold good lines only, which shows at once. The others go through every check.
        read = hashed.withColumn("_read", P.typed_parse(F.col("_text"), F.col("_hash")))
        quick = read.withColumn("_plain", P.plain_envelopes(F.col("_read"), F.col("_hash"))).drop("_read")
    plain = F.col("_plain").isNotNull()
    guarded = quick.withColumn("_guard", P.guarded_parse(F.when(~plain, F.col("_text")), F.col("_hash")))
    doc = guarded.select(
        *base,
        "_text",
        "_plain",
        F.when(P.guard_ok(F.col("_guard"), F.col("_hash")), F.col("_guard")[0]).alias("_doc"),
    )
    kinds = doc.select(
        *base,
        F.when(plain, "ok")
        .when(F.col("_text").isNull(), "invalid_utf8")
        .when(F.col("_doc").isNull(), "invalid_json")
        .otherwise("ok")
        .alias("status"),
        F.when(plain, "array").when(F.col("_doc").isNotNull(), P.top_kind(F.col("_text"))).alias("top_kind"),
        "_plain",
        "_doc",
    )
    shaped = kinds.select(
        *base,
        "status",
        "top_kind",
        "_plain",
        F.when(F.col("top_kind") == "array", F.try_variant_get("_doc", "$", "array<variant>")).alias("_elements"),
        F.when(
            F.col("top_kind") == "object", F.size(F.try_variant_get("_doc", "$", "map<string,variant>"))
        ).alias("_n_keys"),
        F.when(F.col("top_kind") == "string", F.try_variant_get("_doc", "$", "string") == "").alias("_empty_str"),
    )
    n_listed = F.size("_elements") if parsed else F.when(plain, F.size("_plain")).otherwise(F.size("_elements"))
    checks = P.envelopes(F.col("_elements"), parsed)
    checked = shaped.select(
        *base,
        "status",
        "top_kind",
        F.coalesce(n_listed, F.col("_n_keys")).cast("int").alias("n_elements"),
        F.coalesce(n_listed, F.lit(0)).cast("int").alias("n_envelopes"),
        (
            (F.col("top_kind") == "array")
            | ((F.col("top_kind") == "object") & (F.col("_n_keys") == 0))
            | F.coalesce(F.col("_empty_str"), F.lit(False))
        ).alias("_passes_top"),
        (checks if parsed else F.when(plain, P.accepted(F.col("_plain"))).otherwise(checks)).alias("envs"),
    )
    first_fail = F.array_position(F.transform("envs", lambda s: s["verdict"].isNotNull()), True).cast("int")
    verdict = checked.withColumn("_first_fail", F.coalesce(first_fail, F.lit(0)))
    return verdict.select(
        *base,
        "status",
        "top_kind",
        "n_elements",
        "n_envelopes",
        F.when(F.col("_first_fail") > 0, F.col("_first_fail") - 1)
        .otherwise(F.col("n_envelopes"))
        .cast("int")
        .alias("n_kept"),
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.col("_passes_top"), "not_array")
        .when(F.col("_first_fail") > 0, F.element_at("envs", F.col("_first_fail"))["verdict"])
        .alias("reason"),
        F.when(F.col("_first_fail") > 0, F.col("_first_fail") - 1).cast("int").alias("failed_env_idx"),
        "envs",
    )


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Per distinct message: whether the payload is strict UTF-8 JSON, its kind and size."""
    analyzed = analyze_messages(dedupe_messages(messages.select("msg_id", "payload")), parsed=False)
    return analyzed.select("msg_id", "status", "top_kind", "n_elements")
