"""What the timing of deliveries tells: topics that fell silent, and messages that were delivered again.

Both work on narrow facts that a stream keeps, and give the same result in whatever
order and however late the messages landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointlake.functions.timeutil import US_PER_DAY, floor_div
from pointlake.functions.topics import topic_matches
from pointlake.operators.messages import analyze_messages


def heard_spans(messages: DataFrame, gap_us: int) -> DataFrame:
    """``topic, span, first_heard, last_heard``: when each topic was first and last heard in every span of ``gap_us``.

    Two messages of one span are less than ``gap_us`` apart, so nothing else is needed to find longer silences.
    """
    span = floor_div(F.unix_micros("received_at"), gap_us)
    return messages.groupBy("topic", span.alias("span")).agg(F.min("received_at").alias("first_heard"), F.max("received_at").alias("last_heard"))


def topic_silences(heard: DataFrame, gap_us: int) -> DataFrame:
    """Times of more than ``gap_us`` without a message on a topic that had sent before.

    ``resumed_at`` is null while a silence lasts, by the clock of the latest message of any topic.
    """
    later = F.lead("first_heard").over(Window.partitionBy("topic").orderBy("span"))
    clock = heard.agg(F.max("last_heard").alias("now")).scalar()
    ends = heard.select("topic", F.col("last_heard").alias("silent_since"), later.alias("resumed_at"))
    lasted = F.unix_micros(F.coalesce("resumed_at", clock)) - F.unix_micros("silent_since")
    return ends.where(lasted > gap_us)


def delivery_facts(messages: DataFrame, pattern: str = "#") -> DataFrame:
    """``msg_id, topic, body, received_at, dup, n_restamped`` of every landed row.

    ``body`` is a digest of the payload. ``n_restamped`` counts the values that ingestion stores
    under the receipt time because their line has none; only redeliveries are parsed for it.
    """
    taken = F.col("dup") & topic_matches(F.col("topic"), pattern)
    digests = messages.select("msg_id", "topic", "received_at", "dup", F.sha2("payload", 256).alias("body"), F.when(taken, F.col("payload")).alias("payload"))
    envelopes = F.slice("envs", 1, F.greatest(F.col("n_kept"), F.lit(0)))
    untimed = F.filter(F.flatten(F.transform(envelopes, lambda e: e["lines"])), lambda p: (p["status"] == "point") & p["time_ns"].isNull())
    n = F.aggregate(untimed, F.lit(0).cast("long"), lambda total, p: total + p["n_fields"])
    return analyze_messages(digests).select("msg_id", "topic", "body", "received_at", "dup", F.coalesce(n, F.lit(0)).cast("long").alias("n_restamped"))


def redelivery_pairs(facts: DataFrame) -> DataFrame:
    """Every redelivered message with the original that came last before it.

    Originals have the same topic and payload. They are looked up within a day first, and one summary row
    per day carries the last one on, so a payload that is sent over and over (a heartbeat) makes no task hold all its
    messages. Redeliveries without an original keep their row.
    """
    same = ["topic", "body"]
    distinct = facts.dropDuplicates(["msg_id"]).withColumn("d", floor_div(F.unix_micros("received_at"), US_PER_DAY))
    again = facts.where("dup").select(*same).distinct()
    original = F.when(~F.col("dup"), F.struct("received_at", "msg_id"))
    events = distinct.join(again, same, "left_semi").withColumn("original", original)
    earlier = Window.partitionBy(*same, "d").orderBy("received_at", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*same, "d").agg(F.max("original").alias("last"))
    before = Window.partitionBy(*same).orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*same, "d", F.max("last").over(before).alias("carried"))
    seen = events.withColumn("near", F.max("original").over(earlier)).where("dup").join(carried, [*same, "d"])
    found = seen.withColumn("o", F.coalesce("near", "carried"))
    return found.select(
        "msg_id", "topic", F.col("o.msg_id").alias("original_id"), (F.unix_micros("received_at") - F.unix_micros("o.received_at")).alias("delay_us"),
        F.when(F.col("o").isNull(), 0).otherwise(F.col("n_restamped")).alias("n_restamped"),
    )
