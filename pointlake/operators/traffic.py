"""Traffic analytics over the message log: per-topic acceptance, sizes,
rates, hierarchy roll-ups, redeliveries and sessions.

Every query counts distinct messages (``msg_id``). Aggregations are grouped on
topics or time units with map-side partial aggregation, so a topic holding a
large share of the traffic is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointlake.functions.timeutil import US_PER_MINUTE, day_of_ts, floor_div, truncate_ts
from pointlake.operators.messages import dedupe_messages


def _distinct(messages: DataFrame, *cols) -> DataFrame:
    """Narrow per-message rows: project first, then de-duplicate on ``msg_id``.

    Columns derived from the payload (its length, its digest) are computed
    before the shuffle, so payload bytes never cross the network here.
    """
    return dedupe_messages(messages.select("msg_id", *cols))


def points_per_topic(outcomes: DataFrame) -> DataFrame:
    """Accepted messages, envelopes and data items on each topic; failing topics show zeros.

    Reads ``envelopes.outcomes`` rows (one per distinct message).
    """
    return outcomes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("reason").isNotNull().cast("bigint")).alias("n_rejected"),
        F.sum(F.col("n_kept").cast("bigint")).alias("n_envelopes"),
        F.sum("n_items").alias("n_points"),
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected messages by reason: counts, topics, kept envelopes and receipt span."""
    return rejects.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("topic").alias("n_topics"),
        F.sum(F.col("n_kept").cast("bigint")).alias("n_kept_envelopes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def reject_reasons_by_day(rejected: DataFrame) -> DataFrame:
    """Dead letters per UTC receipt day, topic and reason.

    A device fleet that starts sending bad batches shows up as a new reason
    on its topics from one day on. Reads rejected ``envelopes.outcomes`` rows;
    grouped with map-side partial aggregation, so a hot topic is combined
    before the shuffle.
    """
    return rejected.groupBy(day_of_ts(F.col("received_at")).alias("day"), "topic", "reason").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("n_kept").cast("bigint")).alias("n_kept_envelopes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def top_reason(count_col: str = "n", reason_col: str = "reason") -> F.Column:
    """Most frequent reason, ties going to the smallest reason text."""
    return F.min_by(F.col(reason_col), F.struct(-F.col(count_col), F.col(reason_col)))


def reject_rate_by_topic(outcomes: DataFrame) -> DataFrame:
    """Share of each topic's messages that were rejected, with the most frequent reason.

    Counted per (topic, reason) first, so a hot topic is combined map-side
    and the second aggregation sees at most nine rows per topic.
    """
    per_reason = outcomes.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))
    rejected = F.col("reason").isNotNull()
    out = per_reason.groupBy("topic").agg(
        F.sum("n").alias("n_messages"),
        F.sum(F.when(rejected, F.col("n")).otherwise(0)).cast("bigint").alias("n_rejected"),
        F.min_by(F.when(rejected, F.col("reason")), F.struct((~rejected), -F.col("n"), F.col("reason"))).alias(
            "top_reason"
        ),
    )
    return out.select(
        "topic",
        "n_messages",
        "n_rejected",
        (F.col("n_rejected") / F.col("n_messages")).cast("double").alias("reject_rate"),
        "top_reason",
    )


def message_size_by_topic(messages: DataFrame) -> DataFrame:
    """Payload size profile per topic, in bytes."""
    sized = _distinct(messages, "topic", F.octet_length("payload").cast("bigint").alias("b"))
    out = sized.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum("b").alias("total_bytes"),
        F.min("b").alias("min_bytes"),
        F.max("b").alias("max_bytes"),
    )
    return out.withColumn("mean_bytes", (F.col("total_bytes") / F.col("n_messages")).cast("double"))


def topic_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per topic."""
    return _distinct(messages, "topic").groupBy("topic").agg(F.count(F.lit(1)).alias("n_messages"))


def top_topics(messages: DataFrame, k: int = 10) -> DataFrame:
    """Topics ranked by message count; every topic with rank <= k (ties may add rows).

    ``rank = 1 + number of topics with strictly more messages``. A topic has
    rank <= k exactly when its count is at least the k-th largest count, which
    a scalar subquery over a top-k (bounded per task) provides; ranks are then
    computed over the distinct counts of the survivors, at most ``k`` values.
    """
    counts = topic_counts(messages)
    kth = counts.orderBy(F.col("n_messages").desc()).limit(int(k)).select(F.min("n_messages")).scalar()
    survivors = counts.filter(F.col("n_messages") >= kth)
    per_count = survivors.groupBy("n_messages").agg(F.count(F.lit(1)).alias("c"))
    ranks = per_count.select(
        "n_messages",
        (
            F.lit(1)
            + F.coalesce(
                F.sum("c").over(Window.orderBy(F.col("n_messages").desc()).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            )
        )
        .cast("int")
        .alias("rank"),
    )
    return survivors.join(F.broadcast(ranks), "n_messages").select("topic", "n_messages", "rank")


def messages_per_minute(messages: DataFrame) -> DataFrame:
    """Arrival rate per UTC minute: messages, bytes, distinct topics and redeliveries."""
    m = _distinct(messages, "topic", F.octet_length("payload").alias("size"), "received_at", "dup")
    per_topic = m.groupBy(truncate_ts(F.col("received_at"), US_PER_MINUTE).alias("minute"), "topic").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("size").cast("bigint").alias("b"),
        F.sum(F.col("dup").cast("bigint")).alias("d"),
    )
    return per_topic.groupBy("minute").agg(
        F.sum("n").alias("n_messages"),
        F.sum("b").alias("n_bytes"),
        F.count(F.lit(1)).alias("n_topics"),
        F.sum("d").alias("n_redelivered"),
    )


def topic_level_rollup(messages: DataFrame) -> DataFrame:
    """Messages credited to every prefix of the topic hierarchy (empty levels kept)."""
    counts = topic_counts(messages)
    levels = counts.select("n_messages", F.split("topic", "/", -1).alias("lv"))
    prefixes = levels.select(
        "n_messages",
        F.posexplode(F.transform("lv", lambda x, i: F.array_join(F.slice("lv", 1, i + 1), "/"))).alias("d0", "prefix"),
    )
    return prefixes.groupBy("prefix", (F.col("d0") + 1).cast("int").alias("depth")).agg(
        F.sum("n_messages").alias("n_messages")
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Groups of distinct messages with the same topic and identical payload bytes.

    Payloads are compared by their SHA-256 digest and byte length, computed
    before the shuffle, so grouping moves 40 bytes per message instead of the
    payload.
    """
    m = _distinct(
        messages,
        "topic",
        F.sha2("payload", 256).alias("digest"),
        F.octet_length("payload").alias("size"),
        "received_at",
        "dup",
    )
    groups = m.groupBy("topic", "digest", "size").agg(
        F.min("msg_id").alias("first_msg_id"),
        F.count(F.lit(1)).alias("n_copies"),
        F.array_sort(F.collect_list("msg_id")).alias("msg_ids"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.sum(F.col("dup").cast("bigint")).alias("n_dup_flag"),
    )
    return groups.filter(F.col("n_copies") >= 2).select(
        "first_msg_id", "topic", "n_copies", "msg_ids", "first_received", "last_received", "n_dup_flag"
    )


def device_sessions(messages: DataFrame, gap_us: int = 5 * US_PER_MINUTE) -> DataFrame:
    """Sessions of each topic's traffic separated by silences longer than ``gap_us``.

    Messages in one time bucket of width ``gap_us`` are less than ``gap_us``
    apart, so sessions are runs of non-empty buckets; per-bucket minima,
    maxima and counts (partially aggregated) are all that a window per topic
    has to order.
    """
    m = _distinct(messages, "topic", "received_at").select("topic", F.unix_micros("received_at").alias("us"))
    buckets = m.groupBy("topic", floor_div(F.col("us"), gap_us).alias("b")).agg(
        F.min("us").alias("lo"), F.max("us").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("topic").orderBy("b")
    starts = buckets.withColumn(
        "start", F.coalesce((F.col("lo") - F.lag("hi").over(w)) > F.lit(int(gap_us)), F.lit(True)).cast("int")
    )
    sessions = starts.withColumn("session", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("topic", "session").agg(
        F.timestamp_micros(F.min("lo")).alias("session_start"),
        F.timestamp_micros(F.max("hi")).alias("session_end"),
        F.sum("n").alias("n_messages"),
    ).drop("session")


def approx_distinct_topics(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC receipt day: exact distinct messages and an estimate of distinct topics."""
    m = _distinct(messages, "topic", "received_at")
    return m.groupBy(day_of_ts(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("topic", rsd).alias("n_topics_est"),
    )
