"""Streaming ingestion, de-duplication, running counts, last values and alerts.

All jobs take the message log's folder (or file) and a target folder, start
their queries with checkpoints under the target, and by default run with
``availableNow``: process everything available, then stop. Restarting with
the same target resumes from the checkpoints, so rows are neither repeated
nor lost.

De-duplication on ``msg_id`` is a stateful ``dropDuplicates`` without a
watermark, because landed copies may arrive arbitrarily far apart; its state
holds one key per message, which is why the RocksDB state store is selected
when the session has not chosen one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointlake import schemas
from pointlake.functions.timeutil import US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, floor_to, ns_to_us, truncate_ts
from pointlake.operators import deliveries
from pointlake.operators import envelopes as E
from pointlake.operators import messages as M
from pointlake.operators import points as P
from pointlake.sources import read_messages, sinks

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HDFS_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
# Micro-batches that a keyed table keeps on their own before it merges them.
RECENT = 16
FILES_PER_FOLDER = 4


def _prepare(spark: SparkSession) -> None:
    current = spark.conf.get(STATE_STORE_CONF, None)
    if current in (None, "", HDFS_PROVIDER):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _source(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    _prepare(spark)
    return read_messages(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)


def _await(queries: list, wait: bool) -> list:
    if wait:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return queries


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, partition_by: list[str] | None = None):
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start(path)


def ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    pattern: str = "#",
    org: str = "orion-metals",
    bucket: str = "telemetry",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> dict[str, str]:
    """Continuously ingest the log into ``target``/points, /rejects and /receipts.

    Each output is its own query with its own checkpoint, so the outputs
    commit independently and a restart resumes each where it stopped. A bad
    message is a rejects row; it never fails a micro-batch. Returns the
    output paths.
    """
    target = target.rstrip("/")
    paths = {name: f"{target}/{name}" for name in ("points", "rejects", "receipts")}

    def matching() -> DataFrame:
        return M.filter_topic(_source(spark, source, max_files_per_trigger), pattern)

    points = P.extract_points(E.validated(matching(), ["topic", "received_at"]), org, bucket)
    # A micro-batch adds at most FILES_PER_FOLDER files to a folder, which also spreads a hot one over as many tasks.
    clustered = sinks.spread(sinks.in_folders(points.select(*schemas.POINT_COLUMNS)), schemas.POINT_PARTITIONS, FILES_PER_FOLDER, "msg_id")
    rejects = sinks.with_received_day(E.reject_messages(E.validated(matching(), ["topic", "received_at"])))
    receipts = M.receipt_log(matching())
    queries = [
        _file_sink(clustered, paths["points"], f"{target}/_checkpoints/points", trigger, schemas.POINT_PARTITIONS),
        _file_sink(rejects, paths["rejects"], f"{target}/_checkpoints/rejects", trigger, sinks.REJECT_PARTITIONS),
        _file_sink(receipts, paths["receipts"], f"{target}/_checkpoints/receipts", trigger),
    ]
    _await(queries, wait)
    return paths


def dedupe_stream(
    spark: SparkSession,
    source: str,
    target: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> str:
    """Emit each ``msg_id`` once, at its first arrival, to an append-only table."""
    target = target.rstrip("/")
    distinct = M.dedupe_messages(_source(spark, source, max_files_per_trigger))
    q = _file_sink(distinct, f"{target}/messages", f"{target}/_checkpoints/messages", trigger)
    _await([q], wait)
    return f"{target}/messages"


class KeyedTable(NamedTuple):
    """A table that holds, for every key, the row largest in ``order``.

    It is a Parquet folder with a fixed number of parts: one for each of the last ``RECENT`` micro-batches, and two
    for everything before, which are merged in turn. Each part is replaced when its turn comes again. By then its
    rows are in a merged part, so the other parts always hold the whole table: a write
    that fails, or a reader that meets one, misses nothing.
    """

    columns: str
    keys: list[str]
    order: list[str]


_VALUES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.VALUE_FIELDS)
LATEST_VALUES = KeyedTable(
    f"org string, bucket string, series_key string, field string, time_ns long, received_at timestamp, msg_id long, env_idx int, line_idx int, {_VALUES}",
    ["org", "bucket", "series_key", "field"],
    ["time_ns", "received_at", "msg_id", "env_idx", "line_idx"],
)
HOURLY_COUNTS = KeyedTable(
    "topic string, hour timestamp, n_messages long, n_rejected long, n_points long, batch_id long", ["topic", "hour"], ["batch_id"]
)
REJECT_COUNTS = KeyedTable(
    "topic string, window_start timestamp, reason string, n long, batch_id long", ["topic", "window_start", "reason"], ["batch_id"]
)

MINUTE_COUNTS = KeyedTable("measurement string, minute timestamp, n_points long, batch_id long", ["measurement", "minute"], ["batch_id"])
HEARD_SPANS = KeyedTable(
    "topic string, span long, first_heard timestamp, last_heard timestamp, batch_id long", ["topic", "span"], ["batch_id"]
)


def _last_rows(rows: DataFrame, table: KeyedTable) -> DataFrame:
    others = [c for c in StructType.fromDDL(table.columns).names if c not in table.keys]
    last = rows.groupBy(*table.keys).agg(F.max_by(F.struct(*others), F.struct(*table.order)).alias("w"))
    return last.select(*table.keys, "w.*")


def upsert_keyed(updates: DataFrame, batch_id: int, path: str, table: KeyedTable) -> None:
    """Add one micro-batch to the keyed table at ``path``; batches are numbered from 0 without gaps.

    A batch is computed once and adds only its own rows. Every ``RECENT`` batches all parts are merged into one.
    The last row is a maximum, so a repeated batch changes nothing.
    """
    spark = updates.sparkSession
    _last_rows(updates, table).write.mode("overwrite").parquet(f"{path}/part=recent-{batch_id % RECENT}")
    if batch_id % RECENT == RECENT - 1:
        side = f"merged-{batch_id // RECENT % 2}"
        others = _keyed_parts(spark, path, table).where(F.col("part") != side)
        _last_rows(others, table).write.mode("overwrite").parquet(f"{path}/part={side}")


def _keyed_parts(spark: SparkSession, path: str, table: KeyedTable) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(f"{table.columns}, part string")).parquet(path)


def read_keyed(spark: SparkSession, path: str, table: KeyedTable) -> DataFrame:
    """The last row of every key."""
    return _last_rows(_keyed_parts(spark, path, table), table)


def _foreach_upsert(df: DataFrame, path: str, checkpoint: str, table: KeyedTable, output_mode: str, trigger: dict | None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        if "batch_id" in table.order:
            batch = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        upsert_keyed(batch, batch_id, path, table)

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(writer, trigger).start()


def latest_values_stream(
    spark: SparkSession,
    source: str,
    target: str,
    org: str = "orion-metals",
    bucket: str = "telemetry",
    pattern: str = "#",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> str:
    """Keep ``target``/latest: per series field, the point with the largest time.

    Among equal times the largest ``(received_at, msg_id, env_idx,
    line_idx)`` wins, a total order, so the table does not depend on
    micro-batch boundaries or arrival order. Landed copies need no state:
    taking a maximum twice changes nothing.
    """
    target = target.rstrip("/")
    rows = M.filter_topic(_source(spark, source, max_files_per_trigger), pattern)
    points = P.extract_points(E.analyze_messages(rows.select("msg_id", "topic", "received_at", "payload"), parsed=False), org, bucket)
    latest = points.select(*LATEST_VALUES.keys, *LATEST_VALUES.order, *schemas.VALUE_COLUMNS)
    q = _foreach_upsert(latest, f"{target}/latest", f"{target}/_checkpoints/latest", LATEST_VALUES, "append", trigger)
    _await([q], wait)
    return f"{target}/latest"


def _stream_outcomes(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    distinct = M.dedupe_messages(
        _source(spark, source, max_files_per_trigger).select("msg_id", "topic", "received_at", "payload")
    )
    rows = E.analyze_messages(distinct, parsed=False)
    kept = F.slice("envs", 1, F.greatest(F.col("n_kept"), F.lit(0)))
    items = F.coalesce(F.aggregate(kept, F.lit(0).cast("bigint"), lambda a, e: a + e["n_data"]), F.lit(0).cast("bigint"))
    return rows.select("msg_id", "topic", "received_at", "reason", items.alias("n_items"))


def topic_hourly_counts_stream(
    spark: SparkSession,
    source: str,
    target: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> str:
    """Running per-topic hourly message, reject and data-item counts in ``target``/hourly.

    A checkpointed stateful aggregation in update mode; each micro-batch's
    changed groups are upserted, the newer running total replacing the older.
    """
    target = target.rstrip("/")
    out = _stream_outcomes(spark, source, max_files_per_trigger)
    counts = out.groupBy("topic", truncate_ts(F.col("received_at"), US_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("reason").isNotNull().cast("bigint")).alias("n_rejected"),
        F.sum("n_items").alias("n_points"),
    )
    q = _foreach_upsert(counts, f"{target}/hourly", f"{target}/_checkpoints/hourly", HOURLY_COUNTS, "update", trigger)
    _await([q], wait)
    return f"{target}/hourly"


def reject_counts(messages: DataFrame, window_us: int) -> DataFrame:
    """Rejected messages per topic, fixed window and reason."""
    distinct = M.dedupe_messages(messages.select("msg_id", "topic", "received_at", "payload"))
    # Not a filter on ``reason``: the optimizer would copy the whole validation into it.
    rejects = E.reject_messages(E.analyze_messages(distinct, parsed=False))
    window_start = F.timestamp_micros(floor_to(F.unix_micros("received_at"), window_us))
    return rejects.groupBy("topic", window_start.alias("window_start"), "reason").agg(F.count(F.lit(1)).alias("n"))


def reject_counts_stream(
    spark: SparkSession,
    source: str,
    target: str,
    window_us: int = 5 * US_PER_MINUTE,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> str:
    """Running rejected-message counts per topic, fixed window and reason in ``target``/rejects."""
    target = target.rstrip("/")
    counts = reject_counts(_source(spark, source, max_files_per_trigger), window_us)
    q = _foreach_upsert(counts, f"{target}/rejects", f"{target}/_checkpoints/rejects", REJECT_COUNTS, "update", trigger)
    _await([q], wait)
    return f"{target}/rejects"


def reject_alerts(counts: DataFrame, threshold: int = 3) -> DataFrame:
    """Topic windows with at least ``threshold`` rejected messages, and their most frequent reason."""
    per_window = counts.groupBy("topic", "window_start").agg(
        F.sum("n").alias("n_rejected"),
        F.min_by("reason", F.struct(-F.col("n"), F.col("reason"))).alias("top_reason"),
    )
    return per_window.filter(F.col("n_rejected") >= F.lit(int(threshold)))


def points_per_minute_stream(
    spark: SparkSession,
    source: str,
    target: str,
    org: str = "orion-metals",
    bucket: str = "telemetry",
    pattern: str = "#",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> str:
    """Points per measurement and minute of their own time, kept current with every micro-batch.

    Running counts, like ``topic_hourly_counts_stream``: points that arrive late raise the count of their minute, so
    none is lost however late it is and whatever the clocks of other devices say.
    """
    target = target.rstrip("/")
    rows = M.filter_topic(_source(spark, source, max_files_per_trigger), pattern)
    points = P.extract_points(E.validated(rows, ["topic", "received_at"]), org, bucket)
    minute = F.timestamp_micros(floor_to(ns_to_us(F.col("time_ns")), US_PER_MINUTE))
    counts = points.groupBy("measurement", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n_points"))
    q = _foreach_upsert(counts, f"{target}/per_minute", f"{target}/_checkpoints/per_minute", MINUTE_COUNTS, "update", trigger)
    _await([q], wait)
    return f"{target}/per_minute"


def read_points_per_minute(spark: SparkSession, path: str) -> DataFrame:
    """``measurement, minute, minute_end, n_points`` as of the last micro-batch."""
    return read_keyed(spark, path, MINUTE_COUNTS).select(
        "measurement", "minute", (F.col("minute") + F.expr("interval 1 minute")).alias("minute_end"), "n_points"
    )


def heard_topics_stream(
    spark: SparkSession,
    source: str,
    target: str,
    gap_us: int = US_PER_DAY,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> str:
    """Keep in ``target``/heard when each topic was heard, for ``deliveries.topic_silences``.

    Alerts are read from this table with the same ``gap_us`` at any time, so a silence shows while it lasts. A late message
    corrects the silences around it. Landed copies change no first or last time.
    """
    target = target.rstrip("/")
    spans = deliveries.heard_spans(_source(spark, source, max_files_per_trigger).select("topic", "received_at"), gap_us)
    q = _foreach_upsert(spans, f"{target}/heard", f"{target}/_checkpoints/heard", HEARD_SPANS, "update", trigger)
    _await([q], wait)
    return f"{target}/heard"


def deliveries_stream(
    spark: SparkSession,
    source: str,
    target: str,
    pattern: str = "#",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
) -> str:
    """Append a narrow row per landed message to ``target``/deliveries, for ``deliveries.redelivery_pairs``.

    An original may land long after its redelivery, so pairs are made when they are read. A join of two streams
    would have to keep all messages as state for that, and to return every earlier original of a redelivery.
    """
    target = target.rstrip("/")
    facts = deliveries.delivery_facts(_source(spark, source, max_files_per_trigger), pattern)
    q = _file_sink(facts, f"{target}/deliveries", f"{target}/_checkpoints/deliveries", trigger)
    _await([q], wait)
    return f"{target}/deliveries"


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    schema = "msg_id long, topic string, body string, received_at timestamp, dup boolean, n_restamped long"
    return spark.read.schema(schema).parquet(path)
