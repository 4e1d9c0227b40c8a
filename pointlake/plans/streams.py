"""Streaming queries run to completion over the log: each starts its
streaming job with ``availableNow`` into a fresh folder and returns the
final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake import schemas
from pointlake.functions.timeutil import US_PER_DAY
from pointlake.operators import deliveries
from pointlake.sources import sinks, table_path
from pointlake.streaming import jobs


def _source(data_dir: str) -> str:
    return table_path(data_dir, "mqtt_messages")


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingestion of the whole log; returns the points output."""
    paths = jobs.ingest_stream(spark, _source(data_dir), sinks.new_table_dir(spark, "stream-ingest"))
    return sinks.read_points(spark, paths["points"])


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message once, as emitted by the streaming de-duplication."""
    path = jobs.dedupe_stream(spark, _source(data_dir), sinks.new_table_dir(spark, "stream-dedupe"))
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed last-value table after the stream has processed the log."""
    path = jobs.latest_values_stream(spark, _source(data_dir), sinks.new_table_dir(spark, "stream-latest"))
    return jobs.read_keyed(spark, path, jobs.LATEST_VALUES).select(
        "org", "bucket", "series_key", "field", "time_ns", *schemas.VALUE_COLUMNS, "msg_id"
    )


def stream_topic_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-topic hourly counts after the stream has processed the log."""
    path = jobs.topic_hourly_counts_stream(spark, _source(data_dir), sinks.new_table_dir(spark, "stream-hourly"))
    return jobs.read_keyed(spark, path, jobs.HOURLY_COUNTS).select("topic", "hour", "n_messages", "n_rejected", "n_points")


def stream_reject_alerts(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Topic five-minute windows with at least ``threshold`` rejected messages."""
    path = jobs.reject_counts_stream(spark, _source(data_dir), sinks.new_table_dir(spark, "stream-alerts"))
    return jobs.reject_alerts(jobs.read_keyed(spark, path, jobs.REJECT_COUNTS), threshold)


def stream_points_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per measurement and minute after the stream has processed the log."""
    path = jobs.points_per_minute_stream(spark, _source(data_dir), sinks.new_table_dir(spark, "stream-minutes"))
    return jobs.read_points_per_minute(spark, path)


def silent_devices(spark: SparkSession, data_dir: str, gap_us: int = US_PER_DAY) -> DataFrame:
    """Topics that were silent for more than ``gap_us``, 24 hours by default, and when they were heard again."""
    path = jobs.heard_topics_stream(spark, _source(data_dir), sinks.new_table_dir(spark, "stream-heard"), gap_us)
    return deliveries.topic_silences(jobs.read_keyed(spark, path, jobs.HEARD_SPANS), gap_us)


def redelivery_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every redelivered message with its original, the delay, and the readings it stored again under a new time."""
    path = jobs.deliveries_stream(spark, _source(data_dir), sinks.new_table_dir(spark, "stream-deliveries"))
    return deliveries.redelivery_pairs(jobs.read_deliveries(spark, path))


# The same result stated in SQL over the raw tables (DuckDB dialect).
SILENCES_SQL = """
WITH heard AS (
  SELECT topic, received_at AS silent_since, lead(received_at) OVER (PARTITION BY topic ORDER BY received_at) AS resumed_at FROM mqtt_messages
)
SELECT * FROM heard
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM mqtt_messages)) - silent_since > INTERVAL 24 HOUR
"""
