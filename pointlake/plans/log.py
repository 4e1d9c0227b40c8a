"""Queries over the landed message log: reading, validation views, traffic
and arrival timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake import schemas
from pointlake.operators import envelopes as E
from pointlake.operators import messages as M
from pointlake.operators import points as P
from pointlake.operators import timing as T
from pointlake.operators import traffic as TR
from pointlake.sources import sinks as writes
from pointlake.sources import read_messages as read_log
from pointlake.sources import table_path

DEFAULT_FILTER = "site/+/+/telemetry"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "mqtt_messages"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log as landed, repeats included, with its declared schema."""
    return _log(spark, data_dir)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with one row per ``msg_id``, written as a table and read back."""
    path = writes.new_table_dir(spark, "messages")
    writes.write_table(M.dedupe_messages(_log(spark, data_dir)), path)
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def filter_topic(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_FILTER) -> DataFrame:
    """Rows whose topic matches the filter, repeats kept."""
    return M.filter_topic(_log(spark, data_dir), pattern).select("msg_id", "topic", "received_at")


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct message: payload status, top-level kind and element count."""
    rows = E.analyzed_rows(_log(spark, data_dir), [], parsed=False)
    return rows.select("msg_id", "status", "top_kind", "n_elements").dropDuplicates(["msg_id"])


def _per_envelope(spark: SparkSession, data_dir: str, view) -> DataFrame:
    rows = E.analyzed_rows(_log(spark, data_dir), [], parsed=False)
    return view(rows).dropDuplicates(["msg_id", "env_idx"])


def explode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payload array element: position, kind, mode and data length."""
    return _per_envelope(spark, data_dir, E.explode_envelopes)


def check_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per envelope: whether its mode is exactly the string ``line``."""
    return _per_envelope(spark, data_dir, E.check_mode)


def check_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per envelope: whether data is a non-empty list and holds only strings."""
    return _per_envelope(spark, data_dir, E.check_data)


def accept_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct message: envelopes seen and kept, and the reason for the rest."""
    rows = E.analyzed_rows(_log(spark, data_dir), [], parsed=False)
    return E.accept_prefix(rows).dropDuplicates(["msg_id"])


def rejects(messages: DataFrame) -> DataFrame:
    """Dead-letter rows of a message log (one per failed distinct message)."""
    return E.reject_messages(E.validated(messages, ["topic", "received_at"]))


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter rows, appended to a rejects table and read back."""
    path = writes.new_table_dir(spark, "rejects")
    writes.append_rejects(rejects(_log(spark, data_dir)), path)
    return writes.read_rejects(spark, path)


def receipt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and topic of every distinct message, appended to an audit table and read back."""
    path = writes.new_table_dir(spark, "receipts")
    writes.write_table(M.receipt_log(_log(spark, data_dir)), path, mode="append")
    return spark.read.schema(schemas.RECEIPTS).parquet(path)


def join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write batch of each accepted envelope."""
    return E.join_lines(E.validated(_log(spark, data_dir), []))


def count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data items written by each accepted envelope."""
    rows = E.analyzed_rows(_log(spark, data_dir), ["topic"], parsed=False)
    return E.count_points(rows).dropDuplicates(["msg_id", "env_idx"])


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every structurally valid envelope with its parse status."""
    return P.parse_points(E.validated(_log(spark, data_dir), [], parsed=True))


def _outcomes(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return E.outcomes(_log(spark, data_dir), *keep)


def points_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages, envelopes and data items per topic."""
    return TR.points_per_topic(_outcomes(spark, data_dir, "topic"))


def accepted_lines_by_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted point lines and field values per topic and receipt day."""
    return T.accepted_lines_by_topic_day(_outcomes(spark, data_dir, "topic", "received_at"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages summarised by reason."""
    out = _outcomes(spark, data_dir, "topic", "received_at").filter(F.col("reason").isNotNull())
    return TR.reject_summary(out)


def reject_reasons_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per receipt day, topic and reason."""
    out = _outcomes(spark, data_dir, "topic", "received_at").filter(F.col("reason").isNotNull())
    return TR.reject_reasons_by_day(out)


def reject_rate_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each topic's messages that were rejected."""
    return TR.reject_rate_by_topic(_outcomes(spark, data_dir, "topic"))


def message_size_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload size profile per topic."""
    return TR.message_size_by_topic(_log(spark, data_dir))


def top_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The busiest topics by message count, ties at rank ``k`` included."""
    return TR.top_topics(_log(spark, data_dir), k)


def messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival rate per UTC minute."""
    return TR.messages_per_minute(_log(spark, data_dir))


def topic_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages credited to every prefix of the topic hierarchy."""
    return TR.topic_level_rollup(_log(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once under different ids."""
    return TR.duplicate_deliveries(_log(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's traffic split into sessions at silences over five minutes."""
    return TR.device_sessions(_log(spark, data_dir))


def approx_distinct_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact messages and estimated distinct topics."""
    return TR.approx_distinct_topics(_log(spark, data_dir))


def _point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.point_lines(E.analyzed_rows(_log(spark, data_dir), ["topic", "received_at"]))


def _landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.landed_lines(E.analyzed_rows(_log(spark, data_dir), ["topic", "received_at"]))


def point_lag_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact arrival-lag percentiles per topic.

    The exact percentiles read the lags several times (bin counts, then the
    rows of the bins holding each rank, beside the minima and maxima), so the
    narrow ``(topic, time_ns, lag_us)`` rows are written once to the shared
    folder and every pass reads them there instead of parsing the log again.
    """
    lags = _point_lines(spark, data_dir).filter(F.col("time_ns").isNotNull()).select("topic", "time_ns", "lag_us")
    return T.point_lag_by_topic(writes.stage(spark, lags, "lags"))


def late_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted point lines received over an hour after their time."""
    return T.late_points(_landed_lines(spark, data_dir))


def future_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted point lines stamped later than their receipt."""
    return T.future_points(_landed_lines(spark, data_dir))


def untimed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: share of accepted point lines without a time."""
    return T.untimed_points(_outcomes(spark, data_dir, "topic"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated arrival-lag percentiles per topic."""
    return T.approx_lag_quantiles(_point_lines(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the raw log (DuckDB dialect), for the
# queries that need no payload parsing; the tests run them against the Spark
# queries above.

_DISTINCT_MESSAGES_SQL = """
SELECT * FROM mqtt_messages QUALIFY row_number() OVER (PARTITION BY msg_id) = 1
"""
LANDED_LOG_SQL = "SELECT msg_id, topic, payload, received_at, qos, retain, dup FROM mqtt_messages"
DISTINCT_MESSAGES_SQL = f"""
SELECT msg_id, topic, payload, received_at, qos, retain, dup FROM ({_DISTINCT_MESSAGES_SQL}) m
"""
RECEIPTS_SQL = f"SELECT msg_id, received_at, topic FROM ({_DISTINCT_MESSAGES_SQL}) m"
PAYLOAD_SIZES_BY_TOPIC_SQL = f"""
SELECT topic, count(*) AS n_messages, sum(octet_length(payload)) AS total_bytes,
       min(octet_length(payload)) AS min_bytes, max(octet_length(payload)) AS max_bytes,
       sum(octet_length(payload)) / count(*) AS mean_bytes
FROM ({_DISTINCT_MESSAGES_SQL}) m GROUP BY topic
"""
BUSIEST_TOPICS_SQL = f"""
SELECT topic, n_messages, CAST(rank AS INTEGER) AS rank
FROM (SELECT topic, count(*) AS n_messages, rank() OVER (ORDER BY count(*) DESC) AS rank
      FROM ({_DISTINCT_MESSAGES_SQL}) m GROUP BY topic)
WHERE rank <= 10
"""
ARRIVALS_PER_MINUTE_SQL = f"""
SELECT make_timestamp(epoch_us(received_at) // 60000000 * 60000000) AS minute, count(*) AS n_messages,
       sum(octet_length(payload)) AS n_bytes, count(DISTINCT topic) AS n_topics,
       count(*) FILTER (WHERE dup) AS n_redelivered
FROM ({_DISTINCT_MESSAGES_SQL}) m GROUP BY ALL
"""
TOPIC_PREFIX_COUNTS_SQL = f"""
WITH levels AS (
  SELECT string_split(topic, '/') AS lv FROM ({_DISTINCT_MESSAGES_SQL}) m
), credited AS (
  SELECT lv, unnest(generate_series(1, len(lv))) AS depth FROM levels
)
SELECT array_to_string(lv[1:depth], '/') AS prefix, CAST(depth AS INTEGER) AS depth, count(*) AS n_messages
FROM credited GROUP BY ALL
"""
REPEATED_DELIVERIES_SQL = f"""
SELECT min(msg_id) AS first_msg_id, topic, count(*) AS n_copies, list(msg_id ORDER BY msg_id) AS msg_ids,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (WHERE dup) AS n_dup_flag
FROM ({_DISTINCT_MESSAGES_SQL}) m GROUP BY topic, payload HAVING count(*) >= 2
"""
TOPIC_SESSIONS_SQL = f"""
WITH ordered AS (
  SELECT topic, received_at, msg_id,
         CASE WHEN lag(received_at) OVER w IS NULL
                   OR received_at - lag(received_at) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS starts
  FROM ({_DISTINCT_MESSAGES_SQL}) m
  WINDOW w AS (PARTITION BY topic ORDER BY received_at, msg_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY topic ORDER BY received_at, msg_id ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered
)
SELECT topic, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS n_messages
FROM numbered GROUP BY topic, session
"""
DISTINCT_TOPICS_PER_DAY_SQL = f"""
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_messages,
       count(DISTINCT topic) AS n_topics_est
FROM ({_DISTINCT_MESSAGES_SQL}) m GROUP BY ALL
"""
