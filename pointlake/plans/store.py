"""Queries over the store export: its canonical layout, current contents,
catalog-style listings and time-series analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.functions.timeutil import day_of_ns
from pointlake.operators import machines as MA
from pointlake.operators import series as SE
from pointlake.operators import store as S
from pointlake.plans.ingest import ingest_points
from pointlake.sources import read_messages, read_stored_points, sinks, table_path

DEFAULT_ORG = "orion-metals"
DEFAULT_BUCKET = "telemetry"
POWER_FIELDS = {"watts": "double", "energy_wh": "decimal(20,0)", "phase": "bigint"}


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_points(spark, table_path(data_dir, "stored_points"))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.store_rows(_stored(spark, data_dir))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_points(_rows(spark, data_dir))


def load_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export in the partitioned points layout, written and read back."""
    path = sinks.new_table_dir(spark, "store")
    sinks.write_store(_rows(spark, data_dir), path)
    return sinks.read_store(spark, path)


def latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's contents after repeated writes."""
    return _current(spark, data_dir)


def list_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets holding data, with their organization."""
    return S.list_buckets(_stored(spark, data_dir))


def list_measurements(
    spark: SparkSession,
    data_dir: str,
    org: str = DEFAULT_ORG,
    bucket: str = DEFAULT_BUCKET,
    start_ns: int | None = None,
    stop_ns: int | None = None,
) -> DataFrame:
    """Distinct measurements of one bucket as ``_value``."""
    return S.list_measurements(_stored(spark, data_dir), org, bucket, start_ns, stop_ns)


def union_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bucket's measurement listing twice, an empty listing and a table without ``_value``, concatenated."""
    stored = _stored(spark, data_dir)
    listing = S.list_measurements(stored, DEFAULT_ORG, DEFAULT_BUCKET)
    unknown = S.list_measurements(stored, DEFAULT_ORG, "no such bucket")
    return S.union_values([listing, listing, unknown, S.list_buckets(stored)], spark=spark)


def list_tag_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag keys used in each bucket."""
    return S.list_tag_keys(_stored(spark, data_dir))


def list_tag_values(spark: SparkSession, data_dir: str, key: str = "device") -> DataFrame:
    """Values of one tag key in each bucket."""
    return S.list_tag_values(_stored(spark, data_dir), key)


def list_field_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field keys per measurement with their value types."""
    return S.list_field_keys(_stored(spark, data_dir))


def list_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series of each bucket with its span and size."""
    return S.list_series(_rows(spark, data_dir))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series per measurement and bucket."""
    return S.series_cardinality(_rows(spark, data_dir))


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct series per measurement and bucket."""
    return S.approx_series_cardinality(_rows(spark, data_dir))


def measurement_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-time and write-time span of each measurement per bucket."""
    return S.measurement_time_bounds(_stored(spark, data_dir))


def bucket_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, series, measurements and rewrites per bucket."""
    return S.bucket_usage_by_day(_rows(spark, data_dir))


def field_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields written with more than one value type."""
    return S.field_type_conflicts(_stored(spark, data_dir))


def latest_value_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent value of every series field."""
    return SE.latest_value_per_series(_current(spark, data_dir))


def downsample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly count, mean, minimum and maximum of numeric fields."""
    return SE.downsample_hourly(_current(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than six hours between consecutive points of a series field."""
    return SE.series_gaps(_current(spark, data_dir))


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily increase of counter fields with resets."""
    return SE.counter_increase(_current(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Float values more than three standard deviations from their series field's mean."""
    return SE.value_outliers(_current(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated percentiles of float fields per measurement."""
    return SE.approx_value_quantiles(_current(spark, data_dir))


def export_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current contents as line-protocol text, written as one text folder per org and bucket."""
    lines = sinks.stage(spark, SE.export_line_protocol(_current(spark, data_dir)), "lines")
    path = sinks.new_table_dir(spark, "export")
    lines.select("org", "bucket", "line").write.partitionBy("org", "bucket").text(path)
    return lines


def _exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later export of the ingested bucket, with the tags that name a machine."""
    stored = read_stored_points(spark, table_path(data_dir, "bucket_export"))
    return S.store_rows(stored, site=S.tag_value("site"), device=S.tag_value("device"))


def pivot_measurement(
    spark: SparkSession, data_dir: str, org: str = DEFAULT_ORG, bucket: str = DEFAULT_BUCKET,
    measurement: str = "power", fields: dict[str, str] | None = None,
) -> DataFrame:
    """A measurement as a wide table with a column per field, for reports and model training."""
    chosen = (F.col("org") == org) & (F.col("bucket") == bucket) & (F.col("measurement") == measurement)
    return MA.pivot_measurement(_exported(spark, data_dir).where(chosen), fields or POWER_FIELDS)


def fault_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every machine fault with the machine's last temperature before it."""
    return MA.fault_context(S.latest_points(_exported(spark, data_dir), "site", "device"))


def state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each boolean state was true and false on each day."""
    return MA.state_durations(_current(spark, data_dir))


def costly_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag keys that multiply the number of series, and how many series would be left without each."""
    return S.costly_tags(read_stored_points(spark, table_path(data_dir, "bucket_export")))


def unify_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current points in a new table in which no two measurements of a bucket differ only in case or accents."""
    unified = S.unify_measurements(_current(spark, data_dir))
    path = sinks.new_table_dir(spark, "unified")
    sinks.write_store(unified.withColumn("day", day_of_ns(F.col("time_ns"))), path)
    return sinks.read_store(spark, path).select(*unified.columns)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested points that the bucket's export lacks or holds with another value, per series and day."""
    ingested = ingest_points(read_messages(spark, table_path(data_dir, "mqtt_messages")), org=DEFAULT_ORG, bucket=DEFAULT_BUCKET)
    same_bucket = (F.col("org") == DEFAULT_ORG) & (F.col("bucket") == DEFAULT_BUCKET)
    return MA.store_reconciliation(ingested, _exported(spark, data_dir).where(same_bucket))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the raw tables (DuckDB dialect), with
# no shared code: the tests run them against the Spark queries above.

# Escaping used in series keys: comma and space in measurements, and also '='
# in tag keys and values, are preceded by a backslash.
_ESCAPED_MEASUREMENT_SQL = r"regexp_replace(measurement, '([, ])', '\\\1', 'g')"
SERIES_KEY_SQL = (
    _ESCAPED_MEASUREMENT_SQL
    + r" || coalesce(array_to_string(list_transform(list_sort(tags), lambda t: ',' ||"
    + r" regexp_replace(t.key, '([, =])', '\\\1', 'g') || '=' ||"
    + r" regexp_replace(t.value, '([, =])', '\\\1', 'g')), ''), '')"
)
_NS_PER_DAY = "86400000000000"
_DAY_SQL = (
    f"(DATE '1970-01-01' + CAST((time_ns - (((time_ns % {_NS_PER_DAY}) + {_NS_PER_DAY}) % {_NS_PER_DAY}))"
    f" // {_NS_PER_DAY} AS INTEGER))"
)
STORE_ROWS_SQL = f"""
SELECT write_seq, org, bucket, measurement, {SERIES_KEY_SQL} AS series_key, time_ns,
       {_DAY_SQL} AS day, field, value_type, value_double, value_long, value_ulong,
       value_bool, value_string, written_at
FROM stored_points
"""
CURRENT_POINTS_SQL = f"""
SELECT org, bucket, measurement, series_key, time_ns, field, value_type, value_double,
       value_long, value_ulong, value_bool, value_string, written_at, write_seq
FROM ({STORE_ROWS_SQL}) r
QUALIFY row_number() OVER (PARTITION BY org, bucket, series_key, time_ns, field
                           ORDER BY written_at DESC, write_seq DESC) = 1
"""
BUCKETS_WITH_DATA_SQL = "SELECT DISTINCT bucket, org FROM stored_points"
TELEMETRY_MEASUREMENTS_SQL = """
SELECT DISTINCT measurement AS _value FROM stored_points
WHERE org = 'orion-metals' AND bucket = 'telemetry'
"""
TELEMETRY_MEASUREMENTS_TWICE_SQL = f"""
SELECT _value FROM ({TELEMETRY_MEASUREMENTS_SQL}) a
UNION ALL SELECT _value FROM ({TELEMETRY_MEASUREMENTS_SQL}) b
"""
TAG_KEYS_SQL = """
SELECT DISTINCT org, bucket, t.key AS tag_key
FROM (SELECT org, bucket, unnest(tags) AS t FROM stored_points)
"""
DEVICE_TAG_VALUES_SQL = """
SELECT DISTINCT org, bucket, t.value AS tag_value
FROM (SELECT org, bucket, unnest(tags) AS t FROM stored_points)
WHERE t.key = 'device' AND t.value IS NOT NULL
"""
FIELD_KEYS_SQL = """
SELECT org, bucket, measurement, field, value_type, count(*) AS n_rows
FROM stored_points GROUP BY ALL
"""
SERIES_LIST_SQL = f"""
SELECT org, bucket, series_key, min(measurement) AS measurement, min(time_ns) AS first_ns,
       max(time_ns) AS last_ns, count(*) AS n_rows, count(DISTINCT field) AS n_fields
FROM ({STORE_ROWS_SQL}) r GROUP BY org, bucket, series_key
"""
SERIES_PER_MEASUREMENT_SQL = f"""
SELECT org, bucket, measurement, count(DISTINCT series_key) AS n_series, count(*) AS n_rows
FROM ({STORE_ROWS_SQL}) r GROUP BY ALL
"""
MEASUREMENT_TIME_BOUNDS_SQL = """
SELECT org, bucket, measurement, min(time_ns) AS first_ns, max(time_ns) AS last_ns,
       min(written_at) AS first_written, max(written_at) AS last_written, count(*) AS n_rows
FROM stored_points GROUP BY ALL
"""
DAILY_BUCKET_USAGE_SQL = f"""
SELECT org, bucket, day, count(*) AS n_rows, count(DISTINCT series_key) AS n_series,
       count(DISTINCT measurement) AS n_measurements,
       count(*) - count(DISTINCT (series_key, time_ns, field)) AS n_rewrites
FROM ({STORE_ROWS_SQL}) r GROUP BY ALL
"""
MIXED_TYPE_FIELDS_SQL = """
WITH per_type AS (
  SELECT org, bucket, measurement, field, value_type, count(*) AS n
  FROM stored_points GROUP BY ALL
)
SELECT org, bucket, measurement, field, list_sort(list(value_type)) AS value_types,
       sum(n) AS n_rows, sum(n) - max(n) AS n_minority
FROM per_type GROUP BY ALL HAVING count(*) >= 2
"""
LAST_VALUE_PER_SERIES_FIELD_SQL = f"""
SELECT org, bucket, series_key, field, time_ns, measurement, value_type, value_double,
       value_long, value_ulong, value_bool, value_string
FROM ({CURRENT_POINTS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY org, bucket, series_key, field ORDER BY time_ns DESC) = 1
"""
_NS_PER_HOUR = "3600000000000"
HOURLY_NUMERIC_ROLLUP_SQL = f"""
SELECT org, bucket, series_key, field,
       make_timestamp((time_ns - (((time_ns % {_NS_PER_HOUR}) + {_NS_PER_HOUR}) % {_NS_PER_HOUR})) // 1000) AS hour,
       count(*) AS n, avg(v) AS mean, min(v) AS min_value, max(v) AS max_value
FROM (SELECT *, CASE value_type WHEN 'float' THEN value_double ELSE CAST(value_long AS DOUBLE) END AS v
      FROM ({CURRENT_POINTS_SQL}) c WHERE value_type IN ('float', 'integer'))
GROUP BY ALL
"""
SILENT_PERIODS_SQL = f"""
SELECT org, bucket, series_key, field, prev AS gap_start_ns, time_ns AS gap_end_ns, time_ns - prev AS gap_ns
FROM (SELECT *, lag(time_ns) OVER (PARTITION BY org, bucket, series_key, field ORDER BY time_ns) AS prev
      FROM ({CURRENT_POINTS_SQL}) c)
WHERE time_ns - prev > 21600000000000
"""
DAILY_COUNTER_INCREASE_SQL = f"""
WITH c AS (
  SELECT org, bucket, series_key, field, time_ns,
         CASE value_type WHEN 'unsigned' THEN CAST(value_ulong AS HUGEINT)
              ELSE CAST(value_long AS HUGEINT) END AS v
  FROM ({CURRENT_POINTS_SQL}) p WHERE value_type IN ('unsigned', 'integer')
), pairs AS (
  SELECT *, lag(v) OVER (PARTITION BY org, bucket, series_key, field ORDER BY time_ns) AS prev FROM c
)
SELECT org, bucket, series_key, field, {_DAY_SQL} AS day,
       CAST(sum(CASE WHEN v >= prev THEN v - prev ELSE v END) AS DECIMAL(38, 0)) AS increase,
       count(*) FILTER (WHERE v < prev) AS n_resets
FROM pairs WHERE prev IS NOT NULL GROUP BY ALL
"""
FLOAT_OUTLIERS_SQL = f"""
WITH f AS (
  SELECT org, bucket, series_key, field, time_ns, value_double,
         avg(value_double) OVER w AS mean, stddev_pop(value_double) OVER w AS sd, count(*) OVER w AS n
  FROM ({CURRENT_POINTS_SQL}) c WHERE value_type = 'float'
  WINDOW w AS (PARTITION BY org, bucket, series_key, field)
)
SELECT org, bucket, series_key, field, time_ns, value_double, (value_double - mean) / sd AS z
FROM f WHERE n >= 10 AND sd > 0 AND abs((value_double - mean) / sd) > 3
"""
_EXPORTED_SQL = CURRENT_POINTS_SQL.replace("stored_points", "bucket_export")
_TAGS_SQL = f"""
SELECT DISTINCT series_key, list_filter(tags, lambda t: t.key = 'site')[1].value AS site,
       list_filter(tags, lambda t: t.key = 'device')[1].value AS device
FROM (SELECT {SERIES_KEY_SQL} AS series_key, tags FROM bucket_export)
"""
POWER_TABLE_SQL = f"""
SELECT series_key, time_ns, site, device,
       max(coalesce(value_double, value_long)) FILTER (WHERE field = 'watts') AS watts,
       max(value_ulong) FILTER (WHERE field = 'energy_wh') AS energy_wh,
       max(value_long) FILTER (WHERE field = 'phase') AS phase
FROM ({_EXPORTED_SQL}) c JOIN ({_TAGS_SQL}) t USING (series_key)
WHERE org = 'orion-metals' AND bucket = 'telemetry' AND measurement = 'power' GROUP BY ALL
"""
READINGS_BEFORE_FAULTS_SQL = f"""
WITH c AS (SELECT * FROM ({_EXPORTED_SQL}) p JOIN ({_TAGS_SQL}) t USING (series_key) WHERE site IS NOT NULL AND device IS NOT NULL),
r AS (SELECT org, bucket, site, device, time_ns AS reading_ns, arg_max(value_double, series_key) AS reading
      FROM c WHERE measurement = 'temperature' AND field = 'value' AND value_type = 'float' AND value_double IS NOT NULL GROUP BY ALL),
f AS (SELECT * FROM c WHERE measurement = 'machine_state' AND field = 'fault_code' AND value_type = 'integer' AND value_long <> 0)
SELECT f.org, f.bucket, f.series_key, f.time_ns, f.value_long AS fault_code, reading_ns, reading, f.time_ns - reading_ns AS age_ns
FROM f ASOF LEFT JOIN r ON f.org = r.org AND f.bucket = r.bucket AND f.site = r.site AND f.device = r.device AND f.time_ns >= r.reading_ns
"""
SERIES_WITHOUT_TAG_SQL = f"""
WITH series AS (SELECT DISTINCT org, bucket, measurement, {SERIES_KEY_SQL} AS series_key, list_sort(tags) AS tags FROM bucket_export),
keys AS (SELECT DISTINCT org, bucket, measurement, t.key AS tag_key FROM (SELECT *, unnest(tags) AS t FROM series)),
each AS (
  SELECT s.*, k.tag_key, list_filter(tags, lambda t: t.key = k.tag_key) AS own, list_filter(tags, lambda t: t.key <> k.tag_key) AS rest
  FROM series s JOIN keys k USING (org, bucket, measurement)
)
SELECT org, bucket, measurement, tag_key, count(*) AS n_series, count(*) FILTER (WHERE len(own) > 0) AS n_with_key,
       count(DISTINCT own[1].value) AS n_values, count(DISTINCT rest) AS n_series_without
FROM each GROUP BY ALL
"""
DAILY_STATE_TIMES_SQL = f"""
WITH held AS (
  SELECT *, lead(time_ns) OVER (PARTITION BY org, bucket, series_key, field ORDER BY time_ns) AS until_ns
  FROM ({CURRENT_POINTS_SQL}) c WHERE value_type = 'boolean' AND value_bool IS NOT NULL
), days AS (
  SELECT *, unnest(range(time_ns // {_NS_PER_DAY}, until_ns // {_NS_PER_DAY} + 1)) AS d FROM held WHERE until_ns IS NOT NULL
), parts AS (
  SELECT *, least(until_ns, (d + 1) * {_NS_PER_DAY}) - greatest(time_ns, d * {_NS_PER_DAY}) AS ns FROM days
)
SELECT org, bucket, series_key, field, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       CAST(sum(CASE WHEN value_bool THEN ns ELSE 0 END) AS BIGINT) AS true_ns,
       CAST(sum(CASE WHEN value_bool THEN 0 ELSE ns END) AS BIGINT) AS false_ns
FROM parts WHERE ns > 0 GROUP BY ALL
"""
