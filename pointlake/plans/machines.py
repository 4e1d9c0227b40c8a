"""Questions about machines and their sensors, answered from exports of the store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pointlake.operators import faults, series, shifts, signals
from pointlake.operators import store as S
from pointlake.plans.store import CURRENT_POINTS_SQL, SERIES_KEY_SQL
from pointlake.sources import read_stored_points, sinks, table_path


def _current(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The last write of every point, with the tags that name a machine."""
    stored = read_stored_points(spark, table_path(data_dir, table))
    return S.latest_points(S.store_rows(stored, site=S.tag_value("site"), device=S.tag_value("device")), "site", "device")


def concurrent_faults(spark: SparkSession, data_dir: str, at_least: int = 2) -> DataFrame:
    """Periods in which several machines of a site were faulty, which points to a common cause."""
    return faults.concurrent_faults(_current(spark, data_dir, "stored_points"), at_least)


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a sensor's normal level changed lastingly, as after a recalibration or a defect."""
    rows = S.store_rows(read_stored_points(spark, table_path(data_dir, "stored_points")))
    return shifts.level_shifts(series.downsample_hourly(S.latest_points(rows)))


def leading_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of a machine's readings moves before another, and by how many hours."""
    return signals.leading_series(signals.hourly_signals(_current(spark, data_dir, "bucket_export")))


def similar_days(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 6, 30), k: int = 5) -> DataFrame:
    """The earlier days on which a machine behaved most like on ``day``."""
    return signals.similar_days(signals.hourly_signals(_current(spark, data_dir, "bucket_export")), day, k)


def chart_samples(spark: SparkSession, data_dir: str, width: int = 200) -> DataFrame:
    """The few points of every numeric series that draw the same curve on a chart of ``width`` slots."""
    rows = S.store_rows(read_stored_points(spark, table_path(data_dir, "stored_points")))
    return series.chart_samples(S.latest_points(rows), width)


def sketch_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated numbers of active series over 1, 7 and 30 days, from one stored sketch per bucket and day."""
    path = sinks.new_table_dir(spark, "series-sketches")
    rows = S.store_rows(read_stored_points(spark, table_path(data_dir, "stored_points")))
    S.daily_series_sketches(rows).write.parquet(path)
    return S.sketch_rollups(spark.read.schema("org string, bucket string, day date, series binary").parquet(path))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the raw tables (DuckDB dialect).

_MACHINES_SQL = f"""
SELECT DISTINCT series_key, list_filter(tags, lambda t: t.key = 'site')[1].value AS site,
       list_filter(tags, lambda t: t.key = 'device')[1].value AS device
FROM (SELECT {SERIES_KEY_SQL} AS series_key, tags FROM stored_points)
"""
SHARED_FAULT_PERIODS_SQL = f"""
WITH reports AS (
  SELECT org, bucket, site, device, time_ns, arg_max(value_long, series_key) AS code
  FROM ({CURRENT_POINTS_SQL}) c JOIN ({_MACHINES_SQL}) m USING (series_key)
  WHERE measurement = 'machine_state' AND field = 'fault_code' AND value_type = 'integer' AND value_long IS NOT NULL
    AND site IS NOT NULL AND device IS NOT NULL GROUP BY ALL
), held AS (
  SELECT *, lead(time_ns) OVER (PARTITION BY org, bucket, site, device ORDER BY time_ns) AS until_ns FROM reports
), faulty AS (
  SELECT * FROM held WHERE code <> 0 AND until_ns IS NOT NULL
), steps AS (
  SELECT org, bucket, site, t, sum(step) AS step FROM (
    SELECT org, bucket, site, time_ns AS t, 1 AS step FROM faulty
    UNION ALL SELECT org, bucket, site, until_ns, -1 FROM faulty) GROUP BY ALL
), levels AS (
  SELECT *, sum(step) OVER w AS n, lead(t) OVER w AS next_t FROM steps WINDOW w AS (PARTITION BY org, bucket, site ORDER BY t)
), islands AS (
  SELECT *, count(*) FILTER (WHERE n < 2) OVER (PARTITION BY org, bucket, site ORDER BY t) AS island FROM levels
), periods AS (
  SELECT org, bucket, site, island, min(t) AS start_ns, max(next_t) AS end_ns, max(n) AS max_faulty, arg_min(t, (-n, t)) AS peak_ns
  FROM islands WHERE n >= 2 GROUP BY ALL
)
SELECT p.org, p.bucket, p.site, start_ns, end_ns, CAST(max_faulty AS BIGINT) AS max_faulty, peak_ns, count(DISTINCT device) AS n_machines
FROM periods p JOIN faulty f ON p.org = f.org AND p.bucket = f.bucket AND p.site = f.site AND f.time_ns < end_ns AND f.until_ns > start_ns
GROUP BY ALL
"""
CURVE_POINTS_SQL = f"""
WITH points AS (
  SELECT org, bucket, series_key, field, time_ns, coalesce(value_double, CAST(value_long AS DOUBLE)) AS value
  FROM ({CURRENT_POINTS_SQL}) c WHERE value_type IN ('float', 'integer') AND isfinite(coalesce(value_double, CAST(value_long AS DOUBLE)))
), slotted AS (
  SELECT *, CAST((CAST(time_ns AS HUGEINT) - min(time_ns) OVER w) * 200 // (CAST(max(time_ns) OVER w AS HUGEINT) - min(time_ns) OVER w + 1) AS INTEGER) AS slot
  FROM points WINDOW w AS (PARTITION BY org, bucket, series_key, field)
), ranked AS (
  SELECT *, row_number() OVER (w ORDER BY time_ns) AS a, row_number() OVER (w ORDER BY time_ns DESC) AS b,
         row_number() OVER (w ORDER BY value + 0.0, time_ns) AS c, row_number() OVER (w ORDER BY value + 0.0 DESC, time_ns) AS d
  FROM slotted WINDOW w AS (PARTITION BY org, bucket, series_key, field, slot)
)
SELECT org, bucket, series_key, field, time_ns, value, slot FROM ranked WHERE least(a, b, c, d) = 1
"""
_HOURLY_SIGNALS_SQL = f"""
SELECT org, bucket, site, device, measurement, field, time_ns // 3600000000000 AS hour, avg(value_double) AS value
FROM ({CURRENT_POINTS_SQL}) c JOIN ({_MACHINES_SQL}) m USING (series_key)
WHERE value_type = 'float' AND isfinite(value_double) AND site IS NOT NULL AND device IS NOT NULL GROUP BY ALL
""".replace("stored_points", "bucket_export")
STRONGEST_SHIFTS_SQL = f"""
WITH s AS ({_HOURLY_SIGNALS_SQL}), shifted AS (
  SELECT a.org, a.bucket, a.site, a.device, a.measurement AS measurement_a, a.field AS field_a, b.measurement AS measurement_b,
         b.field AS field_b, CAST(b.hour - a.hour AS INTEGER) AS shift_hours, corr(a.value, b.value) AS r, count(*) AS n_hours,
         least((max(a.value) - min(a.value)) / max(abs(a.value)), (max(b.value) - min(b.value)) / max(abs(b.value))) AS spread
  FROM s a JOIN s b ON a.org = b.org AND a.bucket = b.bucket AND a.site = b.site AND a.device = b.device
    AND (a.measurement, a.field) < (b.measurement, b.field) AND b.hour BETWEEN a.hour - 24 AND a.hour + 24
  GROUP BY ALL HAVING count(*) >= 24 AND spread > 1e-12
), near AS (
  SELECT *, max(abs(r)) OVER (PARTITION BY org, bucket, site, device, measurement_a, field_a, measurement_b, field_b) AS top FROM shifted
)
SELECT * EXCLUDE (spread, top) FROM near WHERE abs(r) >= top - 1e-9
QUALIFY row_number() OVER (PARTITION BY org, bucket, site, device, measurement_a, field_a, measurement_b, field_b
                           ORDER BY abs(shift_hours), shift_hours DESC) = 1
"""
DAYS_LIKE_THE_LAST_SQL = f"""
WITH s AS (SELECT *, hour // 24 AS d, hour % 24 AS h FROM ({_HOURLY_SIGNALS_SQL}) WHERE hour // 24 <= DATE '2025-06-30' - DATE '1970-01-01'),
scaled AS (
  SELECT *, (value - avg(value) OVER w) / stddev_pop(value) OVER w AS z, max(value) OVER w - min(value) OVER w > 1e-12 * max(abs(value)) OVER w AS varies
  FROM s WINDOW w AS (PARTITION BY org, bucket, site, device, measurement, field)
), days AS (
  SELECT a.org, a.bucket, a.site, a.device, b.d, sqrt(avg((a.z - b.z) ** 2)) AS distance, count(*) AS n_pairs
  FROM scaled a JOIN scaled b USING (org, bucket, site, device, measurement, field, h)
  WHERE a.varies AND a.d = DATE '2025-06-30' - DATE '1970-01-01' AND b.d < a.d GROUP BY ALL HAVING count(*) >= 12
)
SELECT org, bucket, site, device, CAST(row_number() OVER (PARTITION BY org, bucket, site, device ORDER BY round(distance, 12), d DESC) AS INTEGER) AS rank,
       DATE '1970-01-01' + CAST(d AS INTEGER) AS day, distance, n_pairs
FROM days QUALIFY rank <= 5
"""
