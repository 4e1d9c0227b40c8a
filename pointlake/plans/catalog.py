"""Queries joining the store or the message log with the catalog
(organizations, buckets, subscriptions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointlake.operators import catalog as C
from pointlake.operators import routing as R
from pointlake.operators import store as S
from pointlake.plans.store import STORE_ROWS_SQL
from pointlake.sources import (
    read_buckets,
    read_messages,
    read_organizations,
    read_stored_points,
    read_subscriptions,
    table_path,
)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    readers = {
        "mqtt_messages": read_messages,
        "stored_points": read_stored_points,
        "organizations": read_organizations,
        "buckets": read_buckets,
        "subscriptions": read_subscriptions,
    }
    return [readers[n](spark, table_path(data_dir, n)) for n in names]


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog bucket with its organization and measurements."""
    buckets, orgs, stored = _tables(spark, data_dir, "buckets", "organizations", "stored_points")
    return C.catalog_report(buckets, orgs, stored)


def orphan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows naming an organization or bucket missing from the catalog."""
    stored, buckets, orgs = _tables(spark, data_dir, "stored_points", "buckets", "organizations")
    return C.orphan_points(S.store_rows(stored), buckets, orgs)


def retention_expired_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows past their bucket's retention at a given time (default 2025-07-01 UTC)."""
    stored, buckets, orgs = _tables(spark, data_dir, "stored_points", "buckets", "organizations")
    return C.retention_expired_points(stored, buckets, orgs)


def topic_subscription_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message with each active subscription covering its topic."""
    log, subs = _tables(spark, data_dir, "mqtt_messages", "subscriptions")
    return R.topic_subscription_matches(log, subs)


def unmatched_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics that no active subscription receives."""
    log, subs = _tables(spark, data_dir, "mqtt_messages", "subscriptions")
    return R.unmatched_topics(log, subs)


def invalid_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions with a bad filter, an unknown target or disabled."""
    subs, buckets, orgs = _tables(spark, data_dir, "subscriptions", "buckets", "organizations")
    return R.invalid_subscriptions(subs, buckets, orgs)


def subscription_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscription resolved to catalog ids and retention."""
    subs, buckets, orgs = _tables(spark, data_dir, "subscriptions", "buckets", "organizations")
    return R.subscription_targets(subs, buckets, orgs)


# ---------------------------------------------------------------------------
# The same results stated in SQL over the raw tables (DuckDB dialect), with
# no shared code: the tests run them against the Spark queries above.

CATALOG_TARGETS_SQL = """
SELECT b.bucket_id, b.name AS bucket, b.org_id, o.name AS org, b.retention_seconds
FROM buckets b LEFT JOIN organizations o ON o.org_id = b.org_id
"""
BUCKET_MEASUREMENTS_SQL = f"""
SELECT t.bucket_id, t.bucket, t.org_id, t.org, t.retention_seconds,
       coalesce(list_sort(list(DISTINCT s.measurement) FILTER (WHERE s.measurement IS NOT NULL)), []) AS measurements,
       CAST(count(DISTINCT s.measurement) AS INTEGER) AS n_measurements
FROM ({CATALOG_TARGETS_SQL}) t
LEFT JOIN stored_points s ON s.org = t.org AND s.bucket = t.bucket
GROUP BY t.bucket_id, t.bucket, t.org_id, t.org, t.retention_seconds
"""
UNCATALOGED_STORE_BUCKETS_SQL = f"""
SELECT org, bucket, count(*) AS n_rows, count(DISTINCT series_key) AS n_series,
       min(time_ns) AS first_ns, max(time_ns) AS last_ns
FROM ({STORE_ROWS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({CATALOG_TARGETS_SQL}) t WHERE t.org = r.org AND t.bucket = r.bucket)
GROUP BY org, bucket
"""
EXPIRED_BY_RETENTION_SQL = f"""
SELECT t.org, t.bucket, t.retention_seconds, count(*) AS n_rows,
       count(*) FILTER (WHERE s.time_ns < 1751328000000000000 - t.retention_seconds * 1000000000) AS n_expired
FROM ({CATALOG_TARGETS_SQL}) t JOIN stored_points s ON s.org = t.org AND s.bucket = t.bucket
WHERE t.retention_seconds > 0
GROUP BY t.org, t.bucket, t.retention_seconds
"""
SUBSCRIPTION_TARGETS_SQL = """
SELECT s.sub_id, o.org_id, b.bucket_id, b.retention_seconds, s.enabled
FROM subscriptions s
LEFT JOIN organizations o ON o.name = s.org
LEFT JOIN buckets b ON b.org_id = o.org_id AND b.name = s.bucket
"""
# A filter is valid when it is not empty, '+' only ever fills a whole level
# and '#' only fills the whole last level.
_FILTER_VALID_SQL = """(
  topic_filter <> ''
  AND len(list_filter(string_split(topic_filter, '/'), lambda x: x LIKE '%+%' AND x <> '+')) = 0
  AND len(list_filter(string_split(topic_filter, '/')[1:len(string_split(topic_filter, '/')) - 1],
                      lambda x: x LIKE '%#%')) = 0
  AND (string_split(topic_filter, '/')[-1] NOT LIKE '%#%' OR string_split(topic_filter, '/')[-1] = '#')
)"""
SUBSCRIPTION_PROBLEMS_SQL = f"""
SELECT s.sub_id, s.topic_filter,
       CASE WHEN NOT {_FILTER_VALID_SQL} THEN 'invalid_filter'
            WHEN o.org_id IS NULL THEN 'unknown_org'
            WHEN b.bucket_id IS NULL THEN 'unknown_bucket'
            WHEN NOT s.enabled THEN 'disabled' END AS problem
FROM subscriptions s
LEFT JOIN organizations o ON o.name = s.org
LEFT JOIN buckets b ON b.org_id = o.org_id AND b.name = s.bucket
WHERE problem IS NOT NULL
"""
