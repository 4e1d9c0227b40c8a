"""Operators on the time-series store: canonical layout, last-write-wins
contents and catalog-style listings.

``store_rows`` gives every stored write its canonical ``series_key`` (tags
sorted by key, so tag order never changes a series) and its UTC ``day``; the
other operators read that layout. Aggregations group on keys that include
the point time or the field wherever the output allows, so a single hot
series is spread over many shuffle keys and partially aggregated map-side.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake import schemas
from pointlake.functions.lineproto import escape_measurement, series_key
from pointlake.functions.timeutil import day_of_ns

IDENTITY = ["org", "bucket", "series_key", "time_ns", "field"]


def store_rows(stored: DataFrame, **more: Column) -> DataFrame:
    """Stored writes in the points layout (``schemas.STORE``), all rows kept, with ``more`` columns."""
    return stored.select(
        "write_seq",
        "org",
        "bucket",
        "measurement",
        series_key(F.col("measurement"), F.coalesce(F.col("tags"), F.array())).alias("series_key"),
        "time_ns",
        day_of_ns(F.col("time_ns")).alias("day"),
        "field",
        *schemas.VALUE_COLUMNS,
        "written_at",
        *[value.alias(name) for name, value in more.items()],
    )


def tag_value(key: str) -> Column:
    """The value of the tag ``key``, null if a row has no such tag."""
    return F.get(F.filter("tags", lambda t: t["key"] == key), F.lit(0))["value"]


def latest_points(rows: DataFrame, *tags: str) -> DataFrame:
    """The store after repeated writes: per series, time and field, the last write wins.

    The latest ``written_at`` wins, ties going to the larger ``write_seq``.
    One aggregation with map-side partial ``max_by``; applying it to its own
    output changes nothing. ``tags`` are columns to keep that depend on the series alone.
    """
    winner = F.max_by(
        F.struct("measurement", *schemas.VALUE_COLUMNS, "written_at", "write_seq"),
        F.struct("written_at", "write_seq"),
    )
    kept = rows.groupBy(*IDENTITY, *tags).agg(winner.alias("w"))
    return kept.select(
        "org",
        "bucket",
        "w.measurement",
        "series_key",
        "time_ns",
        "field",
        *[f"w.{c}" for c in schemas.VALUE_COLUMNS],
        "w.written_at",
        "w.write_seq",
        *tags,
    )


def list_buckets(stored: DataFrame) -> DataFrame:
    """Buckets that hold data, with their organization (exact names)."""
    return stored.select("bucket", "org").distinct()


def list_measurements(
    stored: DataFrame,
    org: str,
    bucket: str,
    start_ns: int | None = None,
    stop_ns: int | None = None,
) -> DataFrame:
    """Distinct measurements of one bucket as ``_value``, optionally in ``[start_ns, stop_ns)``.

    The bucket and time bounds are plain predicates, so they reach the scan
    (and partition pruning on a partitioned points table).
    """
    cond = (F.col("org") == org) & (F.col("bucket") == bucket)
    if start_ns is not None:
        cond = cond & (F.col("time_ns") >= F.lit(int(start_ns)))
    if stop_ns is not None:
        cond = cond & (F.col("time_ns") < F.lit(int(stop_ns)))
    return stored.filter(cond).select(F.col("measurement").alias("_value")).distinct()


def union_values(tables: list[DataFrame], column: str = "_value", spark=None) -> DataFrame:
    """Concatenate ``column`` of several result tables, duplicates kept.

    Tables without the column are skipped; empty tables contribute nothing.
    ``unionByName`` concatenates partitions in input order (UNION ALL), so
    no sort is needed. With no usable table the result is empty.
    """
    usable = [(i, t) for i, t in enumerate(tables) if column in t.columns]
    if not usable:
        if spark is None:
            raise ValueError("pass spark to build an empty result")
        return spark.createDataFrame([], f"`{column}` string")
    parts = [t.select(F.col(column).cast("string").alias(column)) for _, t in usable]
    return reduce(lambda a, b: a.unionByName(b), parts)


def list_tag_keys(stored: DataFrame) -> DataFrame:
    """Distinct tag keys used in each bucket."""
    return (
        stored.select("org", "bucket", F.explode("tags").alias("t"))
        .select("org", "bucket", F.col("t.key").alias("tag_key"))
        .distinct()
    )


def list_tag_values(stored: DataFrame, key: str = "device") -> DataFrame:
    """Distinct values of the tag ``key`` in each bucket; null values are skipped."""
    return (
        stored.select("org", "bucket", F.explode("tags").alias("t"))
        .filter((F.col("t.key") == key) & F.col("t.value").isNotNull())
        .select("org", "bucket", F.col("t.value").alias("tag_value"))
        .distinct()
    )


def list_field_keys(stored: DataFrame) -> DataFrame:
    """Field keys of each measurement with the value types they were written as."""
    return stored.groupBy("org", "bucket", "measurement", "field", "value_type").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def list_series(rows: DataFrame) -> DataFrame:
    """Every series of each bucket with its time span, stored rows and distinct fields."""
    per_field = rows.groupBy("org", "bucket", "series_key", "field").agg(
        F.first("measurement").alias("measurement"),
        F.min("time_ns").alias("first_ns"),
        F.max("time_ns").alias("last_ns"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return per_field.groupBy("org", "bucket", "series_key").agg(
        F.min("measurement").alias("measurement"),
        F.min("first_ns").alias("first_ns"),
        F.max("last_ns").alias("last_ns"),
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_fields"),
    )


def series_cardinality(rows: DataFrame) -> DataFrame:
    """Distinct series and stored rows of each measurement in each bucket."""
    per_series = rows.groupBy("org", "bucket", "measurement", "series_key").agg(F.count(F.lit(1)).alias("n"))
    return per_series.groupBy("org", "bucket", "measurement").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("n").alias("n_rows")
    )


def measurement_time_bounds(stored: DataFrame) -> DataFrame:
    """First and last point time and write time of each measurement per bucket."""
    return stored.groupBy("org", "bucket", "measurement").agg(
        F.min("time_ns").alias("first_ns"),
        F.max("time_ns").alias("last_ns"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def bucket_usage_by_day(rows: DataFrame) -> DataFrame:
    """Daily volume per bucket by point day: rows, series, measurements and rewrites.

    Aggregated in stages (identity, then series, then bucket-day) so each
    distinct count is a plain count over the previous stage.
    """
    identities = rows.groupBy("org", "bucket", "day", "series_key", "measurement", "time_ns", "field").agg(
        F.count(F.lit(1)).alias("n")
    )
    series = identities.groupBy("org", "bucket", "day", "series_key", "measurement").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_ids")
    )
    return series.groupBy("org", "bucket", "day").agg(
        F.sum("n_rows").alias("n_rows"),
        F.countDistinct("series_key").alias("n_series"),
        F.countDistinct("measurement").alias("n_measurements"),
        (F.sum("n_rows") - F.sum("n_ids")).alias("n_rewrites"),
    )


def field_type_conflicts(stored: DataFrame) -> DataFrame:
    """Fields written with more than one value type in one measurement of a bucket.

    ``n_minority`` counts rows not of the group's most frequent type.
    """
    keys = ["org", "bucket", "measurement", "field"]
    per_type = stored.groupBy(*keys, "value_type").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_type.groupBy(*keys).agg(
        F.array_sort(F.collect_list("value_type")).alias("value_types"),
        F.sum("n").alias("n_rows"),
        F.max("n").alias("n_top"),
    )
    return grouped.filter(F.size("value_types") >= 2).select(
        *keys, "value_types", "n_rows", (F.col("n_rows") - F.col("n_top")).alias("n_minority")
    )


def approx_series_cardinality(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct series per bucket and measurement (HyperLogLog++, exact groups).

    The sketch is merged map-side, so the shuffle carries one sketch per
    group and task whatever the number of series.
    """
    return rows.groupBy("org", "bucket", "measurement").agg(
        F.approx_count_distinct("series_key", rsd).cast("bigint").alias("n_series_est")
    )


def daily_series_sketches(rows: DataFrame, precision: int = 14) -> DataFrame:
    """``org, bucket, day, series``: one sketch of the active series per bucket and day (at most 16 KiB each)."""
    return rows.groupBy("org", "bucket", "day").agg(F.hll_sketch_agg("series_key", precision).alias("series"))


def sketch_rollups(sketches: DataFrame) -> DataFrame:
    """How many distinct series were active on each day, and in the 7 and 30 days that end with it, from daily sketches.

    A day's sketch is merged into the 30 ranges that hold the day; no point is read again.
    """
    ending = F.sequence("day", F.date_add("day", 29))
    spread = sketches.select("org", "bucket", "day", "series", F.explode(ending).alias("until"))
    reported = sketches.select("org", "bucket", F.col("day").alias("until"))

    def estimate(days: int) -> Column:
        within = F.when(F.col("day") > F.date_sub("until", days), F.col("series"))
        return F.hll_sketch_estimate(F.hll_union_agg(within)).alias(f"est_{days}d")

    merged = spread.join(reported, ["org", "bucket", "until"], "left_semi").groupBy("org", "bucket", "until").agg(*map(estimate, (1, 7, 30)))
    return merged.withColumnRenamed("until", "day")


def costly_tags(stored: DataFrame) -> DataFrame:
    """How many series each tag key is part of, and how many would be left without it.

    A series that loses a key may become one that exists already, or the same as others that lose it.
    """
    group = ["org", "bucket", "measurement"]
    tags = F.coalesce("tags", F.array())
    series = stored.select(*group, series_key(F.col("measurement"), tags).alias("series_key"), tags.alias("tags")).groupBy(*group, "series_key").agg(
        F.min("tags").alias("tags")
    )
    keys = F.array_distinct(F.transform("tags", lambda t: t["key"]))
    tagged = series.select(*group, "series_key", "tags", F.explode(keys).alias("tag_key"))
    rest = series_key(F.col("measurement"), F.filter("tags", lambda t: t["key"] != F.col("tag_key")))
    value = F.get(F.filter("tags", lambda t: t["key"] == F.col("tag_key")), F.lit(0))["value"]
    held = tagged.select(*group, "tag_key", rest.alias("rest"), value.alias("value"))
    with_key = held.groupBy(*group, "tag_key").agg(F.count("*").alias("n_with_key"), F.countDistinct("value").alias("n_values"))
    existing = series.select(*group, F.col("series_key").alias("rest"))
    fresh = held.select(*group, "tag_key", "rest").distinct().join(existing, [*group, "rest"], "left_anti")
    n_fresh = fresh.groupBy(*group, "tag_key").agg(F.count("*").alias("n_fresh"))
    counted = with_key.join(series.groupBy(*group).agg(F.count("*").alias("n_series")), group).join(n_fresh, [*group, "tag_key"], "left")
    left = F.col("n_series") - F.col("n_with_key") + F.coalesce("n_fresh", F.lit(0))
    return counted.select(*group, "tag_key", "n_series", "n_with_key", "n_values", left.alias("n_series_without"))


def bare_name(name: str) -> str:
    """A name in lower case and without accents."""
    return re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", name)).lower()


def unify_measurements(current: DataFrame) -> DataFrame:
    """Current points with one spelling for measurements of a bucket that differ only in case or accents.

    The spelling with the most points wins, then the first in code-point order. Points that meet
    under it are written over each other as usual. Only distinct names are compared.
    """

    @F.pandas_udf("string")
    def bare(names: pd.Series) -> pd.Series:
        return names.map(bare_name)

    group = ["org", "bucket", "measurement"]
    names = current.groupBy(*group).agg(F.count("*").alias("n")).withColumn("bare", bare("measurement"))
    alike = Window.partitionBy("org", "bucket", "bare")
    chosen = names.select(*group, F.min_by("measurement", F.struct(-F.col("n"), "measurement")).over(alike).alias("unified"))
    tags = F.substring("series_key", F.length(escape_measurement(F.col("measurement"))) + 1, F.length("series_key"))
    renamed = current.join(chosen, group).withColumn("series_key", F.concat(escape_measurement(F.col("unified")), tags))
    return latest_points(renamed.withColumn("measurement", F.col("unified")))
