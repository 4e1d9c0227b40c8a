"""Deleting expired points and merging small files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from pointlake import schemas
from pointlake.sources import sinks

DAY_NS = 86_400 * 10**9
NOW_NS = 100 * DAY_NS
LONG_NAME = "température/" * 20


def _rows(spark, points: list[tuple]):
    """Store rows from ``write_seq, bucket, measurement, day of the point, day of writing``."""
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    full = [
        {"write_seq": seq, "org": "o", "bucket": bucket, "measurement": name, "series_key": name, "time_ns": day * DAY_NS + seq,
         "day": dt.date(1970, 1, 1) + dt.timedelta(day), "field": "f", "value_type": "int", "value_long": seq, "written_at": start + dt.timedelta(written)}
        for seq, bucket, name, day, written in points
    ]
    return spark.createDataFrame(full, schemas.STORE)


def _catalog(spark, retention: list[tuple[str, int]]):
    buckets = spark.createDataFrame([(f"b{i}", name, "1", s) for i, (name, s) in enumerate(retention)], "bucket_id string, name string, org_id string, retention_seconds long")
    return buckets, spark.createDataFrame([("1", "o")], "org_id string, name string")


def _files(path: str) -> set[tuple]:
    return {(str(f.relative_to(path)), f.stat().st_mtime_ns) for f in Path(path.removeprefix("file:")).rglob("*.parquet") if "/rows/" in str(f)}


def _seqs(spark, path: str) -> list[int]:
    return sorted(r.write_seq for r in sinks.read_store(spark, path).collect())


def test_merged_files_hold_the_same_rows_and_are_not_merged_again(spark):
    points = [(i, "b", name, 1, i % 6) for i in range(600) for name in ("M", "m", LONG_NAME)] + [(1000, "b", "once", 1, 1)]
    rows = _rows(spark, points)
    table = sinks.OwnStore(spark, rows, daily=True)
    report = {r.measurement: (r.n_rows, r.files_before, r.files_after) for r in sinks.compact_store(spark, table.path, 1 << 20).collect()}
    table.delete_replaced()
    assert report == {"M": (600, 6, 1), "m": (600, 6, 1), LONG_NAME: (600, 6, 1), "once": (1, 1, 1)}
    assert len(_files(table.path)) == 4
    stored = sinks.read_store(spark, table.path)
    assert stored.exceptAll(rows.select(*stored.columns)).isEmpty() and stored.count() == len(points)

    before = _files(table.path)
    again = sinks.compact_store(spark, table.path, 1 << 20)
    assert _files(table.path) == before and again.where("files_before <> files_after").isEmpty()
