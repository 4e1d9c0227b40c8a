"""Partitions of a table are replaced at once or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql.types import LongType, StringType, StructType
from pointlake.streaming import jobs

ROWS = StructType().add("v", LongType()).add("part", StringType())


def _files(path) -> int:
    return sum(1 for _ in path.rglob("*.parquet"))


def _add(spark, path: str, batch: int) -> None:
    jobs.upsert_keyed(spark.createDataFrame([(batch % 3, batch, batch), (7, -batch, batch)], "k long, n long, batch_id long"), batch, path, NUMBERS)


NUMBERS = jobs.KeyedTable("k long, n long, batch_id long", ["k"], ["batch_id"])


def test_keyed_tables_stay_small_over_many_batches(spark, tmp_path):
    path = str(tmp_path / "t")
    for batch in range(3 * jobs.RECENT + 2):
        _add(spark, path, batch)
        last = {r.k: r.n for r in jobs.read_keyed(spark, path, NUMBERS).collect()}
        assert last == {7: -batch} | {b % 3: b for b in range(max(0, batch - 2), batch + 1)}
    assert len(list((tmp_path / "t").iterdir())) == jobs.RECENT + 2


def test_a_keyed_table_survives_a_stopped_merge(spark, tmp_path):
    """The merged part that a stopped write left empty is made up; the others still hold every row."""
    path = str(tmp_path / "t")
    for batch in range(2 * jobs.RECENT):
        _add(spark, path, batch)
    before = set(jobs.read_keyed(spark, path, NUMBERS).collect())
    spark.createDataFrame([], "k long, n long, batch_id long").write.mode("overwrite").parquet(f"{path}/part=merged-1")
    assert set(jobs.read_keyed(spark, path, NUMBERS).collect()) == before
    _add(spark, path, 2 * jobs.RECENT - 1)
    assert set(jobs.read_keyed(spark, path, NUMBERS).collect()) == before
