"""Table sinks: partitioned point tables, dead letters, audit logs and
partition replacement.

Point tables are partitioned by ``org, bucket, measurement, day`` so that a
bucket, a measurement or a time range is read by partition pruning. The
rejects table is partitioned by receipt day so a replay of a receipt range
rewrites whole days. Every read uses a declared schema, so partition values
such as a bucket named ``007`` stay text.

Tables that batch jobs write are versioned (see ``versions``), so replacing
partitions is one atomic step. A measurement's name may be longer than a folder's
can be: the folder then has the name's start and its hash, and the full name is a
column of the files.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from pointlake import schemas
from pointlake.functions.timeutil import day_of_ts
from pointlake.session import fresh_dir
from pointlake.sources import versions

REJECT_PARTITIONS = ["received_day"]
REJECT_ROWS = StructType([*schemas.REJECTS.fields, StructField("received_day", DateType())])
FULL_NAME = StructField("measurement_name", StringType())
POINT_ROWS = StructType([*schemas.POINTS.fields, FULL_NAME])
STORE_ROWS = StructType([*schemas.STORE.fields, FULL_NAME])
# Longer names are shortened in folders: 80 bytes take up to 240 once escaped.
FOLDER_NAME_BYTES = 80
DELETIONS_AT_ONCE = 16


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one table of one run, under the shared folder."""
    return fresh_dir(spark, name)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def spread(df: DataFrame, partition_cols: list[str], files_per_partition: int | None, salt_col: str) -> DataFrame:
    """Cluster rows by output partition before a partitioned write.

    By default this is a rebalance on the partition columns: adaptive
    execution sends each table partition to one task, so it gets one file,
    merges small ones into shared tasks, and splits a skewed partition (a
    hot measurement on one day) over several tasks. With
    ``files_per_partition`` the rows of one table partition are instead
    hashed by ``salt_col`` into that many groups, a fixed fan-out.
    """
    if not files_per_partition:
        return df.hint("rebalance", *partition_cols)
    salt = F.pmod(F.xxhash64(salt_col), F.lit(int(files_per_partition)))
    return df.repartition(*[F.col(c) for c in partition_cols], salt)


def folder_name(measurement: Column) -> Column:
    """A measurement's name as its folder has it."""
    short = F.concat(F.left(measurement, F.lit(20)), F.lit("~"), F.sha2(measurement.cast("binary"), 256))
    return F.when(F.octet_length(measurement) > FOLDER_NAME_BYTES, short).otherwise(measurement)


def in_folders(rows: DataFrame) -> DataFrame:
    """``rows`` with folder names for measurements, and the full names beside them."""
    return rows.withColumn(FULL_NAME.name, F.col("measurement")).withColumn("measurement", folder_name(F.col("measurement")))


def _named(rows: DataFrame, columns: list[str], measurement: str | None) -> DataFrame:
    if measurement is not None:
        rows = rows.where(F.col("measurement") == folder_name(F.lit(measurement)))
    return rows.select(*[F.col(FULL_NAME.name).alias(c) if c == "measurement" else F.col(c) for c in columns])


def write_points(points: DataFrame, path: str, files_per_partition: int | None = None, replaced: DataFrame | None = None,
                 clustered: bool = False) -> None:
    """Add points partitioned by org, bucket, measurement and day; ``clustered`` ones already lie together and are not shuffled.

    With ``replaced`` (rows of these four columns), they take the place of what these partitions held.
    """
    rows = in_folders(points.select(*schemas.POINT_COLUMNS))
    if not clustered:
        rows = spread(rows, schemas.POINT_PARTITIONS, files_per_partition, "msg_id")
    versions.write(rows, path, schemas.POINT_PARTITIONS, None if replaced is None else in_folders(replaced))


def read_points(spark: SparkSession, path: str, measurement: str | None = None) -> DataFrame:
    """The points of a table; with ``measurement``, only its folders are read."""
    return _named(versions.read(spark, path, POINT_ROWS, schemas.POINT_PARTITIONS), schemas.POINT_COLUMNS, measurement)


def write_store(rows: DataFrame, path: str, files_per_partition: int | None = None, replaced: DataFrame | None = None) -> None:
    """Write store rows (``schemas.STORE``) partitioned, and replaced, like points."""
    out = spread(in_folders(rows.select(*schemas.STORE_COLUMNS)), schemas.POINT_PARTITIONS, files_per_partition, "time_ns")
    versions.write(out, path, schemas.POINT_PARTITIONS, None if replaced is None else in_folders(replaced))


def read_store(spark: SparkSession, path: str, measurement: str | None = None) -> DataFrame:
    return _named(versions.read(spark, path, STORE_ROWS, schemas.POINT_PARTITIONS), schemas.STORE_COLUMNS, measurement)


def _partition_files(spark: SparkSession, path: str) -> DataFrame:
    """Each partition of a store table with its current rows, files, their bytes, and the writes they come from."""
    listed = versions.files(spark, path, STORE_ROWS, schemas.POINT_PARTITIONS, FULL_NAME.name).where("current")
    return listed.groupBy(*schemas.POINT_PARTITIONS, FULL_NAME.name).agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes"), F.count_distinct("write").alias("n_writes")
    )


def compact_store(spark: SparkSession, path: str, file_bytes: int) -> DataFrame:
    """Merge the files that several writes left in a partition, into files of about ``file_bytes``.

    Returns each partition with its ``n_rows``, ``files_before`` and ``files_after``. Partitions that one write
    filled, a compaction among them, stay as they are, so a second run rewrites nothing.
    """
    parts = schemas.POINT_PARTITIONS
    with staged(spark, _partition_files(spark, path), "files") as before:
        wanted = F.ceil(F.col("n_bytes") / file_bytes)
        scattered = before.where((F.col("n_writes") > 1) & (F.col("n_files") > wanted)).select(*parts, wanted.alias("wanted"))
        if not scattered.isEmpty():
            rows = versions.read(spark, path, STORE_ROWS, parts).alias("t").join(scattered.alias("s"), versions.same_partition("t", "s", parts))
            share = F.pmod(F.xxhash64("t.series_key", "t.time_ns"), F.col("s.wanted"))
            merged = rows.repartition(*[F.col(f"t.{p}") for p in parts], share).select("t.*")
            versions.write(merged, path, parts, scattered)
        after = _partition_files(spark, path)
        both = before.alias("b").join(after.alias("a"), versions.same_partition("b", "a", parts))
        return stage(spark, both.select(
            "b.org", "b.bucket", F.col(f"b.{FULL_NAME.name}").alias("measurement"), "b.day", "b.n_rows",
            F.col("b.n_files").alias("files_before"), F.col("a.n_files").alias("files_after"),
        ), "compaction")


class OwnStore:
    """A store table in a fresh folder, filled with ``rows`` in one write, or ``daily`` in one for each UTC day of ``written_at``.

    The run made every file there itself, so it may also delete them. Other tables
    keep the files of replaced partitions (see ``rewrite_store``).
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, daily: bool = False):
        self.spark, self.path = spark, fresh_dir(spark, "store")
        number = F.unix_date(day_of_ts(F.col("written_at"))) + 1 if daily else F.lit(1)
        out = in_folders(rows.select(*schemas.STORE_COLUMNS))
        versions.write_first(out.repartition(number, *schemas.POINT_PARTITIONS), self.path, schemas.POINT_PARTITIONS, number)

    def delete_replaced(self) -> None:
        """Delete the partition folders that later writes replaced."""
        old = versions.files(self.spark, self.path, STORE_ROWS, schemas.POINT_PARTITIONS).where("not current")
        jvm = self.spark._jvm
        files = jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(self.spark._jsc.hadoopConfiguration())

        def delete(row) -> None:
            files.delete(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.folder)), True)

        # One after the other, ten thousand folders take about a minute.
        with ThreadPoolExecutor(DELETIONS_AT_ONCE) as pool:
            list(pool.map(delete, old.select(F.regexp_replace("file", "/[^/]*$", "").alias("folder")).distinct().collect()))


def with_received_day(rejects: DataFrame) -> DataFrame:
    return rejects.select(*schemas.REJECT_COLUMNS, day_of_ts(F.col("received_at")).alias("received_day"))


def append_rejects(rejects: DataFrame, path: str, replaced: DataFrame | None = None) -> None:
    """Add dead-letter rows, partitioned by UTC receipt day, in place of the days in ``replaced``."""
    versions.write(spread(with_received_day(rejects), REJECT_PARTITIONS, None, "msg_id"), path, REJECT_PARTITIONS, replaced)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return versions.read(spark, path, REJECT_ROWS, REJECT_PARTITIONS).select(*schemas.REJECT_COLUMNS)


def rewrite_points(spark: SparkSession, path: str, fresh_path: str) -> None:
    """Copy the current points to a fresh table folder, without the files of replaced partitions."""
    versions.rewrite(spark, path, fresh_path, POINT_ROWS, schemas.POINT_PARTITIONS)


def rewrite_store(spark: SparkSession, path: str, fresh_path: str) -> None:
    versions.rewrite(spark, path, fresh_path, STORE_ROWS, schemas.POINT_PARTITIONS)


def rewrite_rejects(spark: SparkSession, path: str, fresh_path: str) -> None:
    versions.rewrite(spark, path, fresh_path, REJECT_ROWS, REJECT_PARTITIONS)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Used where a result feeds several later steps: it is computed once, and
    the later plans know its size.
    """
    path = fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stage`` for the length of a ``with`` block; the copy is deleted after it."""
    path = fresh_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
