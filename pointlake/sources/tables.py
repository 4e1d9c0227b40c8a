"""Schema-declared readers.

Each table is read with its declared schema, never inferred. ``read_messages``
reads the message log as a batch table for replay or as a file stream for
continuous ingestion; both share one schema, so the union of all micro-batches
equals the batch read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pointlake import schemas

_GLOB_SPECIAL = re.compile(r"([\\*?\[\]{}])")


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_messages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The landed message log: one row per landed copy, repeats included."""
    if streaming:
        reader = spark.readStream.schema(schemas.MESSAGES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        folder, name = _stream_location(spark, path)
        if name is not None:
            reader = reader.option("pathGlobFilter", _GLOB_SPECIAL.sub(r"\\\1", name))
        return reader.parquet(folder)
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for a stream over ``path``.

    A file stream watches a folder. A landed log is normally a folder of
    files; when ``path`` is a single file, its parent folder is watched with a
    file-name filter that admits only that file.
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return path, None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def read_stored_points(spark: SparkSession, path: str) -> DataFrame:
    """The store export: one field of one point per row."""
    return spark.read.schema(schemas.STORED_POINTS).parquet(path)


def read_organizations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ORGANIZATIONS).parquet(path)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.BUCKETS).parquet(path)


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SUBSCRIPTIONS).parquet(path)
