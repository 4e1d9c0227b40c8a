"""Shards of bounded size by extendible hashing.

A directory maps the first bits of a row's hash to a shard. All rows start in
one bucket; only a bucket over the byte limit is split on its next bit, so
dense parts of the hash range get more bits than others. The directory is as
deep as its deepest bucket and is built from byte sums, never from the rows'
text.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.llm.staging import checkpointed


def _prefix(value: str, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit value, as a number."""
    return F.shiftrightunsigned(value, 64 - bits) if bits else F.lit(0).cast("long")


def _label(depth: Column, prefix: Column) -> Column:
    return F.when(depth == 0, "all").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))


def directory(sizes: DataFrame, max_bytes: int) -> tuple[int, DataFrame]:
    """The directory's depth in bits, and its entries ``entry, shard``.

    ``sizes`` has one row per hash value (``h, bytes``), none over ``max_bytes``.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = ceil(log2(max(1, total / max_bytes)))
    while True:
        cells = sizes.groupBy(_prefix("h", depth).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        if depth == 64 or (cells.agg(F.max("bytes")).first()[0] or 0) <= max_bytes:
            break
        depth += 1
    # Every cell belongs to the widest bucket around it that fits.
    around = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {depth} - depth)")
    )
    buckets = around.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") <= max_bytes)
    widest = around.drop("bytes").join(buckets, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth"))
    named = widest.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {depth} - depth)"))
    return depth, named.select(F.col("cell").alias("entry"), _label(F.col("depth"), F.col("prefix")).alias("shard"))


def assign_shards(docs: DataFrame, n_bytes: Column, max_bytes: int, shard_col: str = "shard") -> DataFrame:
    """``docs`` with the name of each row's shard, none larger than ``max_bytes``.

    The hash covers the whole row, so a key that many rows share is spread
    like any other. Equal rows share a hash; if they exceed the limit together, they
    are dealt to numbered pages of their own. So is a single row over the
    limit, the one case in which a shard is larger. Null sizes count as 0. A column
    named ``shard_col`` is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != shard_col]
    size = F.coalesce(n_bytes.cast("long"), F.lit(0).cast("long"))
    rows = docs.select(F.struct(*columns).alias("row"), size.alias("bytes"), F.xxhash64(*columns).alias("h"))
    sizes = checkpointed(rows.groupBy("h").agg(F.sum("bytes").alias("bytes")))
    depth, entries = directory(sizes.where(F.col("bytes") <= max_bytes), max_bytes)
    entries = checkpointed(entries)
    placed = rows.withColumn("entry", _prefix("h", depth))
    heavy = sizes.where(F.col("bytes") > max_bytes).select("h")
    if heavy.isEmpty():
        return placed.join(entries, "entry").select("row.*", F.col("shard").alias(shard_col))
    # Each input partition numbers its own copies, so that no task holds all of them.
    own = Window.partitionBy("h", "part").orderBy("bytes")
    copies = rows.withColumn("part", F.spark_partition_id()).join(heavy, "h", "left_semi")
    per_page = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("bytes")))
    page = F.floor((F.row_number().over(own) - 1) / per_page)
    paged = copies.select("row", F.concat_ws("-", F.lit("page"), F.hex("h"), "part", page).alias("shard"))
    rest = placed.join(heavy, "h", "left_anti").join(entries, "entry").select("row", "shard")
    return rest.union(paged).select("row.*", F.col("shard").alias(shard_col))
