"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint holds the majority bits of the hashes of a text's word
shingles; texts link if their fingerprints differ in at most ``radius`` bits.

Candidates come from covering locality-sensitive hashing (Pagh, 2016). Every
bit position gets a non-zero vector of ``radius + 1`` bits, and every such
vector ``v`` gives one table, which compares only the positions whose vector
has an odd overlap with ``v``. At most ``radius`` differing positions cannot
span the whole space, so some table ignores all of them: every pair within
the radius meets in at least one table, with certainty.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointlake.llm.components import component_of_nodes
from pointlake.llm.staging import checkpointed

BITS = 64
_SIGN = 1 << 63


def _signed(value: int) -> int:
    return value - (1 << BITS) if value & _SIGN else value


def covering_masks(radius: int) -> list[int]:
    """The compared bits of each table, as signed 64-bit integers."""
    vectors = range(1, 1 << (radius + 1))
    own = [1 + i % len(vectors) for i in range(BITS)]
    return [_signed(sum(1 << i for i in range(BITS) if (own[i] & v).bit_count() % 2)) for v in vectors]


def majority_bits(data: bytes, width: int, seed: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer."""
    words = data.lower().split()  # bytes: only A-Z and ASCII white space matter
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(width)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, width: int = 3, seed: int = 42) -> Column:
    """The SimHash of each whole text over ``width``-word shingles, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer words is one shingle; a null text or one without words gives 0.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([majority_bits(t.encode(), width, seed) for t in texts], dtype="int64")

    return simhash(F.coalesce(text, F.lit("")))


def _centres(column: str, free: Column, reach: int) -> Column:
    """All values within ``reach`` flips of the ``free`` bits, each with its number of flips."""
    flips = F.filter(F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)),
                     lambda bit: free.bitwiseAND(bit) != 0)
    layer = F.array(F.struct(F.col(column).alias("centre"), F.lit(0).alias("flips")))
    layers = [layer]
    for k in range(1, reach + 1):
        layer = F.array_distinct(F.flatten(F.transform(layer, lambda c: F.transform(
            flips, lambda bit: F.struct(c["centre"].bitwiseXOR(bit).alias("centre"), F.lit(k).alias("flips"))))))
        layers.append(layer)
    return F.flatten(F.array(*layers)) if reach else layer


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect exactly the distinct ``fp`` values within ``radius`` bits, by way of others or directly.

    Values that share a bucket of a covering table are candidates. Inside a
    bucket, pairs are not listed: two values within the radius have a common
    centre, a value at most half the radius (rounded up for one side, down for
    the other) from each. Candidates meet at their centres and link to one hub
    there, and meeting there also proves the distance. A centre has at most
    C(64, 1) + ... neighbours however many values a bucket holds, so no group is hot.
    """
    masks = covering_masks(radius)
    tables = F.array(*(F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("bucket")) for i, m in enumerate(masks)))
    placed = values.select("fp", F.explode(tables).alias("t")).select("fp", "t.table", "t.bucket")
    shared = placed.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    met = placed.join(shared, ["table", "bucket"])
    compared = F.element_at(F.array(*map(F.lit, masks)), F.col("table") + 1)
    near, far = radius // 2, radius - radius // 2
    spread = met.select("fp", F.explode(_centres("fp", F.bitwise_not(compared), far)).alias("c"))
    hubs = spread.groupBy("c.centre").agg(
        F.min(F.when(F.col("c.flips") <= near, F.col("fp"))).alias("b"),
        F.collect_set("fp").alias("members"),
    ).where(F.col("b").isNotNull() & (F.size("members") > 1))
    return hubs.select(F.explode("members").alias("a"), "b").where("a <> b")


def largest_centre(radius: int) -> int:
    """The most values that can meet at one centre."""
    return sum(comb(BITS, k) for k in range(radius - radius // 2 + 1))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 2) -> DataFrame:
    """``id_col, digest, fp, component_id, first_digest``: one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, and
    ``first_digest`` the hash of that row's text. Equal fingerprints always link, so null
    texts, empty texts and texts without words form one component. Repeated rows are
    kept. Null ids come after all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = checkpointed(docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), fingerprint(text, width).alias("fp")))
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "digest")
    classes = marked.groupBy("fp").agg(F.min(row).alias("low"))
    groups = component_of_nodes(near_links(classes.select("fp"), radius))
    joined = classes.join(groups, classes["fp"] == groups["node"], "left").select(
        "fp", "low", F.coalesce("component", "fp").alias("component")
    )
    lowest = joined.groupBy("component").agg(F.min("low").alias("first"))
    named = joined.join(lowest, "component").select("fp", "first")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), "digest", "fp", F.col("first.id").alias("component_id"), F.col("first.digest").alias("first_digest")
    )


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, the one with the smallest id stays."""
    firsts = near_duplicates(docs, id_col, text_col, width, radius).select(
        F.xxhash64("component_id").alias("id"), F.col("first_digest").alias("digest")
    ).distinct()
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    marked = docs.select(row.alias("row"), F.xxhash64(id_col).alias("id"), F.xxhash64(text).alias("digest"))
    return marked.join(firsts, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
