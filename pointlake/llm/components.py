"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointlake.llm.staging import checkpointed


def _hooked(links: DataFrame, smaller: bool) -> DataFrame:
    """Hang the larger (or smaller) neighbours of each node on its smallest neighbour."""
    if smaller:
        around = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    lowest = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    hung = around.join(lowest, "u")
    if smaller:
        hung = hung.select(F.col("v").alias("a"), F.col("low").alias("b")).union(lowest.select("u", "low"))
    else:
        hung = hung.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    return hung.where("a <> b").distinct()


def component_of_nodes(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a, b``).

    The component is the smallest node reachable. Alternates the two star
    operations of Kiveris et al. (2014): every node hangs its neighbours on
    its smallest one, until each component is a star around its minimum. No
    neighbour list is gathered, so a component may hold any share of the nodes.
    Links of a node to itself or with a null end are ignored; without other links the
    result is empty.
    """
    stars = checkpointed(links.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        stars = checkpointed(_hooked(_hooked(stars, smaller=False), smaller=True))
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )
