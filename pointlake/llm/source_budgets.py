"""Mixing sources to target weights under a token budget.

Weights are given for the values of each level of a tree, such as form,
language and source. The budget flows from the root down: every node gets its
weighted share of its parent's. A node whose texts cannot fill its share takes
what it can, and its siblings take up the rest by their weights; only what all
of them together cannot use is left to the level above. Each leaf then reads
its texts in a seeded order, epoch after epoch, up to its number of tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointlake.llm.staging import checkpointed

BUCKET_BITS = 16


def _joined(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on ``columns``, where null equals null, keeping the left side's."""
    own = {c: f"_right_{c}" for c in columns}
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(r)) for c, r in own.items()), F.lit(True))
    return left.join(right.withColumnsRenamed(own), same, how).drop(*own.values())


def _share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Fill ``budget`` from each parent's ``parent_budget`` by ``weight``, no node beyond its ``capacity``."""
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    before = family.orderBy(F.col("capacity") / F.col("weight"), "node").rowsBetween(Window.unboundedPreceding, -1)
    spent, served = F.coalesce(F.sum("capacity").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = (F.col("parent_budget") - spent) / (F.sum("weight").over(family) - served)
    # With the nodes that fill up first taken out, the rate per weight rises until all others can keep pace.
    rated = nodes.where("weight > 0").withColumn("rate", rate)
    return rated.withColumn("budget", F.least("capacity", F.col("weight") * F.greatest(F.lit(0.0), F.max("rate").over(family)))).drop("rate")


def _weight(name: str, weights: dict[str, float]) -> Column:
    return reduce(lambda w, item: w.when(F.col(name) == item[0], float(item[1])), weights.items(), F.when(F.lit(False), 0.0)).otherwise(1.0)


def leaf_budgets(leaves: DataFrame, levels: dict[str, dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """The tokens each leaf gives. ``leaves`` has a row per combination of the level columns, with its ``tokens``.

    A leaf below any value of weight 0 gives nothing, and its texts are no reason to keep budget from others.
    """
    names = list(levels)
    for name, weights in levels.items():
        leaves = leaves.where(_weight(name, weights) > 0)
    above = None
    for depth, (name, weights) in enumerate(levels.items()):
        parents = names[:depth]
        nodes = leaves.groupBy(*names[: depth + 1]).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(name, weights)).withColumn("node", F.col(name))
        if above is None:
            nodes = nodes.withColumn("parent_budget", F.lit(float(budget)))
        else:
            nodes = _joined(nodes, above.withColumnRenamed("budget", "parent_budget"), parents)
        above = _share_out(nodes, parents).select(*names[: depth + 1], "budget")
    return above


def mix(
    docs: DataFrame,
    tokens: Column,
    levels: dict[str, dict[str, float]],
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 0,
    order_by: tuple[str, ...] = ("doc_id",),
    epoch_col: str = "epoch",
    computed: dict[str, Column] | None = None,
) -> DataFrame:
    """The rows of ``docs`` chosen for the mixture, once per epoch, with ``epoch_col`` from 0.

    ``levels`` maps columns, from the root down, to the weights of their
    values; those in ``computed`` need not exist in ``docs`` and are not returned. Values not listed, null among them, weigh 1, and weight 0 leaves a value out. The
    budget is ``budget_share`` of all tokens. A leaf's last epoch stops at
    the text that crosses its budget, which is taken if at least half of it fits; rows equal
    in ``order_by`` are taken or left together. Rows without tokens cost nothing. An empty table gives no rows.
    """
    names = list(levels)
    branch = [(computed or {}).get(name, F.col(name)).alias(name) for name in names]
    sized = checkpointed(docs.select(*branch, F.xxhash64(*order_by).alias("_key"), F.coalesce(tokens.cast("long"), F.lit(0).cast("long")).alias("tokens")))
    leaves = checkpointed(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = leaf_budgets(leaves, levels, budget_share * total, max_epochs)
    whole = F.when(F.col("size") == 0, 1).otherwise(F.floor((F.col("budget") + 1e-6) / F.greatest("size", F.lit(1))))
    plan = _joined(leaves.withColumnRenamed("tokens", "size"), given, names).withColumn("whole", whole.cast("int"))
    plan = checkpointed(plan.select(*names, "whole", (F.col("budget") - F.col("whole") * F.col("size")).alias("rest")))

    def place(epoch: Column, key: str) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col(key))

    # The last epoch ends at one place of the seeded order per leaf: found first to a
    # 65,536th of the order from sums, then exactly among the rows of that part alone.
    last = _joined(sized, plan.where("rest > 0"), names).select(
        *names, "tokens", "rest", place(F.col("whole"), "_key").alias("place")
    ).withColumn("part", F.shiftright("place", 64 - BUCKET_BITS))
    running = Window.partitionBy(*names).orderBy("part")
    parts = last.groupBy(*names, "part", "rest").agg(F.sum("tokens").alias("sum")).withColumn("after", F.sum("sum").over(running))
    edge = parts.where(F.col("after") > F.col("rest")).groupBy(*names).agg(F.min_by(F.struct("part", (F.col("after") - F.col("sum")).alias("before")), "part").alias("edge"))
    edge = checkpointed(edge.select(*names, "edge.*"))
    inside = _joined(last, edge.withColumnRenamed("part", "edge"), names).where("part = edge")
    after = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    over = after - F.col("tokens") / 2 > F.col("rest")
    first_out = inside.withColumn("over", over).groupBy(*names).agg(
        F.min(F.when(F.col("over"), F.col("place"))).alias("stop"), F.max("place").alias("edge_end")
    )
    ends = checkpointed(_joined(plan, first_out, names, "left"))

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != epoch_col))
    keyed = docs.select(row.alias("row"), *branch, F.xxhash64(*order_by).alias("_key"))
    own = place(F.col("whole"), "_key")
    partly = (F.col("rest") > 0) & F.coalesce(own < F.col("stop"), own <= F.col("edge_end"), F.lit(True))
    epochs = F.col("whole") + F.when(partly, 1).otherwise(0)
    chosen = _joined(keyed, ends, names).select("row", epochs.alias("epochs")).where("epochs > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")).select("row.*", F.col("epoch").alias(epoch_col))
