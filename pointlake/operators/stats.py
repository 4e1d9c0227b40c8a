"""Exact nearest-rank percentiles without gathering a group into one task.

The percentile ``p`` of ``n`` values is the smallest value ``L`` with at least
``p``% of the values ``<= L``, i.e. the value at rank ``ceil(p * n / 100)``.
Values are first counted per coarse bin (partial aggregation, so a hot group
is combined map-side); a window over the per-group bin counts finds the bin
holding each target rank; only the rows of those bins are then counted per
exact value and scanned in order. Work per task is bounded by the bin width,
not by the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointlake.functions.timeutil import floor_div

DEFAULT_BIN = 1 << 20


def exact_percentiles(
    df: DataFrame, keys: list[str], value: str, percents: dict[str, float], bin_width: int = DEFAULT_BIN
) -> DataFrame:
    """Per group of ``keys``: ``n`` and one column per entry of ``percents`` (name -> percent).

    ``value`` must be an integral column; nulls are ignored.
    """
    vals = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.withColumn("_bin", floor_div(F.col("_v"), bin_width))
    bins = vals.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_bin")
    cum = bins.select(
        *keys,
        "_bin",
        "_c",
        F.sum("_c").over(w).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"),
    )
    targets = cum.select(
        *keys,
        "_bin",
        "_cum",
        "_c",
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("name"), F.ceil(F.col("_n") * F.lit(p) / F.lit(100.0)).cast("bigint").alias("rank"))
                    for name, p in percents.items()
                ]
            )
        ).alias("_t"),
    )
    targets = targets.select(
        *keys,
        "_bin",
        "_n",
        F.col("_t.name").alias("_name"),
        F.greatest(F.col("_t.rank"), F.lit(1)).alias("_rank"),
        (F.col("_cum") - F.col("_c")).alias("_before"),
        "_cum",
    ).filter((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
    targets = targets.select(*keys, "_bin", "_n", "_name", (F.col("_rank") - F.col("_before")).alias("_r"))
    # At most one target bin per group and percentile, but the number of groups
    # is only known once computed: adaptive execution broadcasts this side
    # when its measured size allows and shuffles it otherwise.
    counted = (
        vals.join(targets.select(*keys, "_bin").distinct(), [*keys, "_bin"])
        .groupBy(*keys, "_bin", "_v")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    wv = Window.partitionBy(*keys, "_bin").orderBy("_v")
    ranked = counted.select(*keys, "_bin", "_v", F.sum("_k").over(wv).alias("_upto"))
    picked = (
        ranked.join(targets, [*keys, "_bin"])
        .filter(F.col("_upto") >= F.col("_r"))
        .groupBy(*keys, "_n", "_name")
        .agg(F.min("_v").alias("_p"))
    )
    out = picked.groupBy(*keys, F.col("_n").alias("n")).pivot("_name", list(percents)).agg(F.first("_p"))
    return out
