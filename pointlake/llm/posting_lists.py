"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are divided among lists around centroids fitted on a bounded sample.
A vector near the border of its list also joins the nearest neighbouring lists, so that a
query close to the border misses nothing. A query finds its nearest centroids
through a graph held in memory and reads the lists whose distance is within a
ratio of the nearest one's, and always a fixed number of the nearest: few in dense
regions, more where all lists are about equally far. Long lists are searched in blocks of bounded size.

The largest inner product becomes the smallest distance by one more dimension
that brings all vectors to the same length.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ListIndex(NamedTuple):
    """Centroids in the lengthened space, and each centroid's neighbours in the search graph."""

    centroids: np.ndarray
    neighbours: np.ndarray
    longest: float  # the length that all vectors are brought to


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.maximum(0.0, longest**2 - (vectors**2).sum(axis=1))
    return np.hstack([vectors, np.sqrt(rest)[:, None]])


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0.0))


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, n: int, penalty: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` centroids nearest to each point, after a penalty on each, and their distances, nearest first."""
    ids, away = [], []
    for start in range(0, len(points), 1024):
        d = distances(points[start : start + 1024], centroids)
        seeming = d + penalty
        some = np.argpartition(seeming, n - 1, axis=1)[:, :n] if n < len(centroids) else np.tile(np.arange(len(centroids)), (len(d), 1))
        some = np.take_along_axis(some, np.argsort(np.take_along_axis(seeming, some, 1), axis=1, kind="stable"), 1)
        ids.append(some)
        away.append(np.take_along_axis(d, some, 1))
    return np.concatenate(ids), np.concatenate(away)


def balanced_centroids(sample: np.ndarray, n_lists: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """K-means in which a list that is too long seems farther away, so that lengths even out."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), n_lists, replace=False)].copy()
    penalty = np.zeros(n_lists)
    for _ in range(rounds):
        own, away = (found[:, 0] for found in nearest_centroids(sample, centroids, 1, penalty))
        sizes = np.bincount(own, minlength=n_lists)
        penalty += 0.05 * away.mean() * (sizes * n_lists / len(sample) - 1).clip(-1, 2)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        for i in np.flatnonzero(sizes == 0):
            centroids[i] = sample[rng.integers(len(sample))]
    return centroids


def fit(vectors: DataFrame, list_length: int = 500, max_lists: int = 8192, max_sample: int = 65_536) -> ListIndex | None:
    """An index for ``vec_id, embedding`` rows that are all usable; ``None`` if there are none.

    The driver holds at most ``max_sample`` vectors, eight for each list, and ``max_lists`` centroids.
    """
    size, longest = vectors.agg(F.count("*"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x.cast("double")))).first()
    if not size:
        return None
    n_lists = int(np.clip(size // list_length, 1, max_lists))
    wanted = min(max_sample, max(20_000, 8 * n_lists))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("embedding").collect()
    longest = float(np.sqrt(longest)) * (1 + 1e-9)
    sample = lengthened(np.array([r[0] for r in chosen], float), longest)
    n_lists = min(n_lists, len(sample))
    centroids = balanced_centroids(sample, n_lists)
    near = nearest_centroids(centroids, centroids, min(13, n_lists))[0][:, 1:]
    far = np.random.default_rng(3).integers(0, n_lists, (n_lists, 4))  # long links keep the graph in one piece
    return ListIndex(centroids, np.hstack([near, far]), longest)


def search_graph(index: ListIndex, query: np.ndarray, breadth: int, ratio: float) -> list[int]:
    """The centroids within ``ratio`` of the nearest one's distance, and at least the ``breadth`` nearest.

    A best-first walk finds them; it ends once it has passed both bounds.
    """
    def away(ids: np.ndarray) -> list[float]:
        return np.sqrt(((index.centroids[ids] - query) ** 2).sum(axis=1)).tolist()

    start = np.unique(np.linspace(0, len(index.centroids) - 1, 8).astype(int))
    found = dict(zip(start.tolist(), away(start)))
    open_ = [(d, i) for i, d in found.items()]
    heapq.heapify(open_)
    least = min(found.values())
    kept = [-d for d in found.values()]  # the ``breadth`` smallest distances, largest first
    heapq.heapify(kept)
    while open_:
        d, i = heapq.heappop(open_)
        # Some lists are reached only through farther ones, so the walk goes a little past the ratio.
        if len(kept) >= breadth and d > max(-kept[0], 1.1 * ratio * least):
            break
        fresh = np.array([j for j in dict.fromkeys(index.neighbours[i].tolist()) if j not in found], int)
        if not len(fresh):
            continue
        for dj, j in zip(away(fresh), fresh.tolist()):
            found[j] = dj
            least = min(least, dj)
            heapq.heappush(open_, (dj, j))
            heapq.heappush(kept, -dj)
            if len(kept) > breadth:
                heapq.heappop(kept)
    nearest_first = sorted(found, key=found.get)
    return [j for place, j in enumerate(nearest_first) if place < breadth or found[j] <= ratio * least + 1e-9]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    copies: int = 4,
    border_ratio: float = 1.1,
    search_ratio: float = 1.08,
    breadth: int = 16,
    block: int = 4000,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query.

    Both inputs have ``vec_id, embedding``. A query never finds its own id.
    Vectors that are null, zero or hold a null or non-finite component take no
    part. ``score`` is the inner product in double precision; ties go to the smaller
    id. Rows repeated in ``vectors`` count once, and so do repeated queries. A vector is in at most ``copies`` lists, so
    the index grows in proportion to the table. Recall depends on ``copies``, the ratios and ``breadth``.
    """
    found = "query_id long, vec_id long, score double"
    vectors = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    queries = queries.select(F.col("vec_id").alias("query_id"), "embedding").where(usable(F.col("embedding")))
    index = fit(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    @F.pandas_udf("array<int>")
    def lists_of_vector(rows: pd.Series) -> pd.Series:
        points = lengthened(np.array(rows.tolist(), float), index.longest)
        ids, away = nearest_centroids(points, index.centroids, min(copies, len(index.centroids)))
        return pd.Series([i[d <= border_ratio * d[0] + 1e-9].astype("int32") for i, d in zip(ids, away)])

    @F.pandas_udf("array<int>")
    def lists_of_query(rows: pd.Series) -> pd.Series:
        out = []
        for query in np.array(rows.tolist(), float):
            # Only the direction of a query matters, so it gets the common length.
            reached = search_graph(index, np.append(query * index.longest / np.linalg.norm(query), 0.0), breadth, search_ratio)
            out.append(np.array(reached, "int32"))
        return pd.Series(out)

    placed = vectors.withColumn("list", F.explode(lists_of_vector("embedding")))
    asked = queries.withColumn("list", F.explode(lists_of_query("embedding")))
    lengths = {r["list"]: r["n"] for r in placed.groupBy("list").agg(F.count("*").alias("n")).collect()}
    demand = {r["list"]: r["n"] for r in asked.groupBy("list").agg(F.count("*").alias("n")).collect()}
    most = len(index.centroids)
    blocks = F.array(*(F.lit(-(-lengths.get(i, 0) // block)) for i in range(most)))
    turns = F.array(*(F.lit(-(-demand.get(i, 0) // block)) for i in range(most)))

    def each(count: Column) -> Column:
        return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))

    # Every block of a list meets every group of its queries, so neither side of a pair is large.
    left = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("list")]).cast("int")).withColumn("turn", each(turns[F.col("list")]))
    right = asked.withColumn("turn", F.pmod(F.xxhash64("query_id"), turns[F.col("list")]).cast("int")).withColumn("block", each(blocks[F.col("list")]))

    def best(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = own.drop_duplicates("vec_id").sort_values("vec_id")
        ids, matrix = own["vec_id"].to_numpy(), np.array(own["embedding"].tolist(), float)
        parts = []
        for start in range(0, len(asking), 256):
            part = asking.iloc[start : start + 256]
            scores = np.array(part["embedding"].tolist(), float) @ matrix.T
            for query_id, row in zip(part["query_id"], scores):
                row[ids == query_id] = -np.inf
                least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                near = np.flatnonzero(row >= least)
                near = near[np.argsort(-row[near], kind="stable")][:k]  # ids ascend, so ties keep the smaller
                near = near[row[near] > -np.inf]
                parts.append((np.full(len(near), query_id), ids[near], row[near]))
        return pd.DataFrame({name: np.concatenate([p[i] for p in parts]) for i, name in enumerate(("query_id", "vec_id", "score"))})

    keys = ["list", "block", "turn"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
