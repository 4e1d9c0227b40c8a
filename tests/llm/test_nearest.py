"""Vector search against all inner products, with unusable and repeated vectors. The vectors are random."""

from __future__ import annotations

import numpy as np

from pointlake.llm import posting_lists


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    matrix = (centres[rng.integers(0, 12, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    matrix[100:140] = matrix[100]
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), rows[7]]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = posting_lists.nearest(df, df.where("vec_id % 20 = 0"), k=10).toPandas()
    scores, hits = matrix.astype(float) @ matrix.astype(float).T, 0
    for query, rows_of in found.groupby("query_id"):
        rows_of = rows_of.sort_values("rank")
        others = scores[query].copy()
        others[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -others))[:10]) & set(rows_of["vec_id"]))
        assert np.allclose(rows_of["score"], scores[query][rows_of["vec_id"]]) and rows_of["rank"].tolist() == list(range(1, 11))
    assert found["query_id"].nunique() == 150 and hits >= 0.9 * 1500


def test_no_usable_vector_gives_no_rows(spark):
    df = spark.createDataFrame([(20, None), (40, [0.0])], "vec_id long, embedding array<float>")
    assert posting_lists.nearest(df, df).count() == 0


def test_a_query_reaches_every_list_within_the_ratio():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(1200, 32))
    away = posting_lists.distances(centroids, centroids)
    near = np.hstack([np.argsort(away, axis=1)[:, 1:13], rng.integers(0, 1200, (1200, 4))])
    index = posting_lists.ListIndex(centroids, near, 1.0)
    wanted = reached = 0
    for query in rng.normal(size=(40, 32)):
        d = posting_lists.distances(query[None], centroids)[0]
        within = set(np.flatnonzero(d <= 1.3 * d.min()).tolist())
        found = posting_lists.search_graph(index, query, 48, 1.3)
        assert len(found) >= 48
        wanted, reached = wanted + len(within), reached + len(within.intersection(found))
    assert wanted > 40 * 48 and reached >= 0.98 * wanted
