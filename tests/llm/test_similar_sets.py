"""Chosen-path near-duplicates, spelling variants and whitening against plain versions of the same rules."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointlake.llm import chosen_paths, spelling_variants, whitening

WORDS = [f"w{i}" for i in range(400)]


def _plain_components(docs: list[tuple]) -> set[tuple]:
    """Every two sets compared; components by repeated merging."""
    sets = []
    for _, text in docs:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    low = [doc_id for doc_id, _ in docs]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if low[j] < low[i] and 100 * len(a & b) >= 85 * len(a | b) > 0:
                    low[i], changed = low[j], True
    return {(doc_id, len(s), first) for (doc_id, _), s, first in zip(docs, sets, low)}


def _documents() -> list[tuple]:
    """Made-up texts: a base with light and heavy edits, a shared passage, copies, and odd ones."""
    rng = random.Random(5)
    base, passage = rng.choices(WORDS, k=150), rng.choices(WORDS, k=60)
    texts = []
    for _ in range(60):
        edited = list(base)
        for _ in range(rng.choice([1, 2, 3, 5, 9])):
            edited[rng.randrange(len(edited))] = rng.choice(WORDS)
        texts.append(" ".join(edited))
    texts += [" ".join(passage + rng.choices(WORDS, k=40)) for _ in range(40)]
    texts += ["Same Text twice", "same text\ttwice", "same text", None, "", " \n ", "x" * 100_000, "one two three four five", " ".join(base), " ".join(base)]
    return [(7 * i + 3, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("small", [chosen_paths.SMALL, 16])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, small):
    """Also if most nodes are crowded, so that they branch and end in blocks."""
    monkeypatch.setattr(chosen_paths, "SMALL", small)
    docs = _documents()
    rows = spark.createDataFrame([(i, t, i, "x") for i, t in docs], "doc_id long, text string, digest int, row string")
    found = chosen_paths.near_duplicates(rows)
    assert set(map(tuple, found.collect())) == _plain_components(docs)


def test_components_of_repeated_and_unnamed_rows(spark):
    rows = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, chosen_paths.near_duplicates(rows).collect()), key=repr)
    assert found == [(2, 2, 2), (4, 2, 2), (4, 2, 2), (None, 0, None), (None, 2, 2)]
    assert chosen_paths.near_duplicates(rows.limit(0)).collect() == []


def _plain_variants(counts: dict[str, int]) -> set[tuple]:
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(around[w]), counts.get(form[w])))
    return rows


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abé", k=rng.randrange(1, 7))): rng.choice([1, 2, 30, 400, 5000]) for _ in range(300)}
    counts |= {"z" * 3000: 900, "z" * 3001: 50, "z" * 3002: 5, "letter": 100, "leter": 10, "ltter": 11}
    rows = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, id int")
    assert set(map(tuple, spelling_variants.variants(rows).collect())) == _plain_variants(counts)
    assert spelling_variants.variants(rows.limit(0)).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    texts = spark.createDataFrame([("Éclair ÉCLAIR eclair_Eclair x",), (None,), ("",)], "text string")
    words = texts.select(F.explode(spelling_variants.letter_runs(F.col("text"))).alias("word"))
    # Only A-Z change: an accented capital stays.
    assert sorted(r.word for r in words.collect()) == ["eclair", "eclair", "x", "Éclair", "Éclair"]
    assert {tuple(r) for r in spelling_variants.frequent_words(words, 3, 2).collect()} == {("Éclair", 2), ("eclair", 2)}


def _plain_whitening(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    distinct = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    deviation = ((len(distinct) * x - distinct.sum(0)) ** 2).sum(1)
    return (x - distinct.mean(0)) @ vectors[:, :k] / np.sqrt(values[:k]), values[:k] / values.sum(), deviation


def test_whitened_vectors_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((400, 40)) * np.linspace(90, 60, 40)).astype(np.int64) + 1_000_000
    x[100:150] = x[0]
    odd = [(-1, None), (-2, []), (-3, [1, 2])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, x array<long>")
    found = whitening.whiten(rows, components=5).toPandas().sort_values(["vec_id", "component"])
    want, explained, deviation = _plain_whitening(x, 5)
    got = found.whitened.to_numpy().reshape(-1, 5)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(found.explained[:5], explained, rtol=1e-10)
    assert (found.deviation.to_numpy().reshape(-1, 5) == deviation[:, None]).all()
    assert set(found.n) == {350} and found.identity_error.max() < 1e-10


def test_only_directions_with_variance_are_whitened(spark):
    line = spark.createDataFrame([(i, [i, 2 * i, 5]) for i in range(4)], "vec_id long, x array<long>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    assert whitening.whiten(line.limit(1)).collect() == []
    assert whitening.whiten(line.limit(0)).collect() == []


def test_grid_leaves_out_vectors_with_unusable_entries(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([([0.5, -0.01],), ([nan, 1.0],), ([inf, 1.0],), ([None, 1.0],), (None,), ([1e300, 0.0],)], "v array<double>")
    found = [r[0] for r in rows.select(whitening.on_grid(F.col("v"))).collect()]
    assert found == [[32, -1], None, None, None, None, [whitening.EXACT, 0]]
