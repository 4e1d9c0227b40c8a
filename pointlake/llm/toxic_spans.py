"""Toxic spans from a linear-chain conditional random field.

The chain has two tags per word, harmless and toxic. Training needs words with
tags, but labels are known per text only: in texts labelled toxic, the words
that stand there far more often than chance allows are tagged toxic, all
others harmless. The field learns from these how strongly each such word, and
a toxic word beside it, speaks for the toxic tag. Forward and backward sums
then give every word's probability; a text's score is the probability that
at least one of its telling words is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
SEGMENT = 32
RESULT = "score double, spans array<struct<start: int, end: int, probability: double>>"


class ChainField(NamedTuple):
    """Scores for the toxic tag, in natural logarithms; harmless after harmless scores 0."""

    lexicon: dict[str, int]  # word -> its place in emissions; all other words have place 0
    emissions: np.ndarray
    transitions: np.ndarray  # 2 x 2, from the row's tag to the column's


def sample_texts(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``text, toxic`` of at most ``per_class`` texts of each class. The ids are chosen first, so no text is shuffled."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # With a limit, every partition passes on only its own first rows, however many texts a class has.
    clean, toxic = (known.where(F.col("toxic").cast("int") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1))
    chosen = clean.union(toxic)
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def telling_words(texts: list[tuple[set[str], int]], least: float = 18.0) -> list[str]:
    """Words that toxic texts hold more often, by a log-likelihood ratio over ``least`` (odds of chance about 1 in 50,000)."""
    sizes = Counter(toxic for _, toxic in texts)
    held = {k: Counter(w for words, toxic in texts if toxic == k for w in words) for k in (0, 1)}
    share = sizes[1] / max(1, len(texts))
    found = []
    for word, toxic in held[1].items():
        clean = held[0][word]
        expected = (toxic + clean) * share
        ratio = 2 * (toxic * np.log(toxic / expected) + (clean * np.log(clean / (toxic + clean - expected)) if clean else 0.0))
        if toxic > expected and ratio > least and toxic / sizes[1] > 4 * clean / max(1, sizes[0]):
            found.append(word)
    return sorted(found)


def chain_sums(odds: np.ndarray, transitions: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The toxic tag's marginals, and the sums of those of neighbouring tags, a chain counting ``times`` times.

    ``odds``: words x chains, how much likelier each word makes the toxic tag. With two tags the
    forward and backward sums are needed only as odds too, which neither overflow nor vanish.
    """
    (_, enter), (leave, stay) = np.exp(transitions)
    forward, backward = odds.copy(), np.ones_like(odds)
    for t in range(1, len(odds)):
        forward[t] *= (enter + stay * forward[t - 1]) / (1 + leave * forward[t - 1])
    for t in range(len(odds) - 2, -1, -1):
        after = odds[t + 1] * backward[t + 1]
        backward[t] = (leave + stay * after) / (1 + enter * after)
    both = forward * backward
    before, after = forward[:-1], (odds * backward)[1:]
    begun, ended, held = enter * after, leave * before, stay * before * after
    share = times / (1 + begun + ended + held)
    return both / (1 + both), np.array([[share.sum(), (share * begun).sum()], [(share * ended).sum(), (share * held).sum()]])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_words: int = 2000, steps: int = 150) -> ChainField:
    """Train on ``docs`` (``doc_id, text``) with ``labels`` (``doc_id, toxic``).

    Uses at most ``per_class`` labelled texts per class, of at most
    ``max_words`` words each, which bounds what the driver holds. Without toxic texts the
    field knows no word and every score is 0.
    """

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([found if len(found := WORD.findall(t.lower())) <= max_words else [] for t in texts])

    rows = [(r["w"], int(r["toxic"])) for r in sample_texts(docs, labels, per_class).select(words("text").alias("w"), "toxic").collect() if r["w"]]
    rows.sort()
    lexicon = {word: i + 1 for i, word in enumerate(telling_words([(set(w), toxic) for w, toxic in rows]))}
    chains, tags = [], []
    for found, toxic in rows:
        ids = np.array([lexicon.get(w, 0) for w in found] + [0] * (-len(found) % SEGMENT)).reshape(-1, SEGMENT)
        chains.append(ids)
        tags.append((ids > 0) & (toxic == 1))
    emissions, transitions = np.zeros(len(lexicon) + 1), np.zeros((2, 2))
    if not lexicon:
        return ChainField(lexicon, emissions, transitions)
    ids, tag = np.concatenate(chains), np.concatenate(tags).astype(int)
    telling = ids.any(axis=1)
    plain = np.flatnonzero(~telling)[: 2 * telling.sum() + 100]  # chains without a telling word are all alike
    chosen = np.concatenate([np.flatnonzero(telling), plain])
    # Most chains hold one telling word or none, so many are equal: each kind is summed once.
    kinds, times = np.unique(np.hstack([ids[chosen], tag[chosen]]), axis=0, return_counts=True)
    ids, tag = kinds[:, :SEGMENT], kinds[:, SEGMENT:]
    ids, tag, each = ids.T, tag.T, np.tile(times.astype(float), SEGMENT)
    seen = np.bincount(ids.ravel(), each * tag.ravel(), len(emissions))
    followed = np.array([[((tag[:-1] == a) & (tag[1:] == b)).sum(axis=0) @ times for b in (0, 1)] for a in (0, 1)], float)
    counts = np.bincount(ids.ravel(), each, len(emissions)) + 1.0
    for _ in range(steps):
        marginals, pairs = chain_sums(np.exp(emissions)[ids], transitions, times)
        expected = np.bincount(ids.ravel(), each * marginals.ravel(), len(emissions))
        emissions += 4 * ((seen - expected) / counts - 0.002 * emissions)
        transitions += (followed - pairs) / followed.sum() * 4 - 0.002 * transitions
        transitions -= transitions[0, 0]
    return ChainField(lexicon, emissions, transitions)


def tag_words(field: ChainField, places: list[int], ids: list[int], n_words: int) -> tuple[np.ndarray, float]:
    """The toxic probability of each lexicon word at ``places`` in a chain of ``n_words`` words, and that of any of them.

    Stretches of other words between them all act alike, so each is one power of
    the same 2 x 2 matrix.
    """
    step, other = np.exp(field.transitions), np.exp([0.0, field.emissions[0]])
    plain = step * other

    def stretch(n: int) -> np.ndarray:
        power = np.linalg.matrix_power(plain / plain.max(), n)
        return power / power.max()

    gaps = np.diff([-1, *places, n_words]) - 1
    # Before the first word there is no transition, so the first stretch starts from its own emission.
    start = np.ones(2) if gaps[0] == 0 else other @ stretch(int(gaps[0]) - 1) @ step
    before, at = [], start
    for k, word in enumerate(ids):
        if k:
            at = at @ stretch(int(gaps[k])) @ step
        at = at / at.sum()
        before.append(at)
        at = at * np.exp([0.0, field.emissions[word]])
    after, at = [], np.ones(2)
    for k in range(len(ids) - 1, -1, -1):
        at = stretch(int(gaps[k + 1])) @ at if k == len(ids) - 1 else stretch(int(gaps[k + 1])) @ step @ at
        at = at / at.sum()
        after.append(at)
        at = at * np.exp([0.0, field.emissions[ids[k]]])
    both = np.array(before) * np.array(after[::-1]) * np.exp(np.stack([np.zeros(len(ids)), field.emissions[ids]], axis=1))
    # The share of the chain's sum in which all these words are harmless.
    harmless, at = 1.0, start
    for k, word in enumerate(ids):
        if k:
            at = at @ stretch(int(gaps[k])) @ step
        at = at * np.exp([0.0, field.emissions[word]])
        end = at * after[len(ids) - 1 - k]
        harmless *= end[0] / end.sum()
        at = np.array([1.0, 0.0])
    return both[:, 1] / both.sum(axis=1), 1 - harmless


def score(text: Column, field: ChainField, span_probability: float = 0.5) -> Column:
    """A struct ``score, spans`` for each whole text.

    ``spans`` holds the character offsets of the words whose toxic probability
    is at least ``span_probability``. Null and empty texts, and texts without a word of
    the lexicon, score 0.
    """

    @F.pandas_udf(RESULT)
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for t in texts:
                if field.lexicon.keys().isdisjoint(WORD.findall(t.lower())):
                    out.append((0.0, []))
                    continue
                words = list(WORD.finditer(t))
                hits = [(i, field.lexicon[w]) for i, m in enumerate(words) if (w := m[0].lower()) in field.lexicon]
                if not hits:
                    out.append((0.0, []))
                    continue
                chance, any_toxic = tag_words(field, [i for i, _ in hits], [k for _, k in hits], len(words))
                spans = [
                    {"start": words[i].start(), "end": words[i].end(), "probability": float(p)}
                    for (i, _), p in zip(hits, chance) if p >= span_probability
                ]
                out.append((float(any_toxic), spans))
            yield pd.DataFrame(out, columns=["score", "spans"])

    return tag(F.coalesce(text, F.lit("")))
