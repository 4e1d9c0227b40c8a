"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit, over
hashed letter n-grams, predicts that bit of a text's codeword; the language
whose codeword has the least loss, each bit weighted by how reliable its
classifier is, wins. Wrong bits are outvoted as long as the codewords stay
far enough apart, and a near tie marks the text as ambiguous.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURE_BITS = 13
NOT_LETTERS = re.compile(r"[\W\d_]+")
RESULT = "lang_pred string, score double, ambiguous boolean"


class LanguageCodes(NamedTuple):
    """A fitted model: codewords of +1 and -1 per language, and one linear classifier per bit."""

    languages: list[str]
    codewords: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits
    bias: np.ndarray  # bits
    reliability: np.ndarray  # bits


def letter_grams(text: str) -> np.ndarray:
    """Hashed three-byte windows over the lower-case words of a text; empty if it has no letters."""
    words = NOT_LETTERS.sub(" ", text.lower())
    if not any(map(str.isalpha, words)):
        return np.empty(0, np.uint32)
    codes = np.frombuffer(f" {words} ".encode(), np.uint8).astype(np.uint32)
    mixed = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - FEATURE_BITS)


def design_codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """Codewords far apart: all possible bits for up to five languages, else the best of 200 random draws."""
    if n_languages <= 5:
        n_bits = max(1, (1 << max(0, n_languages - 1)) - 1)
        bits = np.arange(1, n_bits + 1)[None, :] >> np.arange(n_languages)[:, None] & 1
        return np.where(bits, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    n_bits = max(15, 10 * int(np.ceil(np.log2(n_languages))))
    draws = (np.where(rng.random((n_languages, n_bits)) < 0.5, -1.0, 1.0) for _ in range(200))
    return max(draws, key=lambda c: (n_bits - (c @ c.T - 2 * n_bits * np.eye(n_languages)).max()) / 2)


def sample_texts(labelled: DataFrame, per_language: int) -> DataFrame:
    """``lang, text``: of each language the ``per_language`` distinct texts with the smallest hashes.

    Hashes are spread evenly, so the number of distinct texts tells below which one they lie, with room to spare. Only
    hashes below it are brought together, about twice as many as are wanted, however many texts a language has.
    """
    texts = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    distinct = texts.select("lang", "h").distinct()
    sizes = distinct.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.col("h") / F.lit(2.0**64) + 0.5
    likely = distinct.join(sizes, "lang").where(share * F.col("n") <= 2 * per_language + 100)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = likely.select("lang", "h", place.alias("place")).where(F.col("place") <= per_language).select("lang", "h")
    return texts.join(chosen, ["lang", "h"], "left_semi").dropDuplicates(["lang", "h"]).select("lang", "text")


def fit(labelled: DataFrame, max_texts_per_language: int = 400, max_languages: int = 1000, steps: int = 120) -> LanguageCodes:
    """Fit the classifiers on ``text, lang`` rows of ``labelled``.

    At most ``max_texts_per_language`` texts of each language are gathered,
    chosen by the hash of the text, as sparse counts of a fixed number of
    features; that bounds what the driver holds. Rows with a null language
    or a text without letters teach nothing. Without any rows the model knows no language.
    """

    @F.pandas_udf("grams array<int>, counts array<int>")
    def features(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(letter_grams(t), return_counts=True) for t in texts]
        return pd.DataFrame({"grams": [g.astype("int32") for g, _ in found], "counts": [c.astype("int32") for _, c in found]})

    chosen = sample_texts(labelled, max_texts_per_language).select("lang", features("text").alias("f")).select("lang", "f.*").where(F.size("grams") > 0)
    rows = sorted(chosen.collect(), key=lambda r: (r["lang"], r["grams"], r["counts"]))
    languages = sorted({r["lang"] for r in rows})
    if len(languages) > max_languages:
        raise ValueError(f"{len(languages)} languages; raise max_languages if they are meant")
    codewords = design_codewords(len(languages))
    n_bits = codewords.shape[1]
    x = np.zeros((len(rows), 1 << FEATURE_BITS), np.float32)
    for i, r in enumerate(rows):
        x[i, r["grams"]] = r["counts"]
        x[i] /= np.linalg.norm(x[i])
    target = codewords[[languages.index(r["lang"]) for r in rows]].astype(np.float32) if rows else np.zeros((0, n_bits), np.float32)
    weights, speed, bias = np.zeros((x.shape[1], n_bits), np.float32), 0.0, np.zeros(n_bits, np.float32)
    for _ in range(steps if len(languages) > 1 else 0):
        pull = target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30))) / len(rows)
        speed = 0.9 * speed + x.T @ pull
        weights += 4 * speed
        bias += 2 * pull.sum(axis=0)
    right = ((x @ weights + bias) * target > 0).mean(axis=0) if len(languages) > 1 else np.ones(n_bits)
    return LanguageCodes(languages, codewords, weights, bias, np.clip(2 * right - 1, 0.01, 1))


def decode(model: LanguageCodes, margins: np.ndarray, ambiguous_gap: float) -> tuple[str, float, bool]:
    """The language with the least weighted loss, its share of the belief, and whether the runner-up is close."""
    losses = (model.reliability * np.logaddexp(0, -model.codewords * margins)).sum(axis=1)
    belief = np.exp(losses.min() - losses)
    belief /= belief.sum()
    order = np.argsort(-belief, kind="stable")
    best = float(belief[order[0]])
    return model.languages[order[0]], best, len(order) > 1 and best - float(belief[order[1]]) < ambiguous_gap


def identify(text: Column, model: LanguageCodes, ambiguous_gap: float = 0.2) -> Column:
    """A struct ``lang_pred, score, ambiguous`` for each whole text.

    ``und`` with score 0 stands for null texts, texts without letters, and all texts if the model
    knows no language. Equal losses go to the language first in the alphabet.
    """

    @F.pandas_udf(RESULT)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for grams in map(letter_grams, texts):
                if not len(grams) or not model.languages:
                    out.append((UNKNOWN, 0.0, False))
                    continue
                counts = np.bincount(grams, minlength=1 << FEATURE_BITS).astype(np.float32)
                margins = (counts / np.linalg.norm(counts)) @ model.weights + model.bias
                out.append(decode(model, margins.astype(float), ambiguous_gap))
            yield pd.DataFrame(out, columns=["lang_pred", "score", "ambiguous"])

    return predict(F.coalesce(text, F.lit("")))
