"""Spelling variants: words that differ by one letter, found with a dictionary of trie-node pairs.

A trie over the words and one over the reversed words give each beginning and each
end of a word the number of its node. Leaving out one letter of a word leaves a
pair of nodes, the beginning before it and the end after it. Two words of equal
length with the same pair differ in that letter alone, and a word that is cut
between these two nodes lacks the letter. So one grouping by pairs finds exactly
the words at distance one, without comparing any two words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointlake.llm.staging import checkpointed

# Node numbers follow from the letters on the path: a polynomial modulo a prime, so all tasks number alike.
_PRIME = (1 << 61) - 1
_BASE = 1_412_307_829_553_417_161
# How a word takes part in a pair: cut between the two nodes, or with a letter left out. Of a run of
# equal letters, only the first one left out can meet a cut, since the others give the same shorter word.
CUT, LEFT_OUT, FIRST_LEFT_OUT = 0, 1, 2
ROWS_AT_ONCE = 1 << 16
LETTERS = r"[A-Za-z\u00C0-\u00FF]+"


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters in a text, A-Z in lower case; none for a null text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0)), F.array().cast("array<string>"))


def frequent_words(words: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: the distinct values of the column ``word`` of sufficient length and number."""
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def path_numbers(letters: str) -> np.ndarray:
    """The trie nodes passed on the way along ``letters``, from the root on."""
    return np.fromiter(accumulate(map(ord, letters), lambda node, c: (node * _BASE + c) % _PRIME, initial=1), np.int64, len(letters) + 1)


def _pairs_of(word: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    begins, ends = path_numbers(word), path_numbers(word[::-1])[::-1]
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
    kinds = np.where(np.r_[True, letters[1:] != letters[:-1]], FIRST_LEFT_OUT, LEFT_OUT)[: len(word)]
    return np.r_[begins, begins[:-1]], np.r_[ends, ends[1:]], np.r_[np.full(len(word) + 1, CUT), kinds].astype(np.int32)


def node_pairs(words: DataFrame) -> DataFrame:
    """``before, after, kind, id, n``: the node pairs of every row of ``words`` (``id, word, n``), two per letter and one more."""

    def rows(held: list, ids: list, counts: list) -> pa.RecordBatch:
        before, after, kind = map(np.concatenate, zip(*held))
        sizes = [len(pairs[0]) for pairs in held]
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, (before, after, kind, np.repeat(ids, sizes), np.repeat(counts, sizes)))], ["before", "after", "kind", "id", "n"]
        )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, ids, counts, letters = [], [], [], 0
            for word_id, word, n in zip(*(batch.column(name).to_pylist() for name in ("id", "word", "n"))):
                held.append(_pairs_of(word))
                ids.append(word_id)
                counts.append(n)
                letters += len(word)
                if letters > ROWS_AT_ONCE:
                    yield rows(held, ids, counts)
                    held, ids, counts, letters = [], [], [], 0
            if held:
                yield rows(held, ids, counts)

    return words.select("id", "word", "n").mapInArrow(expand, "before long, after long, kind int, id long, n long")


def _near(one: Column, other: Column) -> Column:
    both = (one["kind"] != CUT) & (other["kind"] != CUT) & (one["id"] != other["id"])
    return both | (F.abs(one["kind"] - other["kind"]) == FIRST_LEFT_OUT - CUT)


def neighbours(words: DataFrame) -> DataFrame:
    """``id, n_near, best``: how many words are one letter away, and the most frequent of them (``n``, then smallest ``id``).

    Words that share a pair differ in one letter, so a group has at most one word
    for each letter of the alphabet, and one that is cut there.
    """
    word = F.struct("id", "n", "kind")
    groups = node_pairs(words).groupBy("before", "after").agg(F.collect_list(word).alias("words")).where("size(words) > 1")

    def seen_from(one: Column) -> Column:
        around = F.filter("words", lambda other: _near(one, other))
        best = F.array_max(F.transform(around, lambda o: F.struct(o["n"].alias("n"), (-o["id"]).alias("minus_id"))))
        return F.struct(one["id"].alias("id"), F.size(around).alias("n_near"), best.alias("best"))

    found = groups.select(F.explode(F.transform("words", seen_from)).alias("f")).where("f.n_near > 0")
    return found.groupBy("f.id").agg(F.sum("f.n_near").alias("n_near"), F.max("f.best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``id, root``: the end of the chain of forms that starts at each row of ``forms`` (``id, root``: the next form).

    A form is at least ten times as frequent as its word, so a chain has at most 18
    steps in 64 bits. Each join doubles the steps taken: five are enough for any input.
    """
    for _ in range(5):
        further = forms.select(F.col("id").alias("root"), F.col("root").alias("further"))
        forms = checkpointed(forms.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root")))
    return forms


def variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: each word of ``counts`` (``word, n``, each word once) with its usual spelling.

    ``form`` is the most frequent word one letter away (of equal ones the first in code-point
    order), if it is at least ``ratio`` (10 or more) times as frequent; else null. ``root`` follows forms to the last.
    Null words are left out.
    """
    if ratio < 10:
        raise ValueError("ratio must be at least 10")
    # Numbers given after sorting keep the order of the words.
    ordered = counts.where("word is not null").select("word", "n").orderBy("word")
    words = checkpointed(ordered.select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    near = words.join(neighbours(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("best.n") >= F.col("n") * ratio, F.col("best")).alias("best"),
    )
    near = checkpointed(near.select("id", "word", "n", "n_near", (-F.col("best.minus_id")).alias("form_id"), F.col("best.n").alias("form_n")))
    ends = roots(near.where("form_id is not null").select("id", F.col("form_id").alias("root")))
    form = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    last = words.select(F.col("id").alias("root"), F.col("word").alias("last"))
    named = near.join(form, "form_id", "left").join(ends, "id", "left").join(last, "root", "left")
    return named.select("word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n")
