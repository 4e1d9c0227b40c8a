"""License scan: phrases, and an exact set-similarity join of word windows with license templates.

A text matches a template if some window of its words holds at least a given
share of the template's distinct words. A window is half as long again as the
template, so that comment marks or names may stand between the words; line ends
do not matter. Texts are cut into overlapping blocks, so that every window lies
whole in one of them. The join never compares every block with every template.
All words get one global order, rarest first. A matching block must hold one of
the template's few rarest words (prefix filter), enough template words at all
(length filter), and enough of them after the place where the two first meet
(positional filter). In what remains, every window is counted exactly.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a license, by label.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

# Opening words of license notices, by label.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache-2": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gpl-3": "this work is licensed under the gnu general public license version 3",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: Column) -> Column:
    """The words of a text, in their own case, with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), SEPARATORS, " ")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(spaced: Column, phrases: dict[str, str]) -> Column:
    """A struct per phrase found: ``label, n, first, last`` (word positions from 0)."""
    exact = F.translate(spaced, UPPER, LOWER)

    def places(label: str, phrase: str) -> Column:
        pieces = F.split(F.concat(F.lit("|"), exact), f"(?= {phrase} )", -1)
        return F.struct(
            F.lit(label).alias("label"),
            (F.size(pieces) - 1).cast("long").alias("n"),
            _spaces(pieces[0]).alias("first"),
            (_spaces(exact) - _spaces(F.element_at(pieces, -1))).alias("last"),
        )

    likely = [F.contains(F.lower(spaced), F.lit(f" {phrase} ")) for phrase in phrases.values()]
    nothing = F.array().cast("array<struct<label: string, n: long, first: long, last: long>>")
    hit = likely[0]
    for other in likely[1:]:
        hit = hit | other
    return F.when(hit, F.filter(F.array(*(places(k, p) for k, p in phrases.items())), lambda x: x["n"] > 0)).otherwise(nothing)


def _vocabulary(templates: dict[str, str]) -> list[str]:
    return sorted({word for template in templates.values() for word in template.split()})


def rarest_first(docs: DataFrame, templates: dict[str, str]) -> list[str]:
    """The words of all templates, ordered by how many texts hold them.

    ``docs`` needs the column ``words``. Only one count per template word reaches the driver.
    """
    vocabulary = _vocabulary(templates)
    held = docs.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def window_length(template: str) -> int:
    """Words of a text among which a template's words must stand."""
    return ceil(1.5 * len(template.split()))


def overlapping_blocks(words: Column, step: int) -> Column:
    """Blocks of ``2 * step`` words, one from every ``step``-th word on: each run of up to ``step`` words lies whole in one."""
    # As a lambda's variable, the words are split once and not once a block.
    return F.flatten(F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w), F.lit(step)), lambda start: F.slice(w, start, 2 * step),
    )))


def matching_blocks(docs: DataFrame, order: list[str], templates: dict[str, str], threshold: float) -> DataFrame:
    """``key, label, containment`` for each block and template that match.

    ``docs`` has ``key, spaced, words``. ``order`` ranks the template words, rarest first.
    """
    rank = {word: i for i, word in enumerate(order)}
    index, rare = [], set()
    for label, template in templates.items():
        ranks = sorted({rank[word] for word in template.split()})
        need = ceil(threshold * len(ranks) - 1e-9)
        for place, r in enumerate(ranks[: len(ranks) - need + 1]):
            rare.add(order[r])
            index.append(F.struct(
                F.lit(r).alias("rank"), F.lit(place).alias("template_place"), F.lit(label).alias("label"),
                F.lit(need).alias("need"), F.array(*map(F.lit, ranks)).alias("template"),
                F.array(*(F.lit(order[x]) for x in ranks)).alias("template_words"), F.lit(window_length(template)).alias("window"),
            ))
    # One row per rare word of a template: as small as the templates given.
    prefixes = F.broadcast(docs.sparkSession.range(1).select(F.inline(F.array(*index))))
    ranked = F.array_sort(F.transform(
        F.array_intersect("block", F.array(*map(F.lit, order))),
        lambda word: F.array_position(F.array(*map(F.lit, order)), word).cast("int") - 1,
    ))
    likely = docs.where(F.arrays_overlap("words", F.array(*map(F.lit, sorted(rare)))))
    words = F.split(F.trim(F.translate("spaced", UPPER, LOWER)), " ")
    longest = max(map(window_length, templates.values()))
    blocks = likely.select("key", F.explode(overlapping_blocks(words, longest)).alias("block"))
    blocks = blocks.where(F.arrays_overlap("block", F.array(*map(F.lit, sorted(rare))))).select("key", "block", ranked.alias("ranks"))
    shortest = min(ceil(threshold * len(set(t.split())) - 1e-9) for t in templates.values())
    spread = blocks.where(F.size("ranks") >= shortest).select("key", "block", "ranks", F.posexplode("ranks").alias("place", "rank"))
    left = F.least(F.size("ranks") - F.col("place"), F.size("template") - F.col("template_place"))
    met = spread.join(prefixes, "rank").where(
        (F.size("ranks") >= F.col("need")) & (F.least("place", "template_place") + left >= F.col("need"))
    )
    common = F.array_intersect("ranks", "template")
    # A block and a template may share several rare words; the rarest one stands for the pair.
    pairs = met.where((F.size(common) >= F.col("need")) & (common[0] == F.col("rank")))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("block") - F.col("window") + 1))
    held = F.array_max(F.transform(starts, lambda start: F.size(F.array_intersect(F.slice("block", start, F.col("window")), "template_words"))))
    return pairs.where(held >= F.col("need")).select("key", "label", (held / F.size("template")).alias("containment"))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """One row per row of ``docs`` with the licenses that its whole text names or quotes.

    ``n_base, first_word, last_word, base_labels`` tell where the phrases stand;
    ``labels`` adds the templates that a window of words matches, and ``score`` is the
    best share of a template found, 1 for a phrase. Null texts count as empty:
    no words, no labels, score 0. Equal rows get equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("digest")).withColumn("spaced", spaced_words(F.col("text")))
    key = F.struct("id", "digest").alias("key")
    worded = spaced.select(key, "spaced", F.split(F.lower("spaced"), " ").alias("words"))
    found = matching_blocks(worded, rarest_first(worded, templates), templates, threshold)
    quoted = found.groupBy("key").agg(F.collect_set("label").alias("quoted"), F.max("containment").alias("containment"))
    based = spaced.select(key, (_spaces(F.col("spaced")) - 1).alias("n_words"), phrase_places(F.col("spaced"), phrases).alias("places"))
    named = F.transform("places", lambda p: p["label"])
    total = F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["n"])
    return based.join(quoted, "key", "left").select(
        F.col("key.id").alias(id_col), "n_words", total.alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.coalesce("quoted", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
