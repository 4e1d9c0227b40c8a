"""The text operators against plain versions, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

from __future__ import annotations

import collections
import itertools
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pointlake.llm import (
    compression_bands,
    covering_simhash,
    extendible_sharding,
    forced_cuts,
    language_codes,
    license_blocks,
    repeated_passages,
    source_budgets,
    toxic_spans,
)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, epoch int, kept string"


def prose(seed: int, n: int, syllables: str = "ta ren mi lo kas der un vi shor ble") -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = prose(1, 3000)
    return [None, "", " \n\t", "one", "Two words", prose(2, 200), prose(2, 200), prose(2, 199) + " end", "é漢字 😀 　 x" * 30, long,
            prose(3, 100) + long[500:1400] + prose(4, 100), "spam line of eight words that repeats here\n" * 60, "A" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 4 else None, t, "xx", None if i % 3 else "s", "old", 9, "old") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_components_match_a_plain_version(docs, nothing):
    def plain(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = covering_simhash.near_duplicates(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert all(r["fp"] % (1 << 64) == plain(r["text"]) for r in found)
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert component[5] == component[6] == 5 and component[0] == component[1] == component[2] == 0
    assert covering_simhash.near_duplicates(nothing).count() == 0
    kept = covering_simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (0, 1, 2, 5, 6)").count() == 2


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_exactly_the_values_within_the_radius(spark, radius):
    rng = random.Random(radius)
    values = {rng.getrandbits(63) for _ in range(30)}
    for v in list(values):
        for _ in range(4):
            values.add(v := v ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, radius + 1))))
    from pointlake.llm.components import component_of_nodes

    links = covering_simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), radius)
    found = {r["node"]: r["component"] for r in component_of_nodes(links).collect()}
    for v in values:
        reached, open_ = {v}, [v]
        while open_:
            here = open_.pop()
            fresh = [w for w in values if w not in reached and (w ^ here).bit_count() <= radius]
            reached.update(fresh)
            open_ += fresh
        assert found.get(v, v) == min(reached)


def test_tokens_match_the_library_and_decode_to_the_text(docs, nothing):
    definition = forced_cuts.read_tokenizer()
    library = Tokenizer.from_str(definition)
    encoder = forced_cuts.ForcedCutEncoder(definition)
    rng = random.Random(4)
    pieces = ["<|endoftext|>", "'s", "'ll", " ", "\n", "\t", "　", " ", "é", "漢", "😀", "12", "the", "!!", "\x1c", "aaaa", "'S"]
    for text in ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(2000)]:
        assert [int.from_bytes(encoder.encode(text)[i : i + 4], "little") for i in range(0, len(encoder.encode(text)), 4)] == library.encode(text, add_special_tokens=False).ids
    coded = forced_cuts.encode(docs, definition).collect()
    assert len(coded) == docs.count() and all(r["exact"] for r in coded)
    assert forced_cuts.encode(nothing, definition).count() == 0


def test_repeated_passages_match_a_plain_version(docs, nothing):
    rows = repeated_passages.remove_repeats(docs, F.col("text"), "kept").select("text", "kept.*").collect()
    data = [(r["text"] or "").encode() for r in rows]
    size = repeated_passages.LENGTH
    counts = collections.Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    for r, d in zip(rows, data):
        gone = set()
        for i in range(len(d) - size + 1):
            if counts[d[i : i + size]] > 1:
                gone.update(range(i, i + size))
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(d) if i not in gone)
        assert r["n_removed"] == len(gone) and r["n_spans"] == sum(i - 1 not in gone for i in gone)
    assert repeated_passages.remove_repeats(nothing, F.col("text")).count() == 0


def test_pieces_of_long_texts_do_not_change_the_result(spark):
    """Shared passages cross the ends of pieces, at different places in each text."""
    shared = prose(31, 300)
    texts = [prose(32, 400) + shared + prose(33, 300), prose(34, 111) + shared + prose(35, 500), shared[:900] + prose(36, 200)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    whole, pieces = (
        {r.text: r.passages for r in repeated_passages.remove_repeats(rows, F.col("text"), piece_bytes=n).collect()} for n in (1 << 20, 700)
    )
    assert pieces == whole and all(shared[:900] not in r.kept.decode() and r.n_removed >= 900 for r in whole.values())


def test_constructed_hash_collisions_are_told_apart():
    """Thue-Morse strings collide under every polynomial modulo 2**64; the extents must differ all the same."""
    one = bytes(97 + i.bit_count() % 2 for i in range(2048))
    other = bytes(195 - b for b in one)
    at, zero = np.array([0]), np.array([0])
    found = [repeated_passages.parts(t, repeated_passages.PrefixHashes(t), at, zero, zero, 1, 2048)[1] for t in (one, other)]
    assert found[0]["core"] == found[1]["core"] and found[0]["extent"] != found[1]["extent"]


def test_cuts_take_whole_characters_and_leave_original_ones(spark):
    """Made-up texts: the shared passage ends inside a character of one of them, and another holds U+FFFD."""
    passage = prose(11, 40)[:255]
    texts = ["\ufffd start " + passage + "é end", "\ufffd other " + passage + "è end", passage[:200]]
    rows = spark.createDataFrame([(t, "k") for t in texts], "text string, digest string")
    left = repeated_passages.remove_repeats(rows, F.col("text"), "left", length=250, characters=True)
    found = [(bytes(r["left"]["kept"]).decode(), r["digest"]) for r in left.orderBy(F.length("text").desc(), "text").collect()]
    assert found == [("\ufffd other  end".replace("  ", " "), "k"), ("\ufffd start  end".replace("  ", " "), "k"), (passage[:200], "k")]


def test_quality_keeps_prose_and_rejects_repetition(docs):
    found = {r["doc_id"]: r["q"] for r in docs.select("doc_id", compression_bands.quality(F.col("text")).alias("q")).collect()}
    assert found[5]["kept"] and found[9]["kept"]
    assert not any(found[i]["kept"] for i in (0, 1, 3, 11, 12))
    assert found[11]["n_dup_lines"] == 59 and found[11]["n_repeat_words"] == 480


def test_shards_hold_all_rows_within_the_limit(docs, nothing):
    many = docs.union(docs.where("doc_id = 5").crossJoin(docs.sparkSession.range(40)).drop("id"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    shards = extendible_sharding.assign_shards(many, size, 6000).groupBy("shard").agg(F.count("*").alias("n"), F.sum(size).alias("bytes")).collect()
    assert sum(r["n"] for r in shards) == many.count()
    assert all(r["bytes"] <= 6000 or r["n"] == 1 for r in shards)
    assert extendible_sharding.assign_shards(nothing, size, 6000).count() == 0


def test_licenses_match_plain_search_and_containment(spark, nothing):
    texts = ["Under the MIT license. under the mit license", None, "Licensed under CC BY-NC 4.0", "x\nThis work is licensed under the GNU General Public License, v3\ny",
             "this work of art is under general review", "Apache License, Version 2.0"]
    found = license_blocks.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_words"] for r in found] == [8, 0, 7, 13, 8, 5]
    assert [(r["n_base"], r["first_word"], r["last_word"]) for r in found][:3] == [(2, 0, 4), (0, None, None), (1, 2, 2)]
    assert [r["labels"] for r in found] == ["mit", "", "cc-by-nc", "gpl-3", "", "apache-2"]
    assert license_blocks.scan_licenses(nothing).count() == 0


def test_license_notices_are_found_however_they_are_wrapped(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "bsd": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:",
        "mpl-2": "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.",
    }
    labels, texts = [*notices], [*notices.values()]
    for n in range(0, 75, 7):  # one very long line, the notice at different places of its blocks
        labels.append("mit")
        texts.append(f"{prose(n, 500 + n)} {notices['mit'].replace(chr(10), ' ')} {prose(n + 1, 500)}")
    labels.append("")
    texts.append(" ".join(f"{word} {prose(i, 40)}" for i, word in enumerate(license_blocks.TEMPLATES["gpl-3"].split())))
    found = license_blocks.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == labels
    assert [r["score"] for r in found] == [1.0 if label else 0.0 for label in labels]


def test_license_windows_match_a_plain_count(spark):
    rng = random.Random(8)
    texts = []
    for template in license_blocks.TEMPLATES.values():
        for _ in range(25):
            words = [w for w in template.split() if rng.random() < 0.93]
            for _ in range(rng.randint(0, 25)):
                words.insert(rng.randrange(len(words)), rng.choice(["x", "the", "of", "license"]))
            texts.append(" ".join(["y"] * rng.randint(0, 80) + words + ["z"] * rng.randint(0, 80)))

    def plain(text: str) -> tuple[str, float]:
        words, shares = text.split(), {}
        for label, template in license_blocks.TEMPLATES.items():
            size, wanted = license_blocks.window_length(template), set(template.split())
            share = max(len(wanted & set(words[i : i + size])) for i in range(len(words))) / len(wanted)
            if share >= 0.8:
                shares[label] = share
        return ",".join(sorted(shares)), max(shares.values(), default=0.0)

    found = license_blocks.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), phrases={"none": "no such phrase"})
    expected = [plain(t) for t in texts]
    assert [(r["labels"], r["score"]) for r in found.orderBy("doc_id").collect()] == expected
    assert 20 < sum(bool(labels) for labels, _ in expected) < len(texts) - 20


def test_shortages_go_to_siblings_first(spark, nothing):
    rows = [(i, "a" if i < 100 else "b", "x" if i < 10 or i >= 150 else "y", 10) for i in range(1000)]
    levels = {"top": {"a": 0.5, "b": 0.5}, "leaf": {"x": 0.5, "y": 0.5}}
    docs = spark.createDataFrame(rows, "doc_id long, top string, leaf string, tokens long")
    mixed = source_budgets.mix(docs, F.col("tokens"), levels, 0.1).groupBy("top", "leaf").count().collect()
    # 500 tokens each: leaf a/x has only 100, so a/y gives 400 and b stays at 250 + 250.
    assert {(r[0], r[1]): r[2] for r in mixed} == {("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 25, ("b", "y"): 25}
    assert source_budgets.mix(nothing, F.length("text"), {"lang": {}, "source": {}}, 0.5).count() == 0


def test_languages_are_told_apart_on_texts_not_learned(spark, nothing):
    kinds = {"aa": "ta ren mi lo", "bb": "sch ung keit ver", "cc": "eau oux ment tion"}
    rows = [(i, prose(i, 40, kinds[k]), k) for i, k in enumerate(list(kinds) * 40)]
    df = spark.createDataFrame([*rows, (998, None, "aa"), (999, "12 !", None)], "doc_id long, text string, lang string")
    model = language_codes.fit(df.where("doc_id < 60"))
    found = df.select("doc_id", "lang", language_codes.identify(F.col("text"), model).alias("f")).select("doc_id", "lang", "f.*").collect()
    assert all(r["lang_pred"] == ("und" if r["doc_id"] > 990 else r["lang"]) for r in found)
    empty = language_codes.fit(nothing)
    assert df.select(language_codes.identify(F.col("text"), empty)["lang_pred"]).distinct().collect()[0][0] == "und"


def test_toxic_spans_are_found_in_texts_not_learned(spark, nothing):
    rows = [(i, prose(i, 60) + (" you NASTYWORD! " if i % 4 == 0 else " ") + prose(i + 500, 20)) for i in range(160)]
    df = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = df.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    field = toxic_spans.fit(df.where("doc_id < 100"), labels.where("doc_id < 100"))
    for r in df.where("doc_id >= 100").select("doc_id", "text", toxic_spans.score(F.col("text"), field).alias("f")).collect():
        assert (r["f"]["score"] > 0.7) == (r["doc_id"] % 4 == 0 and r["doc_id"] != 900)
        assert all(r["text"][s["start"] : s["end"]] in ("NASTYWORD", "you") for s in r["f"]["spans"])
    assert toxic_spans.fit(nothing, labels).lexicon == {}


def test_training_texts_are_chosen_without_bringing_a_class_together(spark):
    df = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    labels = df.select("doc_id", F.when(F.col("doc_id") % 10 != 9, (F.col("doc_id") % 10 == 0).cast("int")).alias("toxic"))
    sample = toxic_spans.sample_texts(df, labels.union(labels), per_class=50)
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("TakeOrderedAndProject") == 2
    ranked = [r["doc_id"] for r in df.orderBy(F.xxhash64("doc_id"), "doc_id").collect()]
    clean, toxic = [i for i in ranked if i % 10 not in (0, 9)][:50], [i for i in ranked if i % 10 == 0][:50]
    assert sorted(sample.collect()) == sorted([(f"text {i}", 0) for i in clean] + [(f"text {i}", 1) for i in toxic])


CLASHING = ["entry", "rest", "whole", "stop", "_key", "digest", "n_bytes", "cuts", "_data", "row", "id", "_id", "_digest", "h", "form", "a.b"]


def test_extra_columns_pass_through_whatever_their_names(spark, texts):
    rows = spark.createDataFrame([(i, t, "en", "s", *CLASHING) for i, t in enumerate(texts)], ["doc_id", "text", "lang", "source", *CLASHING])
    results = [
        extendible_sharding.assign_shards(rows, F.octet_length("text"), 6000),
        source_budgets.mix(rows, F.length("text"), {"form": {}, "lang": {}}, 0.9, computed={"form": F.lit("one")}),
        repeated_passages.remove_repeats(rows, F.col("text")),
        covering_simhash.one_of_each(rows),
    ]
    for result in results:
        kept = result.select(*(f"`{c}`" for c in CLASHING)).distinct().collect()
        assert [tuple(r) for r in kept] == [tuple(CLASHING)]


def test_budget_of_excluded_texts_reaches_the_others(spark):
    """A node whose only other texts weigh nothing gives the rest of its share to its siblings."""
    rows = spark.createDataFrame(
        [(i, "en", "good") for i in range(10)] + [(i, "en", "bad") for i in range(10, 110)] + [(i, "de", "good") for i in range(110, 210)],
        "doc_id long, lang string, source string",
    )
    chosen = source_budgets.mix(rows, F.lit(10), {"lang": {"en": 0.5, "de": 0.5}, "source": {"bad": 0}}, budget_share=0.4)
    assert {(r.lang, r.source): r["count"] for r in chosen.groupBy("lang", "source").count().collect()} == {("en", "good"): 10, ("de", "good"): 74}


def test_chain_probabilities_equal_those_of_all_taggings():
    rng = random.Random(8)
    field = toxic_spans.ChainField({"a": 1, "b": 2}, np.array([-3.0, 1.2, 0.4]), np.array([[0.0, -1.0], [0.5, 0.8]]))
    for _ in range(20):
        words = [rng.choice([0, 0, 1, 2]) for _ in range(rng.randint(1, 9))]
        places = [i for i, w in enumerate(words) if w]
        if not places:
            continue
        weights = {}
        for tags in itertools.product((0, 1), repeat=len(words)):
            total = sum(field.emissions[w] for w, tag in zip(words, tags) if tag) + sum(field.transitions[a, b] for a, b in zip(tags, tags[1:]))
            weights[tags] = math.exp(total)
        whole = sum(weights.values())
        each, any_toxic = toxic_spans.tag_words(field, places, [words[i] for i in places], len(words))
        assert each == pytest.approx([sum(w for tags, w in weights.items() if tags[i]) / whole for i in places])
        assert any_toxic == pytest.approx(sum(w for tags, w in weights.items() if any(tags[i] for i in places)) / whole)


def test_language_sample_holds_the_smallest_hashes(spark):
    rows = [(f"text {i}", "en" if i % 3 else "de") for i in range(3000)] + [("copy", "en")] * 900 + [("few", "fr"), (None, "fr"), ("x", None)]
    df = spark.createDataFrame(rows, "text string, lang string")
    ranked = df.where("text is not null and lang is not null").distinct().orderBy(F.xxhash64("text")).collect()
    want = {(lang, r.text) for lang in ("en", "de", "fr") for r in [r for r in ranked if r.lang == lang][:50]}
    found = [tuple(r) for r in language_codes.sample_texts(df, 50).collect()]
    assert set(found) == want and len(found) == len(want) == 101
