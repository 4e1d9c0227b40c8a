"""Each step of the corpus pipeline on made-up documents with nulls, repeated rows and an extra column."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, form string"


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(20, 60)
    texts = {
        1: prose(21, 300), 2: prose(22, 300) + " " + passage + " ünd", 3: passage + " � " + prose(23, 300), 4: None, 5: "", 6: "too short",
        7: "the same words again and again " * 50, 8: prose(21, 300), 9: prose(24, 300),
    }
    rows = [(i, t, None if i == 9 else "en", None, len(t or ""), "own") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def ids(df) -> list[int]:
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_quality_rules_keep_prose(spark, docs):
    kept = pipeline.worthwhile(spark, docs, "")
    assert ids(kept) == [1, 1, 2, 3, 8, 9] and kept.columns == docs.columns


def test_one_document_of_each_kind_stays(spark, docs):
    kept = pipeline.one_of_each_kind(spark, docs, "")
    assert ids(kept) == [1, 2, 3, 4, 6, 7, 9] and kept.columns == docs.columns


def test_shared_passages_go_and_other_text_stays(spark, docs):
    before = {r.doc_id: r for r in docs.collect()}
    after = {r.doc_id: r for r in pipeline.without_repeated_passages(spark, docs.where("doc_id in (2, 3, 4, 5, 9)"), "").collect()}
    assert set(after) == {2, 3, 4, 5, 9} and all(after[i] == before[i] for i in (4, 5, 9))
    passage = prose(20, 60)
    assert after[2].text.startswith(prose(22, 300)) and passage not in after[2].text and after[2].text.endswith("ünd")
    assert after[3].text.endswith("� " + prose(23, 300)) and passage not in after[3].text
    assert all(r.n_chars == len(r.text or "") and r.form == "own" for r in after.values())


def test_texts_are_cut_once(spark, docs):
    plan = pipeline.without_repeated_passages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_mixture_keeps_columns_and_takes_repeated_rows_together(spark, docs):
    kept = pipeline.mixed_to_targets(spark, docs, "")
    assert kept.columns == docs.columns and {r.form for r in kept.collect()} == {"own"}
    assert ids(kept).count(1) in (0, 2)


def test_token_ids_cover_every_document(spark, docs):
    found = {r.doc_id: r.n_tokens for r in pipeline.tokenized(spark, docs, "").collect()}
    assert set(found) == set(range(1, 10)) and found[4] == found[5] == 0 and found[1] == found[8] > 300


def test_empty_tables_give_empty_tables(spark, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
