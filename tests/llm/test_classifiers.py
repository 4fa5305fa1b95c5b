"""Language and quality models on held-out documents and on odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from drawmart.llm import languages, quality
from drawmart.llm.corpus import read_corpus


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 5, 9, 40):
        codes = languages.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart) >= max(1, codes.shape[1] // 4)
        assert (np.abs(codes.sum(0)) < n).all()  # every bit parts the languages


def test_languages_of_held_out_documents(spark, tables_root):
    rows = languages.document_languages(spark, f"{tables_root}/sf0.01").collect()
    truth = {r.doc_id: r.lang for r in read_corpus(spark, f"{tables_root}/sf0.01").collect()}
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth)
    assert len(held) > 100
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) >= 0.98


def test_long_text_in_three_languages(spark):
    words = {"aa": "bado ", "bb": "fiku ", "cc": "zemy "}
    docs = spark.createDataFrame([(i, w * 20, lang) for i in range(40) for lang, w in words.items()],
                                 "doc_id long, text string, lang string")
    mixed = spark.createDataFrame([(words["aa"] * 250 + words["bb"] * 450 + words["cc"] * 300,)], "text string")
    assert mixed.select(languages.language_model(docs)("text").alias("f")).first().f.lang == "bb"


def test_texts_in_two_languages_are_ambiguous(spark, tables_root):
    docs = read_corpus(spark, f"{tables_root}/sf0.01")
    rows = [r for r in docs.where("lang IS NOT NULL AND length(text) > 200").orderBy("doc_id").collect()]
    prose = {lang: " ".join(r.text for r in rows if r.lang == lang) for lang in {r.lang for r in rows}}
    texts = [(f"{k} {a} {b}", True, prose[a][:k // 2] + " " + prose[b][-k // 2:])
             for k in (100, 1_000, 10_000) for a in prose for b in prose if a < b]
    texts += [(f"{k} {a}", False, prose[a][:k]) for k in (100, 1_000, 10_000) for a in prose]
    found = spark.createDataFrame(texts, "name string, two boolean, text string").select(
        "name", "two", languages.language_model(docs)("text").alias("f")).collect()
    assert len(found) == 3 * (6 + 4)
    assert [(r.name, r.f.score) for r in found if r.f.ambiguous != r.two] == []


def test_a_single_language(spark):
    docs = spark.createDataFrame([(i, "la la", "yy") for i in range(9)], "doc_id long, text string, lang string")
    assert {tuple(r.f) for r in docs.select(languages.language_model(docs)("text").alias("f")).collect()} == {("yy", 1.0, False)}


def test_quality_of_held_out_documents(spark, tables_root):
    base = f"{tables_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in read_corpus(spark, base, "labels").collect()}
    rows = quality.document_quality(spark, base).collect()
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert len(held) > 500
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) >= 0.99
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert {r.doc_id: r.score for r in quality.document_quality(spark, base).collect()} == {r.doc_id: r.score for r in rows}


ODD = [(1, None, None), (2, "", "xx"), (3, "12 !?", "xx"), (4, "é", None), (None, "word", "yy"), (5, "x" * 300_000, "xx"),
       (5, "x" * 300_000, "xx"), (6, "la la la", "yy")]


@pytest.mark.parametrize("rows", [ODD, ODD[:1], []])
def test_odd_rows_get_defined_results(spark, rows):
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, lang string, score string")
    found = docs.select("text", languages.language_model(docs)("text").alias("f")).collect()
    for r in found:
        lettered = any(map(str.isalpha, r.text or ""))
        assert (r.f.lang in ("xx", "yy")) == (lettered and len(rows) > 1)
        assert 0 <= r.f.score <= 1
    labels = spark.createDataFrame([(r[0], 1, None) for r in rows], "doc_id long, quality int, text string")
    scores = docs.select(quality.quality_model(docs, labels)("text").alias("s")).collect()
    assert len(scores) == len(rows)
    assert all(0 <= r.s <= 1 for r in scores)
