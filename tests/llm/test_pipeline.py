"""The stages from raw documents to a training mix."""

from __future__ import annotations

import corpus_pipeline
from drawmart.llm import pii, simhash


def test_one_row_of_each_group_stays(spark):
    long = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(3, long), (1, long), (1, long), (2, "quite another text than that one"), (1, "a third text under a used key"),
            (None, long), (None, "only here without a key"), (7, None), (8, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, linked string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, long), (2, rows[3][1]), (1, rows[4][1]), (None, rows[6][1]), (7, None)], key=str)
    assert simhash.without_near_duplicates(docs.limit(0)).collect() == []


def test_stages_over_odd_tables(spark, tables_root):
    base = f"{tables_root}/odd"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    before = {r.doc_id for r in docs.collect()}
    out = corpus_pipeline.run(spark, base)
    rows = out.collect()
    assert out.columns == [*docs.columns, "copy"]
    assert 0.5 * len(before) < len({r.doc_id for r in rows})
    assert {r.doc_id for r in rows} <= before
    assert all(1 <= r.copy <= 3 for r in rows)
    assert not any(pii.plain_spans(r.text or "") for r in rows)
    assert all(r.n_chars == len(r.text) for r in rows if r.text is not None)
