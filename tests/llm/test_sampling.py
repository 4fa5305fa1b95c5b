"""Weighted sampling against the exact similarity, and edited copies against plain slicing."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from drawmart.llm import sampling


def similarity(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return (a & b).total() / max(1, (a | b).total())


def test_equal_positions_estimate_the_weighted_similarity(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randint(30, 400))) for _ in range(24)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    prints = sampling.fingerprints(df, ["doc_id"], 256)
    other = prints.select(F.col("doc_id").alias("other"), F.col("fingerprint").alias("second"))
    rows = (prints.join(other, F.col("doc_id") < F.col("other"))
            .select("doc_id", "other", sampling.likeness("fingerprint", "second").alias("near")).collect())
    errors = [r.near - similarity(texts[r.doc_id], texts[r.other]) for r in rows]
    assert len(rows) == 24 * 23 / 2
    assert max(map(abs, errors)) < 0.14  # over four standard errors of 256 samples
    assert abs(sum(errors) / len(errors)) < 0.02


def test_edited_copies_and_next_documents(spark):
    rows = [(5, "é" * 7), (1, "one two three four"), (9, None), (7, ""), (12, "x"), (3, "a b"), (3, "a b"), (20, "one two")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_chars string").repartition(3)
    got = sorted(sampling.edited_fingerprints(docs, 8).collect(), key=lambda r: r.doc_id)
    order = sorted({(i, t or "") for i, t in rows})
    want = []
    for (i, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        want += [(i, len(text), hashlib.sha256(edited.encode()).hexdigest())] * (2 if i == 3 else 1)
    assert [(r.doc_id, r.n_chars, r.edited_sha256) for r in got] == want
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[7] == prints[9]
    assert len({tuple(p) for p in prints.values()}) == 6
    assert got[-1].next_fingerprint == prints[1]
    assert sampling.edited_fingerprints(docs.limit(0)).collect() == []
    assert len(sampling.edited_fingerprints(docs.limit(1)).collect()) == 1
