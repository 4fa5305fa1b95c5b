"""The source mix against targets filled by hand and plain rules on its copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from drawmart.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, copies int"


def targets_by_hand(sizes, weights, most):
    """Raise every source's share together; who is full drops out."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
        open_ -= full
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, ("a", "b", "b", "b", "b", "c", None)[i % 7], "w " * (i * 37 % 211 + (i == 5) * 3000), "x", 1)
            for i in range(700)]
    rows += [(i, "é", "one two", None, None) for i in range(3)]  # a tiny source, with ties
    rows += [(7, "a", None, None, None), (8, "a", "", None, None), (None, "a", "k k", None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_taken_words(docs):
    mix = mixing.mix_sources(docs, mixing.word_count("text")).select("row.source", "size", "source_size",
                                                                      "target", "copies").collect()
    assert len(mix) == docs.count()
    sizes, taken, target = {}, {}, {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(r.source_size == sizes[r.source] for r in mix)
    assert target == pytest.approx(targets_by_hand(sizes, (1, 2, 3), 3))
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for s, words in taken.items():
        assert abs(words - target[s]) <= max(r.size for r in mix if r.source == s) + 0.05 * target[s], s


def test_reruns_agree_and_empty_input_is_empty(docs):
    def run(df):
        return sorted(map(str, mixing.mix_sources(df, mixing.word_count("text")).collect()))
    assert run(docs) == run(docs.repartition(5))
    assert run(docs.limit(0)) == []


def test_sources_without_words_take_none(spark):
    empty = spark.createDataFrame([(1, "a", ""), (2, "b", None)], "doc_id long, source string, text string")
    assert [r.target for r in mixing.mix_sources(empty, mixing.word_count("text")).collect()] == [0.0, 0.0]


def test_word_count_splits_at_ascii_space_only(spark):
    row = spark.range(1).select(mixing.word_count(F.lit("a b\tc d  e\x0bf")).alias("n")).first()
    assert row.n == 4
