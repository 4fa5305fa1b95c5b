"""Neighbours found in the graph against all inner products, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from drawmart.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def found(spark, scratch, rows):
    spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    got = neighbours.embedding_neighbours(spark, scratch)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, got.collect()))


def by_hand(good):
    for q, own in good.items():
        if q % 20 == 0:
            scores = sorted((-float(np.dot(own, v)), i) for i, v in good.items() if i != q)
            yield from ((q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:20]))


def test_small_tables_are_searched_whole(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=6))]) for i in range(400)]
    rows += [(i, rows[20][1]) for i in range(500, 560)]  # copies beyond the length of a result
    good = {i: np.array(v) for i, v in rows}
    odd = [(None, rows[1][1]), (1000, None), (1020, []), (1040, [0.0] * 6), (1060, [math.nan] * 6), (1080, [math.inf] * 6),
           (1100, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1120, [1.0] * 7), rows[40]]
    got, wanted = found(spark, scratch, rows + odd), list(by_hand(good))
    assert [r[:3] for r in got] == [r[:3] for r in wanted]
    assert np.allclose([r[3] for r in got], [r[3] for r in wanted], rtol=1e-12)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_few_rows(spark, scratch, n):
    rows = [(20 * i, [1.0, float(i)]) for i in range(n)]
    assert found(spark, scratch, rows) == ([] if n < 2 else [(0, 1, 20, 1.0), (20, 1, 0, 1.0)])


def test_recall_over_many_parts_of_the_space(spark, scratch, monkeypatch):
    # Small parts make the graph, not the first comparison, find most neighbours; a third is one dense group.
    monkeypatch.setattr(neighbours, "LEAF", 128)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 24))
    x[::3] = x[0] + rng.normal(size=x[::3].shape) * 0.1
    x = np.float32(x / np.linalg.norm(x, axis=1, keepdims=True))
    got = found(spark, scratch, [(i, [float(c) for c in v]) for i, v in enumerate(x)])
    wanted = {r[::2][:2] for r in by_hand(dict(enumerate(x.astype(float))))}
    assert len(wanted & {r[::2][:2] for r in got}) >= 0.9 * len(wanted)
