"""Hard negatives against scores of every row, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from drawmart.llm import hardnegatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, block int"


def by_hand(rows):
    good, length = {}, {}
    for vec_id, vector, label in rows:
        if vector and None not in vector and all(map(math.isfinite, vector)):
            length[len(vector)] = length.get(len(vector), 0) + 1
    usual = max(length, key=lambda d: (length[d], d), default=0)
    for vec_id, vector, label in rows:
        if not vector or len(vector) != usual or None in vector or not all(map(math.isfinite, vector)):
            continue
        if label is None or vec_id is None:
            continue
        row = ((label + 1) % 10 if vec_id % 7 == 0 else label, [math.floor(float(np.float32(x)) * 256) for x in vector])
        good[vec_id] = min(good.get(vec_id, row), row)
    for a, (label, vector) in good.items():
        if a % 100:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in good.items() if i != a)
        for ps, p in [s for s in scores if good[s[1]][0] == label][:5]:
            fit = [(ns, n) for ns, n in scores if good[n][0] != label and 30 * -ps <= 100 * -ns <= 90 * -ps][:10]
            yield from ((a, p, r + 1, n, -ps, -ns) for r, (ns, n) in enumerate(fit))


def check(spark, scratch, rows):
    frame = spark.createDataFrame([(i, v, y, "x", 1) for i, v, y in rows], SCHEMA)
    frame.write.parquet(f"{scratch}/embeddings.parquet")
    got = hardnegatives.noisy_label_negatives(spark, scratch)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    wanted = sorted(by_hand(rows))
    assert sorted(map(tuple, got.collect())) == wanted
    return wanted


def test_results_match_all_scores(spark, scratch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(3000):
        # Coarse steps give many ties; one vector makes a third of all rows.
        vector = np.round(centres[i % 12] + rng.normal(size=8) * 0.3, 1) if i % 3 else centres[0]
        rows.append((i, [float(x) for x in vector * (1 + i % 5)], int(rng.integers(10))))
    rows += [(100, rows[100][1], 3), (300, rows[300][1], rows[300][2]), (None, rows[1][1], 1), (5001, rows[1][1], None),
             (5002, None, 1), (5003, [], 1), (5004, [1.0, None] * 4, 1), (5100, [math.nan] * 8, 1),
             (5200, [math.inf] + [0.0] * 7, 1), (5300, [1.0] * 9, 1), (5400, [0.0] * 8, 1)]
    assert len(check(spark, scratch, rows)) > 500


@pytest.mark.parametrize("rows", [[], [(100, [1.0, 0.0], 1)], [(100, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.5], 2)]])
def test_few_rows(spark, scratch, rows):
    check(spark, scratch, rows)


def test_members_stop_early_in_clustered_lists():
    # Rows far behind the bound are never scored.
    rows = np.concatenate([np.tile([100.0, 1.0], (2000, 1)), np.tile([-100.0, 0.0], (4000, 1))])
    seen = []

    def admits(active, span, scores, floors):
        seen.append(span.start)
        at, col = np.nonzero(scores >= floors[active])
        return active[at], at, col

    bounds = np.linalg.norm(rows, axis=1) * np.cos(np.arccos(np.clip(rows[:, 0] / np.linalg.norm(rows, axis=1), -1, 1)))
    hardnegatives.walk(np.array([[10.0, 0.0]]), bounds, rows, np.arange(6000), admits, np.full((1, 1), -np.inf), 5)
    assert max(seen) < 2048
