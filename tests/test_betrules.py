"""Bet pricing rules checked against brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from drawmart.functions import betrules as R
from drawmart.functions import columns as C


def test_binomial_matches_math_comb(spark):
    pairs = [(n, k) for n in range(0, 81, 3) for k in range(0, 11)] + [(5, 12), (3, -1)]
    df = spark.createDataFrame(pairs, "n int, k int")
    got = {(r.n, r.k): r.c for r in df.select("n", "k", R.binomial(F.col("n"), F.col("k")).alias("c")).collect()}
    for n, k in pairs:
        expected = None if k < 0 or k > 10 else math.comb(n, k)
        assert got[(n, k)] == expected, (n, k)


def test_count_numbers_ignores_runs_of_spaces(spark):
    df = spark.createDataFrame([(" 1  2 3 ",), ("",), (None,), ("07",)], "t string")
    got = [r[0] for r in df.select(R.count_numbers(F.col("t"))).collect()]
    assert got == [3, 0, 0, 1]


def shape_bets(spark, rules, game, code, numbers):
    df = spark.createDataFrame([(game, code, numbers)], "g string, c string, x string")
    shaped = df.select(R.board_shape(rules, F.col("g"), F.col("c"), F.col("x")).alias("s"))
    return shaped.select(R.shape_bets(F.col("s")).alias("b")).first()[0]


def test_board_pricing_per_game(spark):
    t = R.TERMINAL_RULES
    assert shape_bets(spark, t, R.THREE_D, "2000", "3 7 8") == 1
    assert shape_bets(spark, t, R.KENO, "3", "01 02 03 04 05") == math.comb(5, 3)
    assert shape_bets(spark, t, R.PICK_SEVEN, "7", "01 02 03 04 05 06 07 08") == 8
    assert shape_bets(spark, t, R.TWO_ZONE, "6", "01 02 03 04 05 06 07+01 02") == math.comb(7, 6) * 2
    assert shape_bets(spark, t, R.KENO, "99", "01 02") is None
    v = R.VENDOR_RULES
    assert shape_bets(spark, v, R.KENO, "200", " ".join(f"{i:02d}" for i in range(1, 12))) == 11
    assert shape_bets(spark, v, R.KENO, "10", "01 02") is None


def test_line_cost_and_bet_count(spark):
    df = spark.createDataFrame([(3, 4, 24), (1, 1, 7)], "m int, b int, cost int")
    got = df.select(R.line_cost(F.col("m"), F.col("b")).alias("c"),
                    C.bet_count_from_cost(F.col("cost")).alias("n")).collect()
    assert [(r.c, r.n) for r in got] == [(24, 12), (2, 3)]


def test_bets_of_every_kind_matches_brute_force(spark):
    cases = [("pick", k, n, 0) for n in range(0, 30, 4) for k in range(1, 11)] + \
            [("two_zone", 6, n, b) for n in (5, 6, 9) for b in (0, 1, 3)] + [("single", 0, 3, 0), (None, None, 3, 0)]
    df = spark.createDataFrame(cases, "kind string, pick int, n int, blues int")
    shaped = df.select(F.struct("kind", "pick", "n", "blues").alias("s"))
    got = [r[0] for r in shaped.select(R.shape_bets(F.col("s"))).collect()]
    for (kind, k, n, b), bets in zip(cases, got):
        if kind == "single":
            assert bets == 1
        elif kind == "pick":
            assert bets == math.comb(n, k), (n, k)
        elif kind == "two_zone":
            assert bets == math.comb(n, 6) * b, (n, b)
        else:
            assert bets is None


def test_boards_beyond_any_game_are_still_exact(spark):
    pairs = [(n, k) for n in (79, 80, 81, 95) for k in (0, 1, 7, 10)]
    df = spark.createDataFrame(pairs, "n int, k int")
    got = [r[0] for r in df.select(R.binomial(F.col("n"), F.col("k"))).collect()]
    assert got == [math.comb(n, k) for n, k in pairs]
