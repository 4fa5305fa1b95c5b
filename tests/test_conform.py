"""Feed conformance on small made-up rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from drawmart.operators import conform as K
from drawmart.schemas import FJ_TICKETS
from rows import bj_frame, bj_row


def test_exact_repeats_count_once_and_draws_fan_out(spark):
    multi = bj_row(trasn="20000000000000000002", draws=3, traamt=7.0, brd1_2="1",
                   brd2_1="2010", brd2_2="1", brd2_3="0", brd2_4="0 1 1")
    rows = [bj_row(), bj_row(), multi]
    d2 = K.beijing_d2(K.beijing_priced(bj_frame(spark, rows)), keep_lines=True)
    got = sorted((r.serial, r.valid_issue, r.total_cost, len(r.bets)) for r in d2.collect())
    # 7 yuan over 3 draws: 2 per draw, the remainder is lost.
    assert got == [("20000000000000000001", "2026115", 2, 1),
                   ("20000000000000000002", "2026115", 2, 2),
                   ("20000000000000000002", "2026116", 2, 2),
                   ("20000000000000000002", "2026117", 2, 2)]


def test_repeats_are_looked_for_after_the_shuffle_only(spark):
    rows = [bj_row(), bj_row(), bj_row(iscancel=None), bj_row(iscancel=None), bj_row(qp=1)]
    distinct = K.dedupe_raw(bj_frame(spark, rows))
    plan = distinct._jdf.queryExecution().sparkPlan().toString()
    prepared = distinct._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in prepared[prepared.rindex("Exchange"):]
    assert prepared.count("Exchange") == plan.count("Exchange") == 1
    assert distinct.count() == 3


def test_other_games_keep_the_whole_stake_on_one_row(spark):
    keno = bj_row(traprod="22", draws=4, traamt=20.0, brd1_1="5", brd1_2="2",
                  brd1_4="01 02 03 04 05 06")
    d2 = K.beijing_d2(K.beijing_priced(bj_frame(spark, [keno])), keep_lines=True).collect()
    assert len(d2) == 1
    assert d2[0].total_cost == 20 and d2[0].cwl_id == "90016"
    line = d2[0].bets[0]
    assert (line.total_num, line.total_cost, line.times) == (6, 24, 2)


def test_undecodable_board_is_quarantined_with_its_position(spark):
    bad = bj_row(trasn="20000000000000000009", brd2_1="9999", brd2_2="1", brd2_3="0", brd2_4="1 2 3")
    empty_text = bj_row(trasn="20000000000000000010", brd2_1="", brd2_2="", brd2_3="", brd2_4="")
    priced = K.beijing_priced(bj_frame(spark, [bad, empty_text, bj_row()]))
    rejects = K.beijing_rejects(priced).collect()
    assert [(r.trasn, r.bad_position) for r in rejects] == [("20000000000000000009", 1)]
    accepted = {r.serial for r in K.beijing_d2(priced).collect()}
    assert accepted == {"20000000000000000001", "20000000000000000010"}


def test_cancelled_ticket_has_status_one_and_unknown_product_drops(spark):
    rows = [bj_row(iscancel=1), bj_row(trasn="20000000000000000003", traprod="77")]
    d2 = K.beijing_d2(K.beijing_priced(bj_frame(spark, rows))).collect()
    assert [(r.serial, r.status) for r in d2] == [("20000000000000000001", "1")]


def test_station_id_migration_is_idempotent(spark):
    df = spark.createDataFrame([("117768", "11776801"), ("11117768", "1111776801"),
                                ("11117768", "11117768"), (None, None)], "s string, m string")
    s1, m1 = K.migrate_station_ids(F.col("s"), F.col("m"))
    once = df.select(s1.alias("s"), m1.alias("m"))
    s2, m2 = K.migrate_station_ids(F.col("s"), F.col("m"))
    twice = once.select(s2.alias("s"), m2.alias("m"))
    assert once.collect() == twice.collect()
    assert [tuple(r) for r in once.collect()] == [("11117768", "11117768"), ("11117768", "11117768"),
                                                  ("11117768", "11117768"), (None, None)]


def fj_frame(spark, rows):
    names = [f.name for f in FJ_TICKETS.fields]
    base = dict.fromkeys(names)
    base.update(serial="3500000000000000000001", agent_id="35771148", sell_issue="2026006",
                valid_issue="2026006", serial_number="1", sale_time="2026-01-06 18:28:45",
                cancel_flag="0", operator_id="0399", bet_type="0", print_flag="1",
                bet_total="1", play_serial_number="3", etl_date="2026-01-07", cwl_id="90016")
    return spark.createDataFrame([tuple({**base, **r}[n] for n in names) for r in rows], FJ_TICKETS)


def test_fujian_keno_delimiter_repair_and_rejects(spark):
    rows = [
        {"serial": "a", "bet_number": "203^1^01 02 03", "play_serial_number": "6", "bet_total": "1"},
        {"serial": "b", "bet_number": "203^1^01 02 03", "play_serial_number": "3", "bet_total": "1"},
        {"serial": "c", "bet_number": "202$2$01 02 03;203$1$01 02 03", "bet_total": "4"},
    ]
    priced = K.fujian_priced(fj_frame(spark, rows))
    d2 = {r.ticket_id: r for r in K.fujian_d2(priced, keep_lines=True).collect()}
    assert set(d2) == {"a", "c"}
    assert [(b.play_type, b.total_num, b.total_cost) for b in d2["a"].bets] == [("203", 1, 2)]
    assert [(b.play_type, b.times, b.total_num) for b in d2["c"].bets] == [("202", 2, 3), ("203", 1, 1)]
    assert [r.serial for r in K.fujian_rejects(priced).collect()] == ["b"]


def test_first_play_mode_rule_wins(spark):
    from drawmart.operators import playmodes as PM
    rules = spark.createDataFrame([(0, 10, "01$双色球"), (1, 11, "02$色球"), (2, 12, "03$双色球"), (3, 13, "x$3D")],
                                  "pos int, code long, cp_play_mode string")
    labels = spark.createDataFrame([(1, "01$双色球"), (2, "福彩3D"), (3, "none"), (4, None)],
                                   "issue_pk long, issue_playmode string")
    want = [(1, 10), (2, 13), (3, None), (4, None)]
    got = PM.classify_play_mode(labels, rules).orderBy("issue_pk").collect()
    assert [(r.issue_pk, r.code) for r in got] == want
