"""The sales fact: ticket measures on the first line only, star join drops orphans."""

from __future__ import annotations

from pyspark.sql import functions as F

from drawmart.operators import conform as K
from drawmart.operators import fact as FT
from drawmart.operators import playmodes as PM
from rows import bj_frame, bj_row


def test_ticket_measures_sit_on_the_first_line(spark):
    two_boards = bj_row(traamt=4.0, brd2_1="2011", brd2_2="1", brd2_3="0", brd2_4="1 2 3")
    d2 = K.beijing_d2(K.beijing_priced(bj_frame(spark, [two_boards])), keep_lines=True)
    fact = FT.beijing_fact(d2).orderBy("cs_index").collect()
    assert [(r.cs_index, r.cs_ticket_mark, r.cs_ticket_price, r.cs_total_price) for r in fact] == \
        [(0, 1, 4, 2), (1, 0, 0, 2)]
    assert fact[0].cs_issue_fk == 1022026115
    assert fact[0].cs_ticket_pl_fk == "2000,2011"


def test_star_join_drops_orphan_keys(spark):
    fact = spark.createDataFrame([(1, 10, 1, 5, 5), (2, 10, 1, 3, 3), (1, 99, 1, 7, 7)],
                                 "cs_issue_fk long, cs_s_fk long, cs_ticket_mark int, "
                                 "cs_total_price long, cs_ticket_price long")
    issues = spark.createDataFrame([(1, "10002", "2026115", "d", "第1期", "115", "m")],
                                   "issue_pk long, cwl_id string, issue string, draw_date string, "
                                   "issue_name string, issue_dayofyear string, issue_playmode string")
    stations = spark.createDataFrame([(10, "11000001", "北京", "s", "2020")],
                                     "s_pk long, station_id string, s_province string, s_name string, "
                                     "opened string")
    star = FT.join_star(fact, issues, stations)
    totals = FT.fact_control_totals(star.withColumn("cwl_id", F.lit("x"))).collect()
    assert [(r.tickets, r.total_price, r.ticket_price) for r in totals] == [(1, 5, 5)]


FACT = ("cs_issue_fk long, cs_s_fk long, cs_ticket_mark int, cs_total_price long, cs_ticket_price long, "
        "cs_date_fk int, cs_cp_fk int")


def test_unmatched_keys_are_what_the_star_join_drops(spark):
    fact = spark.createDataFrame([
        (1, 10, 1, 4, 4, 20260101, None), (9, 10, 1, 2, 6, 20260102, None), (9, 10, 0, 4, 0, 20260102, None),
        (9, 77, 1, 2, 2, 20260103, None), (None, 10, 1, 8, 8, 20260104, None)], FACT)
    issues = spark.createDataFrame([(1,)], "issue_pk long")
    stations = spark.createDataFrame([(10,)], "s_pk long")
    got = {(r.dimension, r.fact_key): tuple(r)[2:] for r in FT.unmatched_keys(fact, issues, stations).collect()}
    assert got == {
        ("issue", 9): (3, 2, 8, 20260102, 20260103),
        ("issue", None): (1, 1, 8, 20260104, 20260104),
        ("station", 77): (1, 1, 2, 20260103, 20260103)}


def test_play_mode_totals_keep_every_fact(spark):
    fact = spark.createDataFrame([
        (1, 10, 1, 4, 4, 20260101, None), (2, 10, 1, 2, 2, 20260101, None),
        (3, 10, 1, None, 6, 20260101, None), (99, 10, 1, 8, 8, 20260101, None)], FACT)
    issues = spark.createDataFrame([(1, "01$keno"), (2, "01$three"), (3, "01$other")],
                                   "issue_pk long, issue_playmode string")
    rules = spark.createDataFrame([(0, 7, "a$three"), (1, 7, "b$keno"), (2, 8, "c$keno")],
                                  "pos int, code long, cp_play_mode string")
    winners = PM.winning_rules(issues, rules)
    filled = FT.fill_play_mode(fact, winners)
    assert filled.columns == fact.columns
    got = {tuple(r) for r in FT.play_mode_totals(filled, winners).collect()}
    assert got == {(7, "a$three", 2, 2, 6, 6), (None, None, 2, 2, 8, 14)}
