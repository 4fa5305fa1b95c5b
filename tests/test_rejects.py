"""Tickets that cannot be priced, corrected loads and emptied days; all rows are made up."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from drawmart.plans import audit_jobs, d2_jobs, fact_jobs, landed_jobs, reports
from drawmart.schemas import BJ_TICKETS, TABLES
from drawmart.streaming import feeds
from rows import bj_frame, bj_row

NUMBERS = " ".join(f"{i:02d}" for i in range(1, 46))


def load(spark, rows, out):
    written = d2_jobs.beijing_tickets_to_d2_job(bj_frame(spark, rows), f"{out}/d2", f"{out}/rejects")
    d2 = spark.read.schema(written.schema).parquet(f"{out}/d2")
    rejects = spark.read.parquet(f"{out}/rejects")
    return ({r.serial: r for r in d2.collect()},
            {r.trasn: r.reject_reason for r in rejects.collect()})


def test_no_ticket_stops_a_load(spark, scratch):
    keno = dict(traprod="22", brd1_1="10", brd1_4=NUMBERS)
    rows = [bj_row(trasn="ok"), bj_row(trasn="many bets", **keno),
            bj_row(trasn="high cost", **keno | {"brd1_1": "9", "brd1_2": "5", "brd1_4": NUMBERS[:119]}),
            bj_row(trasn="endless", **keno | {"brd1_4": "1 " * 5000}),
            bj_row(trasn="issue", indraw="2026-115"), bj_row(trasn="product", traprod="77")]
    stored, rejects = load(spark, rows, scratch)
    assert set(stored) == {"ok"}
    assert rejects == {"many bets": "board cannot be priced", "high cost": "board cannot be priced",
                       "endless": "board cannot be priced", "issue": "first issue is not a number",
                       "product": "unknown product"}


def test_values_that_are_no_ints_reject_a_ticket(spark, scratch):
    rows = [bj_row(trasn="ok"), bj_row(trasn="tabs", brd1_1="\t2000 ", brd1_2="\t1\n"), bj_row(trasn="no multiple", brd1_2=None),
            bj_row(trasn="no issue", indraw=None), bj_row(trasn="word", brd1_2="x"), bj_row(trasn="long", brd1_2="99999999999"),
            bj_row(trasn="long issue", indraw="99999999999"), bj_row(trasn="word issue", indraw="x"),
            bj_row(trasn="other game", traprod="22", brd1_1="1", indraw="99999999999")]
    stored, rejects = load(spark, rows, scratch)
    assert set(stored) == {"ok", "tabs", "no multiple", "no issue", "other game"}
    assert set(rejects) == {"word", "long", "long issue", "word issue"}


def test_reports_of_rejected_tickets(spark, scratch):
    keno = dict(traprod="22", traamt=1.0)
    rows = [bj_row(trasn="no rule", brd2_1="9999", brd1_2="x"), bj_row(trasn="too dear", **keno | {"brd1_1": "10", "brd1_4": NUMBERS}),
            bj_row(trasn="issue", indraw="99999999999", traamt=1.0), bj_row(trasn="stake", traamt=1.0)]
    bj_frame(spark, rows).write.parquet(f"{scratch}/bj_tickets.parquet")
    texts = ["20", "\t206^1^1 2", "06^1"]
    fj = [(str(i), t, "90016", "6") for i, t in enumerate(texts)]
    names = ["serial", "bet_number", "cwl_id", "play_serial_number"]
    schema = TABLES["fj_tickets"]
    (spark.createDataFrame([tuple(dict(zip(names, r)).get(f) for f in schema.names) for r in fj], schema)
     .write.parquet(f"{scratch}/fj_tickets.parquet"))
    undecodable = {(r.feed, r.id, r.position) for r in reports.undecodable_tickets(spark, scratch).collect()}
    assert undecodable == {("bj", "no rule", 1), ("fj", "0", 0), ("fj", "2", 0)}
    assert [r.trasn for r in reports.stake_mismatch_tickets(spark, scratch).collect()] == ["stake"]
    trace = {r.serial: (r.repaired_text, r.repaired) for r in reports.fujian_repair_trace(spark, scratch).collect()}
    assert trace == {"0": ("20", "true"), "1": ("\t206$1$1 2", "true"), "2": ("06^1", "false")}


def test_games_that_do_not_fan_out_keep_the_issue_text(spark, scratch):
    keno = bj_row(trasn="k", traprod="22", indraw="02026115", draws=4, brd1_1="2", brd1_4="01 02")
    d2 = d2_jobs.beijing_tickets_to_d2_job(bj_frame(spark, [keno]), f"{scratch}/d2", f"{scratch}/rejects")
    assert [(r.sell_issue, r.valid_issue) for r in d2.collect()] == [("02026115", "02026115")]


def test_a_corrected_ticket_leaves_the_quarantine(spark, scratch):
    _, rejects = load(spark, [bj_row(trasn="t", brd1_1="9999"), bj_row(trasn="u", brd1_1="9999", etl_date="2026-05-01")],
                      scratch)
    assert set(rejects) == {"t", "u"}
    stored, rejects = load(spark, [bj_row(trasn="t")], scratch)
    assert set(stored) == {"t"}
    assert set(rejects) == {"u"}


def test_a_day_without_official_sales_has_an_empty_snapshot(spark, tables_root, scratch):
    report = spark.read.parquet(f"{tables_root}/sf0.001/official_sales.parquet")
    day = report.agg(F.min("datadate")).first()[0]
    for rows, empty in ((report, False), (report.where(F.col("datadate") != day), True)):
        snap = audit_jobs.official_sales_snapshot_job(rows, f"{scratch}/s", day)
        stored = spark.read.schema(snap.schema).parquet(f"{scratch}/s").where(F.col("cur_date") == day)
        assert (stored.count() == 0) == empty


def test_facts_are_stored_under_the_named_partition(spark, scratch):
    d2 = d2_jobs.beijing_tickets_to_d2_job(bj_frame(spark, [bj_row(draws=2, traamt=4.0)]), f"{scratch}/d2", f"{scratch}/r")
    for _ in range(2):  # a rerun replaces the partition
        fact = fact_jobs.beijing_d2_to_fact_job(d2, f"{scratch}/fact", "2026-04-26", "10002", "2026")
        assert sorted(r.valid_issue for r in fact.collect()) == ["2026115", "2026116"]
    assert os.path.isdir(f"{scratch}/fact/etl_date=2026-04-26/cwlid=10002/valid_issue=2026")


def test_exported_texts_come_back_unchanged(spark, scratch):
    values = [None, "", " a ", 'say "hi"', "two\nlines", "a,b", "back\\slash", "é", "null"]
    spark.createDataFrame(list(enumerate(values)), "n int, t string").createOrReplaceTempView("texts_to_export")
    with open(f"{scratch}/q.sql", "w", encoding="utf-8") as f:
        f.write("SELECT n, t FROM texts_to_export")
    back = landed_jobs.export_sql_file(spark, f"{scratch}/q.sql", f"{scratch}/out")
    assert [r.t for r in sorted(back.collect())] == values


def test_files_of_any_age_are_read(spark, scratch):
    def land(name, days):
        bj_frame(spark, [bj_row(trasn=name)]).toPandas().to_parquet(f"{scratch}/in/{name}.parquet")
        then = time.time() - days * 86400
        os.utime(f"{scratch}/in/{name}.parquet", (then, then))

    def run():
        stream = feeds.read_feed_stream(spark, f"{scratch}/in", BJ_TICKETS).select("trasn")
        feeds.run_available(stream.writeStream.format("parquet").option("path", f"{scratch}/out")
                            .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
        return {r.trasn for r in spark.read.parquet(f"{scratch}/out").collect()}

    os.mkdir(f"{scratch}/in")
    land("new", 0)
    assert run() == {"new"}
    land("nine_days", 9)
    land("twenty_years", 20 * 365)
    assert run() == {"new", "nine_days", "twenty_years"}
