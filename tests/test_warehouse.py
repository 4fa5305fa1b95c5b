"""The nightly load accounts for every raw row and replaces whole days; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from drawmart.plans import warehouse_jobs
from rows import bj_frame, bj_row, vendor_frame

A, B = "2026-05-01", "2026-05-02"
COLUMNS = ("feed", "etl_date", "cwl_id", *warehouse_jobs.MEASURES)


def fj_row(**values):
    return dict(serial="s", agent_id="35000001", sell_issue="2026100", valid_issue="2026100", serial_number="1",
                sale_time="2026-04-30 10:00:00", cancel_flag="0", bet_number="2000$3$1 2 3", bet_type="1", print_flag="1",
                bet_total="3", play_serial_number="1", etl_date=A, cwl_id="10002") | values


def account(df):
    return {tuple(r[c] for c in COLUMNS[:3]): {c: r[c] for c in COLUMNS[3:] if r[c]} for r in df.collect()}


def held(spark, out, feed):
    """Load days that hold rows, in each of the feed's tables."""
    names = ("d2", "fact", "rejects")
    return {n: {str(r[0]) for r in spark.read.parquet(f"{out}/{feed}/{n}").select("etl_date").distinct().collect()}
            for n in names}


BJ = [bj_row(trasn="a", draws=2, traamt=4.0, etl_date=A), bj_row(trasn="a", draws=2, traamt=4.0, etl_date=A),
      bj_row(trasn="cancelled", iscancel=1, etl_date=A), bj_row(trasn="idle", draws=0, etl_date=A),
      bj_row(trasn="bad", brd1_1="9999", etl_date=A), bj_row(trasn="who", traprod="77", etl_date=A),
      bj_row(trasn="empty", traprod="22", brd1_1="null", traamt=6.0, etl_date=A),
      bj_row(trasn="next", brd2_1="2010", brd2_2="2", brd2_4="1 1 2", traamt=6.0, etl_date=B),
      bj_row(trasn="bad too", brd1_2="x", etl_date=B)]


def test_terminal_days(spark, scratch):
    got = account(warehouse_jobs.load_days_job("bj", bj_frame(spark, BJ), scratch))
    wanted = {
        ("bj", A, "10002"): dict(raw_rows=5, repeats=1, rejected=1, no_draw=1, d2_rows=3, fact_lines=2, tickets=2,
                                 d2_sales=4, fact_sales=4),
        ("bj", A, None): dict(raw_rows=1, rejected=1),
        # A ticket without a board has a stake but no fact.
        ("bj", A, "90016"): dict(raw_rows=1, d2_rows=1, d2_sales=6),
        ("bj", B, "10002"): dict(raw_rows=2, rejected=1, d2_rows=1, fact_lines=2, tickets=1, d2_sales=6, fact_sales=6)}
    assert got == wanted
    assert held(spark, scratch, "bj") == {"d2": {A, B}, "fact": {A, B}, "rejects": {A, B}}
    assert account(warehouse_jobs.load_days_job("bj", bj_frame(spark, BJ), scratch)) == wanted
    # Day A comes again without its accepted tickets, then with nothing at all.
    left = bj_frame(spark, [r for r in BJ if r["trasn"] == "bad" or r["etl_date"] == B])
    again = account(warehouse_jobs.load_days_job("bj", left, scratch, days=[A]))
    assert again == {("bj", A, "10002"): dict(raw_rows=1, rejected=1)}
    assert held(spark, scratch, "bj") == {"d2": {B}, "fact": {B}, "rejects": {A, B}}
    assert account(warehouse_jobs.load_days_job("bj", left.where(F.col("etl_date") == B), scratch, days=[A])) == {}
    assert held(spark, scratch, "bj") == {"d2": {B}, "fact": {B}, "rejects": {B}}


def test_all_feeds(spark, scratch):
    bj_frame(spark, BJ[:1]).write.parquet(f"{scratch}/bj_tickets.parquet")
    rows = [fj_row(), fj_row(), fj_row(cancel_flag="2"), fj_row(bet_number="2000$3"), fj_row(etl_date=B, bet_total="1")]
    vendor_frame(spark, "fj_tickets", rows).write.parquet(f"{scratch}/fj_tickets.parquet")
    yn = dict(stationid="53000001", sales_issue="2026100", valid_issue="2026100", sales_time="2026-04-30 10:00:00",
              ordermethod="1", content="2000$1$1 2 3;9999$1$1", ordernum="2", cwl_id="10002", etl_date=A)
    vendor_frame(spark, "yn_tickets", [yn, yn]).write.parquet(f"{scratch}/yn_tickets.parquet")
    got = warehouse_jobs.daily_warehouse_load(spark, scratch)
    assert got.columns == list(COLUMNS)
    assert account(got) == {
        ("bj", A, "10002"): dict(raw_rows=1, d2_rows=2, fact_lines=2, tickets=2, d2_sales=4, fact_sales=4),
        ("fj", A, "10002"): dict(raw_rows=4, rejected=1, d2_rows=3, fact_lines=2, tickets=2, d2_sales=12, fact_sales=12),
        ("fj", B, "10002"): dict(raw_rows=1, d2_rows=1, fact_lines=1, tickets=1, d2_sales=2, fact_sales=2),
        ("yn", A, "10002"): dict(raw_rows=2, d2_rows=2, fact_lines=4, tickets=2, d2_sales=8, fact_sales=8)}


def test_account_adds_up_on_odd_tables(spark, tables_root):
    rows = warehouse_jobs.daily_warehouse_load(spark, f"{tables_root}/odd").collect()
    assert sum(r.raw_rows for r in rows) == sum(
        spark.read.parquet(f"{tables_root}/odd/{feed}_tickets.parquet").count() for feed in warehouse_jobs.FEEDS)
    assert all(r.raw_rows == r.rejected + r.d2_rows for r in rows if r.feed != "bj")
    assert all(r.fact_sales <= r.d2_sales for r in rows)


def test_vendor_tickets_are_not_stored_in_between(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse_jobs, "run_dir", lambda *_: 1 / 0)
    rows = [fj_row(), fj_row(bet_number="9999$1$1 2 3")]
    got = account(warehouse_jobs.load_days_job("fj", vendor_frame(spark, "fj_tickets", rows), scratch))
    assert got[("fj", A, "10002")] | {"raw_rows": 2, "rejected": 1, "d2_rows": 1} == got[("fj", A, "10002")]
