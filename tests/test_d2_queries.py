"""The D2 queries on small tables with answers worked out by hand; all tickets are made up."""

from __future__ import annotations

import tempfile

import pytest

from drawmart.plans import d2_jobs, reports
from rows import bj_frame, bj_row, vendor_frame

A, B = "2026-04-26", "2026-05-01"


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="drawmart-test-")
    bj = [bj_row(trasn="two", draws=2, traamt=5.0, traagt="687001"), bj_row(trasn="two", draws=2, traamt=5.0, traagt="687001"),
          bj_row(trasn="keno", traprod="22", brd1_1="2", brd1_2="3", brd1_4="01 02 05", traamt=18.0, etl_date=B, iscancel=1),
          bj_row(trasn="bad", brd1_1="9999")]
    bj_frame(spark, bj).write.parquet(f"{folder}/bj_tickets.parquet")
    fj = dict(serial="f", agent_id="35000001", sell_issue="2026100", valid_issue="2026101", serial_number="7",
              sale_time="2026-04-25 10:00:00", cancel_flag="00", bet_number=" 202^2^01 02 03;201^1^05", bet_type="1",
              print_flag="1", bet_total="7", play_serial_number="6", etl_date=A, cwl_id="90016")
    vendor_frame(spark, "fj_tickets", [fj, fj, fj | {"bet_number": "x"}]).write.parquet(f"{folder}/fj_tickets.parquet")
    yn = dict(stationid="53000001", sales_issue="2026100", valid_issue="2026100", sales_time="2026-04-25 10:00:00",
              ordermethod="1", content="2000$1$1 2 3;9999$4$1", ordernum="2", cwl_id="10002", etl_date=A)
    vendor_frame(spark, "yn_tickets", [yn]).write.parquet(f"{folder}/yn_tickets.parquet")
    return folder


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_terminal_tickets(spark, base):
    d2 = d2_jobs.beijing_tickets_to_d2(spark, base)
    assert rows(d2, "serial", "cwl_id", "valid_issue", "total_cost", "order_num", "status", "machine_id", "dt") == [
        ("keno", "90016", "2026115", 18, 9, "1", "1168700101", B),
        ("two", "10002", "2026115", 2, 1, "0", "68700101", A), ("two", "10002", "2026116", 2, 1, "0", "68700101", A)]
    keno = d2.where("serial = 'keno'").first()
    assert (keno.play_type_map, keno.times_map, keno.total_num_map, keno.total_cost_map) == (
        {"0": "2"}, {"0": 3}, {"0": 3}, {"0": 18})


def test_vendor_tickets(spark, base):
    fj = d2_jobs.fujian_tickets_to_d2(spark, base).collect()
    assert [(r.ticket_id, r.status, r.order_num, r.total_cost, r.station_order, r.issue) for r in fj] == [("f", "0", 7, 14, 7, "2026101")] * 2
    assert fj[0].bet_number_map == {"0": "01 02 03", "1": "05"} and fj[0].total_cost_map == {"0": 12, "1": 2}
    yn = d2_jobs.yunnan_tickets_to_d2(spark, base).first()
    assert (yn.total_cost, yn.play_type_map, yn.times_map, yn.total_cost_map) == (
        4, {"0": "2000", "1": None}, {"0": 1, "1": 4}, {"0": 2, "1": None})


def test_maintenance_of_stored_tickets(spark, base):
    assert rows(d2_jobs.append_daily_d2(spark, base), "dt", "cwl_id", "rows", "total_cost") == [(A, "10002", 2, 4), (B, "90016", 1, 18)]
    assert rows(d2_jobs.backfill_station_ids(spark, base), "station_id", "machine_id", "issue") == [
        ("11687001", "11687001", "2026115"), ("11687001", "11687001", "2026115"), ("11687001", "11687001", "2026116")]
    assert rows(d2_jobs.compacted_d2_write(spark, base, 1), "etl_date", "cwl_id", "issue", "rows", "files") == [(A, "90016", "2026101", 2, 1)]


def test_outlets_of_a_day(spark, base):
    assert rows(reports.approx_active_stations_per_day(spark, base), "province", "sale_day", "stations") == [
        ("11", "2026-04-25", 1.0), ("35", "2026-04-25", 1.0), ("53", "2026-04-25", 1.0)]
