"""Streams and reports on a small made-up terminal feed, with answers worked out by hand."""

from __future__ import annotations

import re
import tempfile

import pytest

from drawmart.operators import reach
from drawmart.plans import fact_jobs, reports, stream_jobs, tickets
from rows import bj_frame, bj_row, vendor_frame


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="drawmart-test-")
    one = bj_row(trasn="one")
    late = bj_row(trasn="late", tratime="2026-04-20 09:00:00", brd1_2="3", traamt=6.0)
    keno = bj_row(trasn="keno", traprod="22", brd1_1="2", brd1_4="01 02 05", traamt=6.0)
    bj_frame(spark, [one, one, late, keno, bj_row(trasn="gone", iscancel=1), bj_row(trasn="bad", brd1_1="9999")]
             ).coalesce(1).write.parquet(f"{folder}/bj_tickets.parquet")
    for name in ("fj_tickets", "yn_tickets"):
        vendor_frame(spark, name, []).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_streamed_tickets(spark, base):
    assert rows(stream_jobs.streaming_beijing_d2(spark, base), "serial", "cwl_id", "valid_issue", "total_cost", "status") == [
        ("gone", "10002", "2026115", 2, "1"), ("keno", "90016", "2026115", 6, "0"),
        ("late", "10002", "2026115", 6, "0"), ("one", "10002", "2026115", 2, "0")]


def test_streamed_issue_totals(spark, base):
    assert rows(stream_jobs.streaming_issue_totals(spark, base), "valid_issue", "tickets", "bet_lines", "sales") == [
        ("2026115", 2, 2, 8)]


def test_late_rows(spark, base):
    assert rows(stream_jobs.late_row_split(spark, base), "trasn", "days_late", "late") == [
        ("bad", 1, False), ("gone", 1, False), ("keno", 1, False), ("late", 6, True), ("one", 1, False), ("one", 1, False)]


def test_trend_and_mix(spark, base):
    assert rows(reports.daily_sales_trend(spark, base), "cwl_id", "sale_day", "tickets", "sales", "trailing_sales") == [
        ("10002", "2026-04-20", 1, 6, 6), ("10002", "2026-04-25", 1, 2, 8), ("90016", "2026-04-25", 1, 6, 6)]
    assert rows(reports.station_game_mix(spark, base), "station_id", "cwl_id", "tickets", "sales", "share") == [
        ("11687001", "10002", 2, 8, 8 / 14), ("11687001", "90016", 1, 6, 6 / 14)]


def test_approximate_figures(spark, base):
    assert rows(reports.approx_distinct_boards_per_issue(spark, base), "cwl_id", "valid_issue", "boards", "distinct_boards") == [
        ("10002", "2026115", 2, 1.0), ("90016", "2026115", 1, 1.0)]
    assert rows(reports.approx_stake_quantiles(spark, base), "cwl_id", "rows", "p50", "p95") == [("10002", 2, 2, 6), ("90016", 1, 6, 6)]


# Queries that store their result are named by what they store.
OVER_ALL_TICKETS = {
    "approx_active_stations_per_day": reports.approx_active_stations_per_day,
    "approx_stake_quantiles": reports.approx_stake_quantiles,
    "beijing_d2_to_fact": lambda *at: fact_jobs.beijing_fact_from_d2(tickets.beijing_d2(*at, keep_lines=True)),
    "cancellation_rate_by_station": reports.cancellation_rate_by_station,
    "daily_sales_trend": reports.daily_sales_trend,
    "station_game_mix": reports.station_game_mix,
    "station_reach_by_period": lambda *at: reach.day_summaries(tickets.valid_sales(*at, keep=("etl_date",))),
    "top_stations_by_sales": reports.top_stations_by_sales,
    "hourly_sales_curve": reports.hourly_sales_curve,
    "national_issue_sales": reports.national_issue_sales,
    "province_game_day_sales": reports.province_game_day_sales,
    "station_daily_sales": reports.station_daily_sales,
    "sales_by_play_type": reports.sales_by_play_type,
    "star_join_fact": fact_jobs.star_input,
}


@pytest.mark.parametrize("name", OVER_ALL_TICKETS)
def test_tasks_that_read_raw_tickets_keep_none_in_memory(spark, base, name):
    plan = OVER_ALL_TICKETS[name](spark, base)._jdf.queryExecution().executedPlan().toString()
    readers = re.findall(r"Exchange hashpartitioning\(trasn.*?FileScan", plan, re.DOTALL)
    assert len(readers) == 1 and "Aggregate" not in readers[0]
