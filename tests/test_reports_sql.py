"""Reports compared with their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from drawmart.plans import audit_jobs, fact_jobs, instant_jobs, playmode_jobs, reports

CASES = {
    "issue_sales_3d": (reports.issue_sales_3d, reports.ISSUE_SALES_3D_SQL),
    "duplicate_raw_rows": (reports.duplicate_raw_rows, reports.DUPLICATE_RAW_ROWS_SQL),
    "late_arrivals_report": (reports.late_arrivals_report, reports.LATE_ARRIVALS_REPORT_SQL),
    "cancellation_rate_by_station": (reports.cancellation_rate_by_station,
                                     reports.CANCELLATION_RATE_BY_STATION_SQL),
    "fujian_repair_trace": (reports.fujian_repair_trace, reports.FUJIAN_REPAIR_TRACE_SQL),
    "national_issue_sales": (reports.national_issue_sales, reports.NATIONAL_ISSUE_SALES_SQL),
    "province_game_day_sales": (reports.province_game_day_sales, reports.PROVINCE_GAME_DAY_SALES_SQL),
    "station_daily_sales": (reports.station_daily_sales, reports.STATION_DAILY_SALES_SQL),
    "sales_by_play_type": (reports.sales_by_play_type, reports.SALES_BY_PLAY_TYPE_SQL),
    "sales_by_multiple": (reports.sales_by_multiple, reports.SALES_BY_MULTIPLE_SQL),
    "advance_sale_profile": (reports.advance_sale_profile, reports.ADVANCE_SALE_PROFILE_SQL),
    "top_stations_by_sales": (reports.top_stations_by_sales, reports.TOP_STATIONS_BY_SALES_SQL),
    "hourly_sales_curve": (reports.hourly_sales_curve, reports.HOURLY_SALES_CURVE_SQL),
    "undecodable_tickets": (reports.undecodable_tickets, reports.UNDECODABLE_TICKETS_SQL),
    "bet_count_mismatches": (reports.bet_count_mismatches, reports.BET_COUNT_MISMATCHES_SQL),
    "stake_mismatch_tickets": (reports.stake_mismatch_tickets, reports.STAKE_MISMATCH_TICKETS_SQL),
    "ticket_play_combos": (reports.ticket_play_combos, reports.TICKET_PLAY_COMBOS_SQL),
    "keno_pick_distribution": (reports.keno_pick_distribution, reports.KENO_PICK_DISTRIBUTION_SQL),
    "fact_control_totals": (fact_jobs.fact_control_totals, fact_jobs.FACT_CONTROL_TOTALS_SQL),
    "draw_sales_by_issue_province": (fact_jobs.draw_sales_by_issue_province,
                                     fact_jobs.DRAW_SALES_BY_ISSUE_PROVINCE_SQL),
    "star_join_fact": (fact_jobs.star_join_fact, fact_jobs.STAR_JOIN_FACT_SQL),
    "province_d2_to_fact": (fact_jobs.province_d2_to_fact, fact_jobs.PROVINCE_D2_TO_FACT_SQL),
    "beijing_d2_to_fact": (fact_jobs.beijing_d2_to_fact, fact_jobs.BEIJING_D2_TO_FACT_SQL),
    "classify_play_mode": (playmode_jobs.classify_play_mode, playmode_jobs.CLASSIFY_PLAY_MODE_SQL),
    "instant_deliveries_by_station": (instant_jobs.instant_deliveries_by_station,
                                      instant_jobs.INSTANT_DELIVERIES_BY_STATION_SQL),
    "instant_sales_by_product_month": (instant_jobs.instant_sales_by_product_month,
                                       instant_jobs.INSTANT_SALES_BY_PRODUCT_MONTH_SQL),
    "pack_amount_mismatches": (instant_jobs.pack_amount_mismatches, instant_jobs.PACK_AMOUNT_MISMATCHES_SQL),
    "instant_packs_to_d2": (instant_jobs.instant_packs_to_d2, instant_jobs.INSTANT_PACKS_TO_D2_SQL),
    "play_mode_names": (playmode_jobs.play_mode_names, playmode_jobs.PLAY_MODE_NAMES_SQL),
    "official_sales_snapshot": (audit_jobs.official_sales_snapshot, audit_jobs.OFFICIAL_SALES_SNAPSHOT_SQL),
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{folder}/{f}'")
    return con.sql(sql).fetchall()


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables_root, folder, name):
    query, sql = CASES[name]
    base = os.path.join(tables_root, folder)
    assert _norm(query(spark, base).collect()) == _norm(duck(base, sql))


def test_stored_bet_lines_match_sql(spark, tables_root):
    from drawmart.plans import d2_jobs
    base = os.path.join(tables_root, "sf0.001")
    assert _norm(d2_jobs.d2_bet_lines(spark, base).collect()) == _norm(duck(base, d2_jobs.D2_BET_LINES_SQL))


@pytest.mark.parametrize("name", ["daily_sales_audit", "reconcile_full_outer", "audit_mismatches"])
def test_audit_matches_sql(spark, tables_root, name):
    query = getattr(audit_jobs, name)
    sql = {"daily_sales_audit": audit_jobs.DAILY_SALES_AUDIT_SQL,
           "reconcile_full_outer": audit_jobs.RECONCILE_FULL_OUTER_SQL,
           "audit_mismatches": audit_jobs.AUDIT_MISMATCHES_SQL}[name]
    base = os.path.join(tables_root, "sf0.001")
    assert _norm(query(spark, base).collect()) == _norm(duck(base, sql))


def test_audit_mismatches_come_in_report_order(spark, tables_root):
    rows = audit_jobs.audit_mismatches(spark, os.path.join(tables_root, "sf0.001")).collect()
    keys = [(r.gamename, r.drawnumber, r.provinceid) for r in rows]
    assert keys == sorted(keys) and all(r.result == "false" for r in rows)
