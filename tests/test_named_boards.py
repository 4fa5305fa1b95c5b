"""The terminal feed's second layout, appended to D2; all tickets are made up."""

from __future__ import annotations

import datetime as dt

from drawmart.operators import conform as K
from drawmart.plans import d2_jobs

OTHERS = "trasn string, tratime timestamp_ntz, traagt string, traprod string, entry string, qp int, pia int, " \
         "kenomultiplier int, nbrbrds int, draws int, traamt double, iscancel string, ismancan string, " \
         "etl_date string, first_draw string, "
SCHEMA = OTHERS + ", ".join(f"brd{n}{f} string" for n in range(1, 6) for f in K.BOARD_FIELDS)


def ticket(serial, draws=1, bettype="2000", cancel=None):
    return (serial, dt.datetime(2026, 4, 25, 14, 5, 9), "687001", "9", "1", 0, 0, 0, 1, draws, 2.0 * draws, cancel, "0",
            "2026-04-26", "2026115", "", "", "", "", bettype, "1", "0", "3 7 8", *[""] * 12)


def test_appending_twice_doubles_the_rows(spark, scratch):
    raw = spark.createDataFrame([ticket("a", 2), ticket("a", 2), ticket("b", cancel="1"), ticket("bad", bettype="9999")], SCHEMA)
    for times in (1, 2):
        d2 = d2_jobs.named_boards_to_d2_job(raw, f"{scratch}/d2", f"{scratch}/bad", "first_draw", "2026-08-01")
        rows = spark.read.schema(d2.schema).parquet(f"{scratch}/d2").collect()
        assert sorted((r.serial, r.valid_issue, r.total_cost, r.status, r.dt) for r in rows) == sorted(times * [
            ("a", "2026115", 2, "0", "2026-08-01"), ("a", "2026116", 2, "0", "2026-08-01"), ("b", "2026115", 2, "1", "2026-08-01")])
        assert {(r.order_datetime, r.order_method, r.machine_id) for r in rows} == {("2026-04-25 14:05:09.0", 1, "68700101")}
        assert len({r.raw_hash for r in rows if r.serial == "a"}) == 1
        assert rows[0].bet_number_map == {"0": "3 7 8"}
        rejects = spark.read.parquet(f"{scratch}/bad").collect()
        assert [(r.raw_row.trasn, r.raw_row.brd2bettype) for r in rejects] == times * [("bad", "9999")]
