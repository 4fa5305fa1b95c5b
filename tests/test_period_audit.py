"""The monthly and yearly audit counts every draw that disagrees."""

from __future__ import annotations

from decimal import Decimal as D

from drawmart.operators import audit as A


def test_differences_that_cancel_out_still_fail_the_period(spark):
    official = spark.createDataFrame(
        [("1", "g", "a", "p", D(10), "2026-01-05"), ("1", "g", "a", "p", D(10), "2026-01-05"),
         ("1", "g", "b", "p", D(20), "2026-01-06"), ("1", "g", "c", "p", D(5), "2026-02-01")],
        "gameid string, gamename string, drawnumber string, provinceid string, sales decimal(20,2), cur_date string")
    cube = spark.createDataFrame(
        [("g", "a", "p", 1, D(11), D(11), "2026-01-05"), ("g", "b", "p", 1, D(19), D(19), "2026-01-06"),
         ("g", "c", "p", 1, D(5), D(5), "2026-02-01"), ("g", "d", "q", 1, D(3), D(3), "2026-02-02")],
        "cube_game_name string, cube_draw_number string, cube_province string, cube_tickets long, "
        "cube_total_price decimal(20,2), cube_ticket_price decimal(20,2), cur_date string")
    got = {(r.period, r.provinceid): tuple(r)[3:] for r in A.period_audit(official, cube).collect()}
    assert got == {
        ("2026-01", "p"): (30, 30, 0, 0, 2, 0, 0, "false"),
        ("2026-02", "p"): (5, 5, 0, 1, 0, 0, 0, "true"),
        ("2026", "p"): (35, 35, 0, 1, 2, 0, 0, "false"),
        ("2026-02", "q"): (0, 3, -3, 0, 0, 0, 1, "false"),
        ("2026", "q"): (0, 3, -3, 0, 0, 0, 1, "false")}
