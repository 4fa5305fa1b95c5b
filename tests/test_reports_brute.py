"""Reports without reference SQL, checked against brute force on made-up sales rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from drawmart.plans import reports


@pytest.fixture(scope="module")
def sales_rows():
    rnd = random.Random(7)
    rows = []
    for _ in range(400):
        day = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randrange(40))
        rows.append(("11", rnd.choice(["10001", "10002", "90016"]), rnd.choice(["s1", "s2", "s3", "s4"]),
                     f"{day.isoformat()} {rnd.randrange(24):02d}:10:00", rnd.randrange(0, 50)))
    # odd rows: unparsable time, zero stake, a station with all-zero sales
    rows += [("11", "10001", "s1", "bad time", 8), ("11", "10002", "s5", "2026-01-03 10:00:00", 0)]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "province string, cwl_id string, station_id string, "
                                       "order_datetime string, total_cost long")


def test_sales_trend_matches_brute_force(spark, sales_rows):
    got = {(r.cwl_id, r.sale_day): r for r in reports.sales_trend(_frame(spark, sales_rows), 7).collect()}
    per = defaultdict(lambda: [0, 0])
    for _, game, _, when, cost in sales_rows:
        try:
            day = dt.date.fromisoformat(when[:10])
        except ValueError:
            continue
        per[(game, day)][0] += 1
        per[(game, day)][1] += cost
    assert len(got) == len(per)
    for (game, day), (tickets, sales) in per.items():
        r = got[(game, day.isoformat())]
        window = sum(v[1] for (g, d), v in per.items() if g == game and 0 <= (day - d).days < 7)
        assert (r.tickets, r.sales, r.trailing_sales) == (tickets, sales, window)
        assert r.trailing_daily_avg == pytest.approx(window / 7)


def test_game_mix_matches_brute_force(spark, sales_rows):
    got = {(r.station_id, r.cwl_id): r for r in reports.game_mix(_frame(spark, sales_rows)).collect()}
    per = defaultdict(lambda: [0, 0])
    station = defaultdict(int)
    for _, game, st, _, cost in sales_rows:
        per[(st, game)][0] += 1
        per[(st, game)][1] += cost
        station[st] += cost
    assert set(got) == set(per)
    for (st, game), (tickets, sales) in per.items():
        r = got[(st, game)]
        assert (r.tickets, r.sales) == (tickets, sales)
        assert r.share == (pytest.approx(sales / station[st]) if station[st] else None)
