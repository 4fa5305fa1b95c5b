"""Period figures from merged day summaries against exact ones; all sales are made up."""

from __future__ import annotations

import random

from drawmart.operators import reach
from drawmart.plans import reach_jobs

SCHEMA = "etl_date string, province string, station_id string, order_datetime string, total_cost long"


def exact(rows):
    groups = {}
    for _, province, station, when, cost in rows:
        for period in (when[:7].replace("/", "-"), when[:4]):
            groups.setdefault((period, province), []).append((station, cost))
    return groups


def check(got, rows):
    wanted = exact(rows)
    assert {(r.period, r.province) for r in got} == set(wanted)
    for r in got:
        group = wanted[r.period, r.province]
        n, stations = len(group), len({s for s, _ in group if s is not None})
        assert r.tickets == n and abs(r.stations - stations) <= 0.05 * stations
        costs = sorted(c for _, c in group if c is not None)
        for value, share in ((r.p50, 0.5), (r.p95, 0.95)):
            if not costs:
                assert value is None
                continue
            first, last = costs.index(value) + 1, len(costs) - costs[::-1].index(value)
            slack = max(0.02 * len(costs), 1)
            assert first - slack <= share * len(costs) <= last + slack


def test_merged_summaries_stay_within_their_bounds(spark, scratch):
    rng = random.Random(1)
    rows = [(f"2026-0{1 + i % 3}-1{i % 2}", "11" if i % 4 else "35", f"{rng.randrange(9000):08}",
             f"202{5 + i % 2}{'-/'[i % 2]}0{1 + i % 7}{'-/'[i % 2]}05 10:00:00", int(rng.paretovariate(1) * 2)) for i in range(60000)]
    rows += [("2026-01-10", "53", None, "2026-01-09 10:00:00", None), ("2026-01-10", "54", "1", "2026-01-09 10:00:00", 8)]
    days = sorted({r[0] for r in rows})
    # Days load in another order, and one loads twice.
    for some in (days[3:], days[:3], days[2:3]):
        sales = spark.createDataFrame([r for r in rows if r[0] in some], SCHEMA)
        stored = reach_jobs.summarize_days_job(sales, f"{scratch}/days")
    check(reach.reach_by_period(stored).collect(), rows)
