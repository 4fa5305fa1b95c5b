"""A named table that is loaded day by day; all tickets are made up."""

from __future__ import annotations

import uuid
from decimal import Decimal

from drawmart.plans import catalog_jobs
from drawmart.sources.tables import scan_partition

A, B, C = "2026-05-01", "2026-05-02", "2026-05-03"


def test_days_are_replaced_as_a_whole(spark):
    table = f"tickets_{uuid.uuid4().hex[:8]}"

    def load(tickets, days=None):
        rows = [("11", t, "1", None, None, Decimal(2), "0", day, game) for day, game, t in tickets]
        schema = "province string, ticket string, station_id string, issue string, sold_at string, cost decimal(20,2), " \
                 "status string, dt string, cwl_id string"
        catalog_jobs.load_catalog_days_job(spark.createDataFrame(rows, schema), table, days)
        return sorted((r.dt, r.cwl_id, r.ticket) for r in spark.table(table).collect())

    first = [(A, "01000", "a"), (A, "10002", "b"), (A, "10002", "b"), (B, "10002", "c"), (C, "o'clock", "d")]
    assert load(first) == sorted(first)
    assert load(first) == sorted(first)
    # Day A comes back without its draw game; day C, which is named, with nothing.
    assert load([(A, "01000", "e"), (B, "10002", "not loaded")], [A, C]) == [(A, "01000", "e"), (B, "10002", "c")]
    one = scan_partition(spark, table, ["ticket", "cwl_id"], dt=A, cwl_id="01000")
    assert [tuple(r) for r in one.collect()] == [("e", "01000")]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and f"= {A})" in plan and "cwl_id" in plan.split("PartitionFilters")[1]
    spark.sql(f"DROP TABLE {table}")
