"""Cancellations that arrive after the sale; all rows are made up."""

from __future__ import annotations

import os

import pytest

from drawmart.operators import conform as K
from drawmart.plans import correction_jobs
from drawmart.sources import sinks
from rows import bj_frame, bj_row

A, B, C = "2026-05-01", "2026-05-02", "2026-05-03"
ROWS = [
    bj_row(trasn="late", draws=2, traamt=4.0, etl_date=A),
    bj_row(trasn="late", draws=2, traamt=4.0, etl_date=C, iscancel=1),
    bj_row(trasn="rejected", etl_date=A), bj_row(trasn="rejected", etl_date=B, iscancel=1, brd1_1="9999"),
    bj_row(trasn="no draw", etl_date=A), bj_row(trasn="no draw", etl_date=B, iscancel=1, draws=0),
    bj_row(trasn="other time", etl_date=A), bj_row(trasn="other time", etl_date=B, iscancel=1, tratime="2026-04-25 14:53:50"),
    bj_row(trasn="other game", etl_date=A), bj_row(trasn="other game", etl_date=B, iscancel=1, traprod="22", brd1_1="1"),
    bj_row(trasn="kept", etl_date=B), bj_row(trasn="odd status", etl_date=B, iscancel=2),
    bj_row(trasn="early", etl_date=C), bj_row(trasn="early", etl_date=A, iscancel=1),
]
# serial, load day, game: status before and after
EXPECTED = sorted([
    ("late", A, "10002", "0", "1"), ("late", A, "10002", "0", "1"), ("late", C, "10002", "1", "1"), ("late", C, "10002", "1", "1"),
    ("rejected", A, "10002", "0", "1"), ("no draw", A, "10002", "0", "1"),
    ("other time", A, "10002", "0", "0"), ("other time", B, "10002", "1", "1"),
    ("other game", A, "10002", "0", "0"), ("other game", B, "90016", "1", "1"),
    ("kept", B, "10002", "0", "0"), ("odd status", B, "10002", "2", "2"),
    ("early", C, "10002", "0", "1"), ("early", A, "10002", "1", "1")])


def load(spark, out, days, by=("dt",)):
    """Store the days' tickets, then carry their cancellations over."""
    raw = bj_frame(spark, [r for r in ROWS if r["etl_date"] in days])
    d2 = K.beijing_d2(K.beijing_priced(raw))
    sinks.overwrite_dynamic_partitions(d2, f"{out}/d2", by=by)
    return d2.schema, correction_jobs.apply_late_cancellations_job(raw, f"{out}/d2", d2.schema, f"{out}/gone", by=by)


def stored(spark, out, schema):
    return sorted((r.serial, r.dt, r.cwl_id, r.old_status, r.status)
                  for r in correction_jobs.read_corrected(spark, f"{out}/d2", schema).collect())


@pytest.mark.parametrize("order", [[(A, B, C)], [(A,), (B,), (C,)], [(C,), (B,), (A,)]])
def test_any_order_of_load_days_gives_the_same_tickets(spark, scratch, order):
    for days in order:
        schema, _ = load(spark, scratch, days)
    assert stored(spark, scratch, schema) == EXPECTED


def test_only_partitions_with_withdrawn_tickets_are_rewritten(spark, scratch):
    by = ("dt", "cwl_id", "valid_issue")

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/d2") for f in names if f.endswith(".parquet")}

    load(spark, scratch, (A,), by)
    before = files()
    schema, days = load(spark, scratch, (B,), by)
    kept = before & files()
    assert days == [A]
    # Of load day A only issue 2026116, which no withdrawn ticket of that load plays, is left alone.
    assert {f.split("/d2/")[1].split("/part")[0] for f in kept} == {f"dt={A}/cwl_id=10002/valid_issue=2026116"}
    load(spark, scratch, (C,), by)
    assert stored(spark, scratch, schema) == EXPECTED
    done = files()
    raw = bj_frame(spark, ROWS)
    assert correction_jobs.apply_late_cancellations_job(raw, f"{scratch}/d2", schema, f"{scratch}/gone", by=by) == []
    assert files() == done


def test_the_query_on_a_table(spark, scratch):
    bj_frame(spark, ROWS).write.parquet(f"{scratch}/bj_tickets.parquet")
    got = correction_jobs.apply_late_cancellations(spark, scratch)
    assert sorted((r.serial, r.dt, r.cwl_id, r.old_status, r.status) for r in got.collect()) == EXPECTED
    assert dict(got.dtypes)["total_cost"] == "bigint"
