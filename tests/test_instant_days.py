"""Scratch-card D2 by delivery day: a load replaces the days it names and no others."""

from __future__ import annotations

from drawmart.plans import instant_jobs
from drawmart.sources import sinks


def test_a_day_run_again_without_packs_keeps_no_rows(spark, scratch):
    target = f"{scratch}/d2"
    packs = spark.createDataFrame([("a", "2026-01-01 08:00:00"), ("b", "2026-01-02 08:00:00"),
                                   ("b", "2026-01-02 08:00:00")], "jkp_code string, jkp_date string")
    days = spark.createDataFrame([("2026-01-01",), ("2026-01-02",)], "dt string")

    def load(rows, days):
        instant_jobs.instant_days_to_d2_job(rows, target, days)
        stored = spark.read.schema("jkp_code string, jkp_date string, dt string").parquet(target)
        return sorted((r.dt, r.jkp_code) for r in stored.collect())

    everything = [("2026-01-01", "a"), ("2026-01-02", "b"), ("2026-01-02", "b")]
    assert load(packs, days) == everything
    assert load(packs, days) == everything
    assert load(packs.where("false"), days.where("dt = '2026-01-01'")) == everything[1:]


def test_tasks_that_write_tickets_stay_small(spark, scratch, monkeypatch):
    sizes, write = [], sinks.overwrite_dynamic_partitions

    def noted(df, *args, **options):
        sizes.append(spark.conf.get(sinks.TASK_SIZE))
        write(df, *args, **options)

    monkeypatch.setattr(sinks, "overwrite_dynamic_partitions", noted)
    before = spark.conf.get(sinks.TASK_SIZE)
    packs = spark.createDataFrame([("a", "2026-01-01 08:00:00")], "jkp_code string, jkp_date string")
    instant_jobs.instant_days_to_d2_job(packs, f"{scratch}/d2", packs.selectExpr("'2026-01-01' AS dt"))
    assert sizes == ["8m"] and spark.conf.get(sinks.TASK_SIZE) == before
