"""Streaming jobs: exactly-once results across micro-batches and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from drawmart.operators import conform as K
from drawmart.plans import stream_jobs
from drawmart.schemas import BJ_TICKETS
from drawmart.streaming import feeds as S
from rows import bj_frame, bj_row


def _batch_totals(spark, rows):
    d2 = K.beijing_d2(K.beijing_priced(bj_frame(spark, rows)), keep_lines=True)
    return sorted((r.valid_issue, r.tickets, r.bet_lines, r.sales) for r in
                  d2.where((F.col("cwl_id") == "10002") & (F.col("status") == "0")).groupBy("valid_issue")
                  .agg(F.count(F.lit(1)).alias("tickets"), F.sum(F.size("bets")).alias("bet_lines"),
                       F.sum("total_cost").alias("sales")).collect())


def _land(spark, rows, folder):
    bj_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_issue_totals_dedupe_across_batches_and_restart(spark, scratch):
    a = bj_row()
    b = bj_row(trasn="20000000000000000002", draws=2, traamt=4.0)
    c = bj_row(trasn="20000000000000000003", indraw="2026116")
    landing, totals, ck = f"{scratch}/in", f"{scratch}/totals", f"{scratch}/ck"
    _land(spark, [a, b], landing)
    _land(spark, [a, c], landing)
    stream = S.read_feed_stream(spark, landing, BJ_TICKETS, max_files_per_trigger=1)
    S.keep_issue_totals(stream, totals, ck)
    first = sorted(tuple(r) for r in spark.read.parquet(totals).select(
        "valid_issue", "tickets", "bet_lines", "sales").collect())
    assert first == _batch_totals(spark, [a, b, c])
    d = bj_row(trasn="20000000000000000004", indraw="2026117")
    _land(spark, [d, b], landing)
    stream = S.read_feed_stream(spark, landing, BJ_TICKETS, max_files_per_trigger=1)
    S.keep_issue_totals(stream, totals, ck)
    second = sorted(tuple(r) for r in spark.read.parquet(totals).select(
        "valid_issue", "tickets", "bet_lines", "sales").collect())
    assert second == _batch_totals(spark, [a, b, c, d])


def test_stream_d2_equals_batch_and_quarantines(spark, scratch):
    bad = bj_row(trasn="20000000000000000009", brd1_1="9999")
    rows1 = [bj_row(), bad]
    rows2 = [bj_row(), bj_row(trasn="20000000000000000005", draws=3, traamt=6.0)]
    landing = f"{scratch}/in"
    _land(spark, rows1, landing)
    _land(spark, rows2, landing)
    stream = S.read_feed_stream(spark, landing, BJ_TICKETS, max_files_per_trigger=1)
    schema = S.beijing_d2_stream(stream, f"{scratch}/d2", f"{scratch}/bad", f"{scratch}/ck")
    got = sorted((r.raw_hash, r.valid_issue, r.total_cost) for r in
                 spark.read.schema(schema).parquet(f"{scratch}/d2").collect())
    batch = K.beijing_d2(K.beijing_priced(bj_frame(spark, rows1 + rows2)))
    assert got == sorted((r.raw_hash, r.valid_issue, r.total_cost) for r in batch.collect())
    assert [r.trasn for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["20000000000000000009"]


def test_late_rows_split_keeps_repeats(spark, scratch):
    rows = [bj_row(), bj_row(), bj_row(trasn="20000000000000000007", etl_date="2026-04-28"),
            bj_row(trasn="20000000000000000008", tratime="bad time")]
    landing = f"{scratch}/in"
    _land(spark, rows, landing)
    stream = S.read_feed_stream(spark, landing, BJ_TICKETS)
    S.split_late_rows(stream, f"{scratch}/d1", f"{scratch}/late", f"{scratch}/ck", allowed_days=1)
    on_time = sorted((r.trasn, r.days_late) for r in spark.read.parquet(f"{scratch}/d1").collect())
    late = [(r.trasn, r.days_late) for r in spark.read.parquet(f"{scratch}/late").collect()]
    assert on_time == [("20000000000000000001", 1), ("20000000000000000001", 1),
                       ("20000000000000000008", None)]
    assert late == [("20000000000000000007", 3)]


def test_rows_differing_only_by_null_text_both_survive(spark, scratch):
    # The printed fingerprint of these two rows is the same; they are still different rows.
    a = bj_row(brd3_1=None)
    b = bj_row()
    landing = f"{scratch}/in"
    _land(spark, [a], landing)
    _land(spark, [b, a], landing)
    stream = S.read_feed_stream(spark, landing, BJ_TICKETS, max_files_per_trigger=1)
    schema = S.beijing_d2_stream(stream, f"{scratch}/d2", f"{scratch}/bad", f"{scratch}/ck")
    assert spark.read.schema(schema).parquet(f"{scratch}/d2").count() == \
        K.beijing_d2(K.beijing_priced(bj_frame(spark, [a, b, a]))).count() == 2


def test_stream_goes_on_after_compaction_and_replay(spark, scratch):
    days = ("2026-05-01", "2026-05-02")
    first = [bj_row(trasn=f"{i}", etl_date=days[i % 2], draws=3, traamt=6.0) for i in range(6)]
    bad = bj_row(trasn="bad", brd1_1="9999", etl_date=days[0])
    landing, d2, rejects = f"{scratch}/in", f"{scratch}/d2", f"{scratch}/bad"

    def run(checkpoint):
        stream = S.read_feed_stream(spark, landing, BJ_TICKETS, max_files_per_trigger=1)
        return S.beijing_d2_stream(stream, d2, rejects, checkpoint)

    def held():
        table = spark.read.parquet(d2).select("serial", "valid_issue", F.col("dt").cast("string"))
        return sorted(map(tuple, table.collect()))

    for rows in (first[:2] + [bad], first[2:4] + first[:1], first[4:] + [bad, first[5]]):
        _land(spark, rows, landing)
    schema = run(f"{scratch}/ck")
    wanted = sorted((r.serial, r.valid_issue, r.dt) for r in K.beijing_d2(K.beijing_priced(bj_frame(spark, first))).collect())
    assert held() == wanted and "_fingerprint" not in schema.names
    assert {r.dt: r.files for r in stream_jobs.stored_day_files(spark, d2).collect()} == {d: 3 for d in days}
    assert S.compact_days(spark, d2, 1) == list(days)
    assert [(r.files, r.rows, r.total_cost) for r in stream_jobs.stored_day_files(spark, d2).collect()] == [(1, 9, 18)] * 2
    assert held() == wanted and S.compact_days(spark, d2, 1) == []
    # The stream goes on; a lost checkpoint makes it read everything again, and nothing is stored twice.
    late = bj_row(trasn="later", etl_date=days[0])
    _land(spark, [late, first[3]], landing)
    for checkpoint in (f"{scratch}/ck", f"{scratch}/ck", f"{scratch}/new"):
        run(checkpoint)
        assert held() == sorted([*wanted, ("later", "2026115", days[0])])
    assert spark.read.parquet(rejects).count() == 1


def test_repeats_within_a_batch_are_found_without_a_sort(spark, scratch, monkeypatch):
    plans, price = [], K.beijing_priced

    def priced(raw, **options):
        plans.append(raw._jdf.queryExecution().executedPlan().toString())
        return price(raw, **options)

    monkeypatch.setattr(K, "beijing_priced", priced)
    _land(spark, [bj_row(), bj_row(), bj_row(trasn="2")], f"{scratch}/in")
    S.beijing_d2_stream(S.read_feed_stream(spark, f"{scratch}/in", BJ_TICKETS), f"{scratch}/d2", f"{scratch}/bad", f"{scratch}/ck")
    assert spark.read.parquet(f"{scratch}/d2").count() == 2
    assert "HashAggregate" in plans[-1] and "SortAggregate" not in plans[-1]


def test_rows_are_not_sorted_to_find_stored_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], f"{S.FINGERPRINT} string, n int")
    stored = spark.createDataFrame([("a",), ("a",), ("c",)], f"{S.FINGERPRINT} string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unseen = S.without_stored(rows, stored)
        assert "Sort" not in unseen._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.n for r in unseen.collect()) == [2, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
