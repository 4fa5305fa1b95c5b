"""Raw feeds → stored D2 tables, and the maintenance jobs on D2.

Job functions (``*_job``) take DataFrames and target folders and write;
the query functions take ``(spark, base)``, run the job into a fresh folder
under the session's shared folder and return what the target holds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.operators import bets as B
from drawmart.operators import conform as K
from drawmart.plans import tickets as TK
from drawmart.session import run_dir
from drawmart.sources import sinks
from drawmart.sources.tables import read_table

BJ_PARTITIONS = ("dt", "cwl_id", "valid_issue")
PROVINCE_PARTITIONS = ("etl_date", "cwl_id", "issue")


def _read_back(spark: SparkSession, path: str, like: DataFrame, columns) -> DataFrame:
    """A stored table read with the schema it was written with (no partition type inference)."""
    return spark.read.schema(like.schema).parquet(path).select(*columns)


# ------------------------------------------------------------------ Beijing --


def beijing_tickets_to_d2_job(raw: DataFrame, target: str, quarantine: str, dt=None, game=None,
                              sold_before=None, hash_columns=None) -> DataFrame:
    """Conform, price and draw-expand the terminal feed; write D2 and the quarantine.

    D2 is partitioned by dt, cwl_id and valid_issue and only partitions that
    receive rows are replaced, so a rerun with the same arguments leaves the
    table unchanged. Rejected tickets keep their raw row in ``quarantine``,
    partitioned by load day; every loaded day is replaced there, so a ticket
    corrected since leaves it. The de-duplicated, priced tickets are persisted
    once and feed both writes. Returns the D2 rows written.
    """
    priced = K.beijing_priced(raw, game=game, sold_before=sold_before,
                              hash_columns=hash_columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        d2 = K.beijing_d2(priced, dt=dt)
        sinks.overwrite_dynamic_partitions(d2, target, by=BJ_PARTITIONS)
        day = F.col("etl_date") if dt is None else F.lit(dt)
        sinks.overwrite_days(K.beijing_rejects(priced).withColumn("dt", day), quarantine, "dt",
                             priced.withColumn("dt", day))
    finally:
        priced.unpersist()
    return d2


def beijing_tickets_to_d2(spark: SparkSession, base: str) -> DataFrame:
    """Beijing D2 for the whole feed, each row under its own load day."""
    out = run_dir(spark, "beijing_d2")
    d2 = beijing_tickets_to_d2_job(read_table(spark, base, "bj_tickets"), f"{out}/d2", f"{out}/rejects")
    return _read_back(spark, f"{out}/d2", d2, K.BJ_D2_COLUMNS)


def named_boards_to_d2_job(raw: DataFrame, target: str, quarantine: str, issue: str, dt: str) -> DataFrame:
    """Append terminal tickets that come in the second layout to D2 under load day ``dt``.

    ``issue`` names the column of the first issue. Rejected tickets are appended
    to ``quarantine`` with their row as it came. Stored rows are left alone, so
    appending the same input twice doubles it. Returns the rows appended.
    """
    rows = K.from_named_boards(raw, issue)
    priced = K.beijing_priced(rows, hash_columns=[c for c in rows.columns if c != "raw_row"],
                              dedupe=False).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        d2 = K.beijing_d2(priced, dt=dt)
        sinks.append_rows(d2, target, by=BJ_PARTITIONS)
        rejects = K.beijing_rejects(priced).select("raw_hash", "reject_reason", "bad_position", "raw_row", F.lit(dt).alias("dt"))
        sinks.append_rows(rejects, quarantine, by=("dt",))
    finally:
        priced.unpersist()
    return d2


def append_daily_d2_job(raw: DataFrame, target: str, days=None) -> DataFrame:
    """Append the conformed rows of the given load days (all when ``days`` is None).

    Conformance is row-local apart from de-duplication, whose key holds the
    load day, so conforming every day in one pass with ``dt`` = each row's own
    ``etl_date`` gives exactly the rows of a day-by-day run, in one job and
    one shuffle. Rows are appended; stored rows are never rewritten, so
    appending a day twice doubles it. Returns the appended D2 rows.
    """
    if days is not None:
        raw = raw.where(F.col("etl_date").isin(*days))
    d2 = K.beijing_d2(K.beijing_priced(raw))
    sinks.append_rows(d2, target, by=BJ_PARTITIONS)
    return d2


def append_daily_d2(spark: SparkSession, base: str) -> DataFrame:
    """Rows and stake per (dt, cwl_id) of a D2 table built by daily appends.

    The feed is appended in two loads (load days before the middle of the span,
    then the rest), so the second load lands on a table that already holds rows.
    """
    raw = read_table(spark, base, "bj_tickets")
    out = f"{run_dir(spark, 'append_d2')}/d2"
    span = raw.agg(F.min("etl_date"), F.max("etl_date")).first()
    if span[0] is None:
        d2 = append_daily_d2_job(raw, out)
    else:
        middle = _middle_day(span[0], span[1])
        d2 = append_daily_d2_job(raw.where(F.col("etl_date") < F.lit(middle)), out)
        append_daily_d2_job(raw.where(F.col("etl_date") >= F.lit(middle)), out)
    stored = spark.read.schema(d2.schema).parquet(out)
    return stored.groupBy("dt", "cwl_id").agg(F.count(F.lit(1)).alias("rows"),
                                               F.sum("total_cost").cast("long").alias("total_cost"))


def _middle_day(lo: str, hi: str) -> str:
    a, b = _dt.date.fromisoformat(lo[:10]), _dt.date.fromisoformat(hi[:10])
    return (a + (b - a) / 2).isoformat()


def rewrite_issue_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Dynamic partition overwrite, shown on D2: a second write of a subset
    replaces only the (cwl_id, valid_issue) partitions it has rows for."""
    d2 = TK.beijing_d2(spark, base)
    out = f"{run_dir(spark, 'rewrite_d2')}/d2"
    by = ("cwl_id", "valid_issue")
    sinks.overwrite_dynamic_partitions(d2, out, by=by)
    second = d2.where(F.col("valid_issue").endswith("1")
                      & F.substring(F.col("serial"), -1, 1).isin("0", "2", "4", "6", "8"))
    sinks.overwrite_dynamic_partitions(second, out, by=by)
    stored = spark.read.schema(d2.schema).parquet(out)
    return stored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                   F.sum("total_cost").cast("long").alias("total_cost"))


def backfill_station_ids_job(d2: DataFrame, target: str, cwl_id=None, start=None, end=None) -> DataFrame:
    """Migrate legacy station and machine ids of stored Beijing D2 over a load-day range.

    The filter is on partition columns, so only the range is read; ``issue``
    is set from ``valid_issue`` and the result written partitioned by dt,
    cwl_id and issue, replacing only the partitions that receive rows. Running
    it again on its own output changes nothing.
    """
    rows = K.filter_load_range(d2, start, end, cwl_id)
    station, machine = K.migrate_station_ids(F.col("station_id"), F.col("machine_id"))
    out = rows.withColumn("station_id", station).withColumn("machine_id", machine) \
        .withColumn("issue", F.col("valid_issue"))
    if target is not None:
        sinks.overwrite_dynamic_partitions(out, target, by=("dt", "cwl_id", "issue"))
    return out


def backfill_station_ids(spark: SparkSession, base: str) -> DataFrame:
    d2 = TK.beijing_d2(spark, base)
    out = f"{run_dir(spark, 'backfill')}/d2"
    done = backfill_station_ids_job(d2, out)
    return spark.read.schema(done.schema).parquet(out).select(
        "raw_hash", "valid_issue", "station_id", "machine_id", "issue", "dt", "cwl_id")


# -------------------------------------------------------------- Fujian/Yunnan --


def fujian_tickets_to_d2_job(fj: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Conform Fujian rows into D2 (partitioned by etl_date, cwl_id, issue) and
    quarantine rows with a malformed or undecodable board, raw row kept, replacing
    every loaded day there."""
    priced = K.fujian_priced(fj).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        d2 = K.fujian_d2(priced)
        sinks.overwrite_dynamic_partitions(d2, target, by=PROVINCE_PARTITIONS)
        sinks.overwrite_days(K.fujian_rejects(priced), quarantine, "etl_date", priced)
    finally:
        priced.unpersist()
    return d2


def fujian_tickets_to_d2(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "fujian_d2")
    d2 = fujian_tickets_to_d2_job(read_table(spark, base, "fj_tickets"), f"{out}/d2", f"{out}/rejects")
    return _read_back(spark, f"{out}/d2", d2, K.FJ_D2_COLUMNS)


def yunnan_tickets_to_d2_job(yn: DataFrame, target: str, reformat: bool = False) -> DataFrame:
    """Conform Yunnan rows into D2 (partitioned by etl_date, cwl_id, issue)."""
    d2 = K.yunnan_d2(K.yunnan_priced(yn), reformat=reformat)
    sinks.overwrite_dynamic_partitions(d2, target, by=PROVINCE_PARTITIONS)
    return d2


def yunnan_tickets_to_d2(spark: SparkSession, base: str) -> DataFrame:
    out = f"{run_dir(spark, 'yunnan_d2')}/d2"
    d2 = yunnan_tickets_to_d2_job(read_table(spark, base, "yn_tickets"), out)
    return _read_back(spark, out, d2, K.YN_D2_COLUMNS)


def compacted_d2_write(spark: SparkSession, base: str, files: int = 2) -> DataFrame:
    """Fujian D2 written with at most ``files`` data files per partition; per
    partition, the rows read back and the data files it holds."""
    d2 = TK.fujian_d2(spark, base)
    out = f"{run_dir(spark, 'compacted_d2')}/d2"
    sinks.write_compacted(d2, out, files, by=PROVINCE_PARTITIONS)
    stored = spark.read.schema(d2.schema).parquet(out).withColumn("_file", F.input_file_name())
    return stored.groupBy(*PROVINCE_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_file").cast("int").alias("files"))


def d2_bet_lines(spark: SparkSession, base: str) -> DataFrame:
    """Ordered bet lines of stored Fujian D2 rows, rebuilt from the maps read back as text."""
    out = f"{run_dir(spark, 'fujian_lines')}/d2"
    d2 = TK.fujian_d2(spark, base)
    sinks.overwrite_dynamic_partitions(d2, out, by=PROVINCE_PARTITIONS)
    text_maps = d2.schema
    for m in ("times_map", "total_num_map", "total_cost_map"):
        text_maps = _with_text_map(text_maps, m)
    stored = spark.read.schema(d2.schema).parquet(out)
    as_text = stored.select(*[F.col(c).cast(text_maps[c].dataType).alias(c) if c.endswith("_map")
                              else F.col(c) for c in stored.columns])
    lines = B.maps_to_bets(as_text)
    return B.explode_lines(lines, pos="_i", value="b", keep=("ticket_id", "valid_issue")).select(
        "ticket_id", "valid_issue", F.col("b.position").alias("position"),
        F.col("b.play_type").alias("play_type"), F.col("b.bet_number").alias("bet_number"),
        F.col("b.times").alias("times"), F.col("b.total_num").alias("total_num"),
        F.col("b.total_cost").alias("total_cost"))


def _with_text_map(schema, name):
    from pyspark.sql import types as T
    fields = [T.StructField(f.name, T.MapType(T.StringType(), T.StringType()), True) if f.name == name else f
              for f in schema.fields]
    return T.StructType(fields)


D2_BET_LINES_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT d.ticket_id, d.valid_issue, CAST(l.pos AS INTEGER) AS position, l.play_type, l.bet_number,
       l.times, l.total_num, CAST(2 * l.times * l.total_num AS INTEGER) AS total_cost
FROM fj_d2 d JOIN fj_lines l ON l.rid = d.rid
"""
