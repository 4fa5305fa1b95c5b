"""Streaming jobs over the terminal feed table, run to completion and read back.

Each query streams ``<base>/bj_tickets.parquet`` through its job with an
``availableNow`` trigger, into fresh folders under the session's shared
folder, and returns what the job's sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.operators import conform as K
from drawmart.schemas import BJ_TICKETS
from drawmart.session import run_dir
from drawmart.sources.tables import table_path
from drawmart.streaming import feeds as S


def stream_source_path(base: str, name: str) -> str:
    """A glob naming exactly one table file or folder.

    A file stream source lists folders and globs, not a single file; the
    one-character class makes the table's own path a glob that matches itself.
    """
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"


def terminal_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return S.read_feed_stream(spark, stream_source_path(base, "bj_tickets"), BJ_TICKETS,
                              max_files_per_trigger=max_files_per_trigger)


def streaming_issue_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-issue 3D totals kept current by the stream, read after it drained the feed."""
    out = run_dir(spark, "issue_totals_stream")
    S.keep_issue_totals(terminal_stream(spark, base), f"{out}/totals", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/totals").select("valid_issue", "tickets", "bet_lines", "sales")


def streaming_beijing_d2(spark: SparkSession, base: str) -> DataFrame:
    """D2 rows appended by the stream; rejected tickets went to the quarantine."""
    out = run_dir(spark, "beijing_d2_stream")
    schema = S.beijing_d2_stream(terminal_stream(spark, base), f"{out}/d2", f"{out}/rejects",
                                 f"{out}/checkpoint")
    return spark.read.schema(schema).parquet(f"{out}/d2").select(
        "raw_hash", "serial", "cwl_id", "valid_issue",
        F.col("total_cost").cast("long").alias("total_cost"), "status")


def stored_day_files(spark: SparkSession, target: str) -> DataFrame:
    """Rows, stake and data files that each load day of a stored D2 table holds."""
    return (spark.read.parquet(target).withColumn("_file", F.input_file_name())
            .groupBy(F.col("dt").cast("string").alias("dt"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_cost").cast("long").alias("total_cost"),
                 F.count_distinct("_file").cast("int").alias("files")))


def late_row_split(spark: SparkSession, base: str, allowed_days: int = 1) -> DataFrame:
    """Every raw row once per occurrence with its delay, from the on-time and late tables."""
    out = run_dir(spark, "late_split")
    S.split_late_rows(terminal_stream(spark, base), f"{out}/d1", f"{out}/late", f"{out}/checkpoint",
                      allowed_days)
    cols = ("trasn", "tratime", "etl_date", "days_late", "late")
    return spark.read.parquet(f"{out}/d1").select(*cols).unionByName(
        spark.read.parquet(f"{out}/late").select(*cols))


def station_day_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    """Closed station-day windows emitted by the watermarked stream."""
    out = run_dir(spark, "station_windows")
    S.write_station_day_windows(terminal_stream(spark, base), f"{out}/windows", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/windows")
