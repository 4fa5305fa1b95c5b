"""Jobs over landed raw files: day and look-back selection, the file manifest,
incremental ingest, the CSV conformance run and SQL exports.

Every function takes folders and parameters as arguments; none names a
landing location of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.plans.d2_jobs import beijing_tickets_to_d2_job
from drawmart.schemas import BJ_FEED
from drawmart.sources import files, sinks
from drawmart.streaming import feeds as S

BJ_CSV_D2_COLUMNS = ("raw_hash", "serial", "cwl_id", "station_id", "valid_issue", "order_num",
                     "total_cost", "status", "play_type_map", "total_num_map", "dt")


def landed_rows_for_day(spark: SparkSession, feeds: dict, day: str) -> DataFrame:
    """Rows of the files modified on ``day``, from several landing folders.

    ``feeds`` maps a feed name to ``(folder, schema, id column)``; the result
    has ``feed``, ``id`` and ``etl_date``, repeats kept.
    """
    out = None
    for feed, (folder, schema, id_col) in feeds.items():
        rows = files.read_files_for_day(spark, folder, schema, day).select(
            F.lit(feed).alias("feed"), F.col(id_col).alias("id"), "etl_date")
        out = rows if out is None else out.unionByName(rows)
    return out


def recent_landed_rows(spark: SparkSession, folder, schema: T.StructType, now: str,
                       minutes: int = 5) -> DataFrame:
    """Rows of the files in the look-back window before ``now``, repeats kept."""
    return files.read_recent_files(spark, folder, schema, now, minutes)


def landed_file_manifest(spark: SparkSession, folders) -> DataFrame:
    """Name, full path, stored size and modification time of every landed file."""
    return files.file_manifest(spark, folders).select("name", "path", "length", "modification_time")


def ingest_feeds(spark: SparkSession, feeds: dict, checkpoint_root: str) -> None:
    """Run the incremental loader of every feed once, each with its own checkpoint.

    ``feeds`` maps a feed name to ``(landing folder, schema, raw table folder)``.
    Each run loads the files landed since the previous run and stops.
    """
    for feed, (landing, schema, target) in feeds.items():
        S.ingest_landed_files(spark, landing, schema, target, f"{checkpoint_root}/{feed}")


def beijing_csv_to_d2(spark: SparkSession, csv_folder, target: str, quarantine: str,
                      dt: str) -> DataFrame:
    """Conform raw terminal CSV files (34 columns, no load day) into D2 under load day ``dt``.

    The files are read with the feed's declared schema, the text ``null`` as
    absent; repeats and ``raw_hash`` are judged on the 34 values. Returns the
    stored D2 rows.
    """
    raw = files.read_ticket_csv(spark, csv_folder, schema=BJ_FEED)
    d2 = beijing_tickets_to_d2_job(raw, target, quarantine, dt=dt)
    return spark.read.schema(d2.schema).parquet(target).select(*BJ_CSV_D2_COLUMNS)


def export_sql_file(spark: SparkSession, sql_path: str, out: str) -> DataFrame:
    """Run the SQL file over the session's registered tables, replace ``out`` with
    one headerless CSV part, and return that part read back with the query's schema."""
    result = sinks.export_query_csv(spark, sql_path, out)
    return spark.read.schema(result.schema).options(**sinks.CSV_TEXT_OPTIONS).csv(out)


def play_mode_rules(spark: SparkSession, path: str) -> DataFrame:
    """The play-mode rule document flattened to ``pos, _c0, cp_play_mode`` rows."""
    return files.read_play_mode_rules(spark, path)

