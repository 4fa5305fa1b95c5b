"""Landed files: raw CSV feeds, the play-mode rule document, and selection of
files by modification time.

File selection uses the file source's own metadata column
(``_metadata.file_modification_time``) plus the ``modifiedAfter`` /
``modifiedBefore`` listing filters, so files outside the window are not opened.
Several landing folders are read as one source.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.schemas import BJ_FEED

NULL_TEXT = "null"

PLAY_MODE_DOCUMENT = T.StructType([T.StructField("data", T.ArrayType(T.StructType([
    T.StructField("_c0", T.LongType()), T.StructField("cp_play_mode", T.StringType())])))])


def _csv_reader(spark: SparkSession, schema: T.StructType, header: bool = False):
    return (spark.read.schema(schema).option("header", header).option("nullValue", NULL_TEXT)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE"))


def read_ticket_csv(spark: SparkSession, path, header: bool = False,
                    schema: T.StructType = BJ_FEED) -> DataFrame:
    """Raw comma-separated tickets with the feed's declared schema; the text ``null`` is absent."""
    return _csv_reader(spark, schema, header).csv(path)


def read_play_mode_rules(spark: SparkSession, path: str) -> DataFrame:
    """Flatten ``{"data": [{_c0, cp_play_mode}, …]}`` to one row per rule, keeping array order."""
    doc = spark.read.schema(PLAY_MODE_DOCUMENT).option("multiLine", True).json(path)
    return doc.select(F.posexplode("data").alias("pos", "r")).select(
        F.col("pos").cast("int"), F.col("r._c0").alias("_c0"), F.col("r.cp_play_mode").alias("cp_play_mode"))


def _with_mtime(df: DataFrame) -> DataFrame:
    return df.withColumn("_mtime", F.col("_metadata.file_modification_time")) \
             .withColumn("_file", F.col("_metadata.file_path"))


def _day_bounds(day: str):
    d = _dt.date.fromisoformat(day)
    lo = _dt.datetime.combine(d, _dt.time()) - _dt.timedelta(seconds=1)
    hi = _dt.datetime.combine(d + _dt.timedelta(days=1), _dt.time())
    return lo.strftime("%Y-%m-%dT%H:%M:%S"), hi.strftime("%Y-%m-%dT%H:%M:%S")


def read_files_for_day(spark: SparkSession, dirs, schema: T.StructType, day: str | None = None) -> DataFrame:
    """Rows of the files, across ``dirs``, modified on calendar ``day`` (session time zone).

    A missing day means today. The listing filters prune files before reading,
    and the metadata predicate makes the day boundary exact.
    """
    day = day or _dt.date.today().isoformat()
    after, before = _day_bounds(day)
    df = (_csv_reader(spark, schema).option("modifiedAfter", after).option("modifiedBefore", before)
          .csv(list(dirs) if not isinstance(dirs, str) else dirs))
    df = _with_mtime(df)
    return df.where(F.to_date("_mtime") == F.lit(day).cast("date"))


def read_recent_files(spark: SparkSession, dirs, schema: T.StructType, now: str, minutes: int = 5) -> DataFrame:
    """Rows of files whose whole-minute offset from ``now`` is in (-minutes, 0].

    Truncation toward zero makes that ``now - minutes < mtime < now + 1 minute``.
    """
    t = _dt.datetime.fromisoformat(now)
    after = (t - _dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S")
    before = (t + _dt.timedelta(minutes=1)).strftime("%Y-%m-%dT%H:%M:%S")
    df = (_csv_reader(spark, schema).option("modifiedAfter", after).option("modifiedBefore", before)
          .csv(list(dirs) if not isinstance(dirs, str) else dirs))
    df = _with_mtime(df)
    offset = F.timestamp_diff("MINUTE", F.lit(now).cast("timestamp"), F.col("_mtime"))
    return df.where((offset > -minutes) & (offset <= 0))


def file_manifest(spark: SparkSession, dirs) -> DataFrame:
    """Path, file name, size and modification time of every landed file, without opening them."""
    df = spark.read.format("binaryFile").load(list(dirs) if not isinstance(dirs, str) else dirs)
    return df.select(F.element_at(F.split("path", "/"), -1).alias("name"), "path",
                     F.col("length").cast("long").alias("length"),
                     F.col("modificationTime").alias("modification_time"))


def read_jdbc_query(spark: SparkSession, url: str, sql: str, **options) -> DataFrame:
    """Run ``sql`` in a remote database and return its result set.

    For a parallel read of a large table pass ``dbtable`` with
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    in ``options`` instead of a query. Connection settings are always
    arguments, never stored in code.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if "dbtable" not in options:
        reader = reader.option("query", sql)
    return reader.options(**options).load()
