"""Table sinks: partition overwrites, appends, compacted writes and CSV exports.

Targets are Parquet folders given as arguments. Partition keys are always
written by name; writes go through Spark's committer, so a lost executor's
task is retried without leaving partial files in the target.
"""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.sources.tables import has_files


def _partition_path(target: str, parts: dict) -> str:
    return target.rstrip("/") + "".join(f"/{k}={v}" for k, v in parts.items())


def overwrite_static_partition(df: DataFrame, target: str, **parts) -> str:
    """Replace the one partition named by ``parts`` as a whole; empty input empties it.

    Only that partition's folder, which is returned, is rewritten, so every
    other partition of the table is untouched. Columns named like a partition
    key are left out of the files.
    """
    df = df.drop(*parts)
    path = _partition_path(target, parts)
    df.write.mode("overwrite").parquet(path)
    return path


TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _megabytes(size: str) -> float:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024.0 ** (" kmgtp".index(unit or " ") - 2)


@contextmanager
def small_tasks(spark: SparkSession, most_mb: int | None):
    """Within it, adaptive execution gives a task at most about ``most_mb`` MB of shuffled data (None: as set)."""
    before = spark.conf.get(TASK_SIZE)
    if most_mb and _megabytes(before) > most_mb:
        spark.conf.set(TASK_SIZE, f"{most_mb}m")
    try:
        yield
    finally:
        spark.conf.set(TASK_SIZE, before)


def overwrite_days(df: DataFrame, target: str, day: str, loaded: DataFrame, task_mb: int | None = None) -> None:
    """Replace the partition of every day in ``loaded``, with no rows where ``df`` has none.

    ``day`` is the partition column in both frames. Only days that held rows and
    get none are emptied one by one; they, a short list, pass through the driver.
    A writing task sorts its rows; name a small ``task_mb`` for rows that are much
    larger in memory than in a shuffle.
    """
    before = stored_days(df.sparkSession, target, day)
    with small_tasks(df.sparkSession, task_mb):
        overwrite_dynamic_partitions(df, target, by=(day,))
    if before:
        left = loaded.where(F.col(day).isin(*before)).select(day).distinct()
        for row in left.join(df.select(day).distinct(), day, "left_anti").collect():
            overwrite_static_partition(df.where(F.lit(False)), target, **{day: row[0]})


def stored_days(spark: SparkSession, target: str, day: str) -> list[str]:
    """The days, partitions of ``target``, that hold rows; none when nothing is stored yet."""
    if not has_files(spark, target):
        return []
    return [r[0] for r in spark.read.parquet(target).select(F.col(day).cast("string")).distinct().collect() if r[0] is not None]


def overwrite_dynamic_partitions(df: DataFrame, target: str, by, **static) -> None:
    """Replace only the partitions that receive rows; keys come from the data,
    optionally fixed by ``static`` values.

    A rebalance on the partition keys (split and merged by adaptive execution)
    keeps few files per partition without sending a hot partition to one task.
    """
    for k, v in static.items():
        df = df.withColumn(k, F.lit(v))
    by = list(static.keys()) + [c for c in by if c not in static]
    (df.hint("rebalance", *by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(target))


OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def overwrite_table_partitions(df: DataFrame, table: str, by, within) -> None:
    """Replace partitions of a catalog table, which is created if it is not there yet.

    ``within`` is a partition column of text and the values loaded (None for
    those that ``df`` has). Every partition under these values is replaced, also
    one for which ``df`` has no rows. The partition columns come last in ``df``.
    """
    spark, (column, values) = df.sparkSession, within
    stale = []
    if spark.catalog.tableExists(table):
        stored = spark.table(table).select(*by).distinct()
        loaded = df.select(column).distinct() if values is None else \
            spark.createDataFrame([(v,) for v in values], f"{column} string")
        # Names of partitions, of the loaded values only.
        stale = stored.join(loaded, column, "left_semi").join(df.select(*by).distinct(), list(by), "left_anti").collect()
    else:
        df.limit(0).write.partitionBy(*by).format("parquet").saveAsTable(table)
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        df.hint("rebalance", *by).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)
    nothing = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name not in by]))
    for row in stale:
        part = ", ".join(f"`{c}` = {_sql_text(row[c])}" for c in by)
        spark.sql(f"INSERT OVERWRITE {table} PARTITION ({part}) SELECT * FROM {{nothing}}", nothing=nothing)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Make the catalog table ``table`` with one sorted file for each bucket of ``key``; returns it.

    Two tables with as many buckets join on their keys without a shuffle. A key
    with very many rows makes its bucket large, so choose many buckets.
    """
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    return df.sparkSession.table(table)


def _sql_text(value: str) -> str:
    """A text as an SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def append_rows(df: DataFrame, target: str, by=None) -> None:
    """Append to a table; stored rows are never rewritten.

    With partition keys, a rebalance on them (split and merged by adaptive
    execution) gives each partition few new files instead of one per task.
    """
    if not by:
        df.write.mode("append").parquet(target)
        return
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(target)


def write_compacted(df: DataFrame, target: str, files: int, by) -> None:
    """Write with at most ``files`` data files in each partition.

    Rows go to one of ``files`` buckets by a hash of their columns other than maps
    (the same bucket on a retry), and the shuffle places each (partition, bucket)
    in one task, which writes one file into that partition.
    """
    plain = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]
    bucket = F.pmod(F.xxhash64(*plain), F.lit(files))
    (df.repartition(*[F.col(c) for c in by], bucket).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(target))


def _flatten_nested(df: DataFrame) -> DataFrame:
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested)
                       else F.col(f.name) for f in df.schema.fields])


# Written and read with these, texts come back as they were, with quotes,
# backslashes and line breaks. NULL is \\N, which no text should be; '' is a quoted field.
CSV_TEXT_OPTIONS = {"header": "false", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"',
                    "nullValue": "\\N", "lineSep": "\n"}


def write_single_csv(df: DataFrame, out: str, encoding: str = "UTF-8", sort_keys=None,
                     null: str = CSV_TEXT_OPTIONS["nullValue"]) -> None:
    """Overwrite ``out`` with exactly one headerless CSV part.

    The query runs in parallel; only the final write is one task. Nested
    values become JSON text and spaces inside values are kept.
    """
    df = _flatten_nested(df).repartition(1)
    if sort_keys:
        df = df.sortWithinPartitions(*sort_keys)
    df.write.mode("overwrite").options(**CSV_TEXT_OPTIONS | {"nullValue": null, "encoding": encoding}).csv(out)


def export_query_csv(spark: SparkSession, sql_path: str, out: str) -> DataFrame:
    """Run the SQL in a UTF-8 text file over registered tables and export its rows
    to ``out`` as one headerless CSV part; returns the query's DataFrame."""
    text = spark.read.text(sql_path, wholetext=True).first()[0]
    result = spark.sql(text)
    write_single_csv(result, out)
    return result


def write_report_csv(df: DataFrame, out: str, sort_keys, encoding: str = "GBK") -> None:
    """One headerless CSV file in a legacy Java charset such as GBK, sorted by ``sort_keys``."""
    spark = df.sparkSession
    key = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        write_single_csv(df, out, encoding=encoding, sort_keys=sort_keys, null="")
    finally:
        spark.conf.set(key, before)


def query_views(spark: SparkSession, sql: str, views: dict, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over DataFrames bound under ``{name}`` placeholders.

    Values travel as bound ``:name`` parameters, never spliced into the text,
    and the frames are scoped to this one query, so their names cannot collide
    with tables of the session.
    """
    return spark.sql(sql, args=args or {}, **views)
