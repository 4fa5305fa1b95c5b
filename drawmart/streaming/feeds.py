"""Structured Streaming jobs over the raw ticket feeds.

Every job reads a file source with a declared schema, keeps its progress in a
checkpoint folder and writes through a sink that is exactly-once on replay:
the file sink's own commit log, or a ``foreachBatch`` write that replaces
whole outputs or leaves out what is stored already. Run with ``trigger(availableNow=True)``, a job processes every
file not yet seen and stops; a later run on the same checkpoint resumes from
there, so a stop between runs neither loses nor repeats rows.

The D2 job finds repeats of earlier batches in its own tables and keeps no state.
The issue totals keep one state entry per distinct row (a 32-character key, not
the row). At cluster scale that state belongs
in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` =
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``),
which keeps it on local disk and snapshots it to the checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from drawmart.functions import betrules as R
from drawmart.functions import columns as C
from drawmart.operators import conform as K
from drawmart.sources import sinks
from drawmart.sources.tables import has_files

FINGERPRINT = "_fingerprint"

# Longer than the time since 1970, so no file's age exceeds it.
MAX_FILE_AGE = "40000d"


def read_feed_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A file source over ``path`` (a folder or a glob) with a declared schema.

    No file is too old to be read, whatever its modification time: the file
    source would otherwise skip files a week older than the newest.
    ``max_files_per_trigger`` bounds each micro-batch; CSV options such as
    ``nullValue`` pass through ``options``.
    """
    reader = (spark.readStream.schema(schema).format(fmt).option("maxFileAge", MAX_FILE_AGE)
              .options(**options))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def exact_row_key(cols) -> Column:
    """MD5 of the row as JSON: equal exactly when the rows are equal.

    Unlike the printed ``raw_hash``, the JSON form tells a NULL from the text
    ``null`` and cannot run two values together, so distinct rows never share
    a key (short of an MD5 collision).
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))


def drop_repeat_rows(stream: DataFrame) -> DataFrame:
    """Keep the first copy of each exact row, across all micro-batches.

    The state key is :func:`exact_row_key`, so the state holds one short key
    per distinct row and a row's copies hash to the same state partition
    wherever they arrive.
    """
    cols = list(stream.columns)
    return (stream.withColumn(FINGERPRINT, exact_row_key(cols))
            .dropDuplicates([FINGERPRINT]).drop(FINGERPRINT))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _file_sink(df: DataFrame, path: str, checkpoint: str, by=None, name: str | None = None):
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True))
    if by:
        w = w.partitionBy(*by)
    if name:
        w = w.queryName(name)
    return w.start()


# ------------------------------------------------------------- issue totals --


def issue_totals_3d(stream: DataFrame) -> DataFrame:
    """Running per-issue totals of valid 3D tickets, bet lines and sales.

    Only 3D rows enter the de-duplication state. The aggregate's state is one
    row per issue; partial aggregation runs before its shuffle.
    """
    rows = drop_repeat_rows(K.filter_game(stream, "pck3"))
    d2 = K.beijing_d2(K.beijing_priced(rows, dedupe=False), keep_lines=True)
    return (d2.where((F.col("cwl_id") == R.THREE_D) & (F.col("status") == "0"))
            .groupBy("valid_issue")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.sum(F.size("bets")).cast("long").alias("bet_lines"),
                 F.sum("total_cost").cast("long").alias("sales")))


def keep_issue_totals(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Maintain ``target`` as the current per-issue totals and return the finished query.

    The aggregate runs in complete mode, and each micro-batch replaces the
    whole (small, one row per issue) totals table, so replaying a batch after
    a restart writes the same table again.
    """
    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (issue_totals_3d(stream).writeStream.outputMode("complete")
             .foreachBatch(replace_totals).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return run_available(query)


# ------------------------------------------------------------------ D2 stream --


STREAM_D2_PARTITIONS = ("dt",)


def beijing_d2_stream(stream: DataFrame, target: str, quarantine: str, checkpoint: str) -> T.StructType:
    """Conform the terminal feed into D2 as files arrive; returns the D2 row schema.

    Each micro-batch is read once and appends accepted draw rows to ``target``
    and rejected tickets to ``quarantine``, both by load day and with the
    :func:`exact_row_key` of their raw row as ``_fingerprint``. A row whose key
    one of its own load day's stored rows has is a repeat, whichever batch it
    came in. So no state grows with the rows ever seen, and a batch that is
    replayed after a failure adds only what it had not stored yet: a ticket's
    draws lie in one file, which is there as a whole or not at all.

    D2 is partitioned by load day only (game and issue stay columns), since a
    batch mostly carries the current load day and finer folders would multiply
    small files; :func:`compact_days` merges them.
    """
    raw_columns = stream.columns
    keyed = stream.withColumn(FINGERPRINT, exact_row_key(raw_columns))
    # The plan's rows have these columns, so every table can be read before it holds any.
    shape = K.beijing_priced(stream.sparkSession.createDataFrame([], keyed.schema), hash_columns=raw_columns, dedupe=False)
    tables = ((target, "dt", _d2_with_key(shape).schema), (quarantine, "etl_date", K.beijing_rejects(shape).schema))

    def append_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Rows with one key are equal, so whole rows can be compared, which needs no sort.
        rows = batch.repartition(FINGERPRINT).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [r[0] for r in rows.select("etl_date").distinct().collect()]  # those of one batch
            stored = reduce(DataFrame.union, [_stored_keys(spark, path, schema, day, days) for path, day, schema in tables])
            unseen = without_stored(rows, stored)
            # Few files for each day. No shuffle from here to the files: it could part a ticket's draws.
            # Not kept between the two writes: finding the few rejected tickets prices next to no board.
            new = K.beijing_priced(unseen.hint("rebalance", "etl_date"), hash_columns=raw_columns, dedupe=False)
            for (path, day, _), out in zip(tables, (_d2_with_key(new), K.beijing_rejects(new))):
                out.write.mode("append").partitionBy(day).parquet(path)
        finally:
            rows.unpersist()

    run_available(keyed.writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    return T.StructType([f for f in tables[0][2] if f.name != FINGERPRINT])


def _d2_with_key(priced: DataFrame) -> DataFrame:
    return K.beijing_d2(priced, keep=(FINGERPRINT,))


def without_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose key is not among the stored ones; the short keys are hashed, so the wide rows need no sort."""
    return rows.join(stored.hint("shuffle_hash"), FINGERPRINT, "left_anti")


def _stored_keys(spark: SparkSession, path: str, schema: T.StructType, day: str, days: list) -> DataFrame:
    """Keys of the raw rows that a table holds for some load days (None for rows without one)."""
    if not has_files(spark, path):
        return spark.createDataFrame([], f"{FINGERPRINT} string")
    here = F.col(day).isin(*[d for d in days if d is not None])
    return (spark.read.schema(schema).parquet(path).where(here | F.col(day).isNull() if None in days else here)
            .select(FINGERPRINT))


def compact_days(spark: SparkSession, target: str, files: int, days=None) -> list[str]:
    """Merge the files of a day-partitioned table so that no load day has more than ``files``.

    Only days with more are rewritten (of ``days``, by default all), each as a
    whole with the same rows; returns them. Run it between runs of the stream
    that fills the table: rows appended while a day is rewritten would be lost.
    """
    table = spark.read.parquet(target).withColumn("dt", F.col("dt").cast("string"))
    if days is not None:
        table = table.where(F.col("dt").isin(*days))
    many = (table.select("dt", F.input_file_name().alias("file")).groupBy("dt")
            .agg(F.count_distinct("file").alias("n")).where(F.col("n") > files).select("dt").collect())
    many = sorted(r.dt for r in many)  # names of folders
    if many:
        sinks.write_compacted(table.where(F.col("dt").isin(*many)), target, files, by=("dt",))
    return many


# ------------------------------------------------------------ late row split --


def with_lateness(stream: DataFrame, allowed_days: int = 1) -> DataFrame:
    """``days_late`` = load day − sale day, and ``late`` when it exceeds ``allowed_days``."""
    days_late = F.datediff(C.parse_day("etl_date"), C.parse_day("tratime"))
    return stream.withColumn("days_late", days_late.cast("int")) \
        .withColumn("late", F.coalesce(F.col("days_late") > allowed_days, F.lit(False)))


def split_late_rows(stream: DataFrame, on_time: str, late: str, checkpoint: str,
                    allowed_days: int = 1):
    """Route every raw row, repeats kept, to the D1 table ``on_time`` or the ``late`` table.

    Stateless: two file sinks over one source, each with its own checkpoint.
    Rows whose delay cannot be computed count as on time.
    """
    rows = with_lateness(stream, allowed_days)
    q_on = run_available(_file_sink(rows.where(~F.col("late")), on_time, f"{checkpoint}/on_time"))
    q_late = run_available(_file_sink(rows.where(F.col("late")), late, f"{checkpoint}/late"))
    return q_on, q_late


# ------------------------------------------------------ station day windows --


def station_day_windows(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Valid accepted tickets and whole stake per station and sale-day window.

    The sale time is the event time. The watermark trails the latest sale time
    by ``delay``; a row older than the watermark is dropped, repeats within it
    are removed with state that the watermark also evicts, and each day window
    is emitted once, when the watermark passes its end.
    """
    timed = stream.withColumn("sale_ts", F.try_to_timestamp(F.col("tratime"), F.lit("yyyy-MM-dd HH:mm:ss")))
    timed = timed.where(F.col("sale_ts").isNotNull()).withWatermark("sale_ts", delay)
    cols = list(timed.columns)
    unique = (timed.withColumn(FINGERPRINT, exact_row_key(cols))
              .dropDuplicatesWithinWatermark([FINGERPRINT]).drop(FINGERPRINT))
    priced = K.beijing_priced(unique, dedupe=False, hash_columns=[c for c in cols if c != "sale_ts"])
    valid = priced.where(F.col("reject_reason").isNull()
                         & (F.coalesce(F.col("iscancel"), F.lit(0)) == 0))
    return (valid.groupBy(F.window("sale_ts", "1 day").alias("day"),
                          K.migrate_station_id(F.col("traagt")).alias("station_id"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.sum(C.whole_amount(F.col("traamt"))).cast("long").alias("sales"))
            .select("station_id", F.col("day.start").alias("window_start"),
                    F.col("day.end").alias("window_end"), "tickets", "sales"))


def write_station_day_windows(stream: DataFrame, target: str, checkpoint: str,
                              delay: str = "1 day") -> StreamingQuery:
    """Append each closed station-day window to ``target`` (file sink, append mode)."""
    return run_available(_file_sink(station_day_windows(stream, delay), target, checkpoint))


# ------------------------------------------------------------------ ingest --


def ingest_landed_files(spark: SparkSession, landing: str, schema: T.StructType, target: str,
                        checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load every landed CSV file not yet loaded into the raw table ``target``, then stop.

    One incremental file reader per landing folder, with the feed's declared
    schema and the text ``null`` read as absent. The file source records each
    file it has taken in the checkpoint, and the file sink commits each batch
    once, so every file is loaded exactly once across stops and restarts.
    """
    rows = read_feed_stream(spark, landing, schema, fmt="csv",
                            max_files_per_trigger=max_files_per_trigger,
                            header="false", nullValue="null",
                            ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    return run_available(_file_sink(rows, target, checkpoint))
