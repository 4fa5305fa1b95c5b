"""Corrections of stored tickets, and the check of what a rewrite changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.operators import corrections as X
from drawmart.plans import tickets as TK
from drawmart.session import run_dir
from drawmart.sources import sinks
from drawmart.sources.tables import read_table


def apply_late_cancellations_job(raw: DataFrame, target: str, schema, withdrawn: str, by=("dt",)) -> list[str]:
    """Carry the cancellations among newly loaded raw rows into stored terminal D2.

    ``target`` is the D2 table with ``schema``, partitioned by ``by`` (load day
    first). Cancelled tickets are kept in the table ``withdrawn`` by load day, so
    one whose sale loads only later is found by the run after that load. Only
    partitions that hold a ticket to correct are rewritten, and the column
    ``old_status`` keeps what they said before; all other files stay as they
    are. A second run finds nothing to correct. Returns the rewritten load days.
    """
    spark = raw.sparkSession
    sinks.overwrite_days(X.withdrawn_tickets(raw), withdrawn, "etl_date", raw)
    known = spark.read.schema(X.WITHDRAWN).parquet(withdrawn)
    stored = read_corrected(spark, target, schema)
    wrong = X.mark_withdrawn(stored, known).where("NOT status <=> _was").select(*by).distinct().collect()
    days = sorted({r.dt for r in wrong})
    if days:
        parts = F.broadcast(spark.createDataFrame(wrong, ", ".join(f"_{c} string" for c in by)))  # names of folders
        rows = (stored.where(F.col("dt").isin(*days))
                .join(parts, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], "left_semi"))
        sinks.overwrite_dynamic_partitions(X.mark_withdrawn(rows, known).drop("_was"), target, by=by)
    return days


def read_corrected(spark: SparkSession, target: str, schema) -> DataFrame:
    """Stored D2 with ``old_status``, which for tickets never corrected is their status."""
    wide = schema if "old_status" in schema.names else schema.add("old_status", "string")
    return (spark.read.schema(wide).parquet(target)
            .withColumn("old_status", F.coalesce("old_status", "status")))


def apply_late_cancellations(spark: SparkSession, base: str) -> DataFrame:
    """Terminal D2 by load day after cancellations of any load day reached their tickets."""
    d2, out = TK.beijing_d2(spark, base), run_dir(spark, "cancellations")
    sinks.overwrite_dynamic_partitions(d2, f"{out}/d2", by=("dt",))
    apply_late_cancellations_job(read_table(spark, base, "bj_tickets"), f"{out}/d2", d2.schema, f"{out}/withdrawn")
    return read_corrected(spark, f"{out}/d2", d2.schema).select(
        "raw_hash", "serial", "cwl_id", "valid_issue", "order_datetime", "total_cost", "old_status", "status", "dt")
