"""Late cancellations of stored tickets, and differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.operators import conform as K
from drawmart.operators.joins import bounded_broadcast

WITHDRAWN = T.StructType([T.StructField(c, T.StringType()) for c in ("serial", "cwl_id", "order_datetime", "etl_date")])


def withdrawn_tickets(raw: DataFrame) -> DataFrame:
    """Serial, game and sale time of every terminal ticket with a cancelled sending, by load day.

    A serial alone does not identify a ticket. Sendings that were rejected or
    play no draw withdraw their ticket just as well.
    """
    return (raw.where("iscancel = 1")
            .select(F.col("trasn").alias("serial"), K.game_of_product(F.col("traprod")).alias("cwl_id"),
                    F.col("tratime").alias("order_datetime"), "etl_date").distinct())


def mark_withdrawn(d2: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """D2 rows with status ``1`` where their ticket is among ``withdrawn``, else with their ``old_status``.

    ``_was`` holds the status found.
    """
    keys = ("serial", "cwl_id", "order_datetime")
    known = withdrawn.select(*[F.col(k).alias(f"_{k}") for k in keys], F.lit(True).alias("_gone")).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    status = F.when(F.col("_gone"), F.lit("1")).otherwise(F.col("old_status"))
    return (d2.join(bounded_broadcast(known), same, "left").withColumns({"_was": F.col("status"), "status": status})
            .select(*d2.columns, "_was"))
