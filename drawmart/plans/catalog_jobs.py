"""One named warehouse table for the tickets of all games, loaded day by day."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.operators import conform as K
from drawmart.plans import instant_jobs
from drawmart.plans import tickets as TK
from drawmart.sources import sinks

INSTANT_GAME = "01000"
COLUMNS = ("province", "ticket", "station_id", "issue", "sold_at", "cost", "status", "dt", "cwl_id")
TABLE_PARTITIONS = ("dt", "cwl_id")


def all_tickets(spark: SparkSession, base: str) -> DataFrame:
    """D2 rows of the three feeds and scratch tickets in one layout, whatever their status.

    Draw tickets are filed under their load day, scratch tickets under their
    delivery day and the game ``01000``; those have no province, issue or status.
    """
    def draw(d2: DataFrame, province: str, ticket: str, day: str) -> DataFrame:
        return d2.select(F.lit(province).alias("province"), F.col(ticket).alias("ticket"), "station_id",
                         F.col("valid_issue").alias("issue"), F.col("order_datetime").alias("sold_at"),
                         F.col("total_cost").cast("decimal(20,2)").alias("cost"), "status", F.col(day).alias("dt"), "cwl_id")

    none = F.lit(None).cast("string")
    scratch = instant_jobs.instant_d2(spark, base).select(
        none.alias("province"), F.col("jkp_code").alias("ticket"), F.col("jkp_to_station").alias("station_id"),
        none.alias("issue"), F.col("jkp_date").alias("sold_at"), F.col("jkp_cost").alias("cost"), none.alias("status"),
        F.substring("jkp_date", 1, 10).alias("dt"), F.lit(INSTANT_GAME).alias("cwl_id"))
    return reduce(DataFrame.unionByName, [
        draw(TK.beijing_d2(spark, base, keep_lines=True), K.PROVINCE_BEIJING, "serial", "dt"),
        draw(TK.fujian_d2(spark, base, keep_lines=True), K.PROVINCE_FUJIAN, "ticket_id", "etl_date"),
        draw(TK.yunnan_d2(spark, base, keep_lines=True), K.PROVINCE_YUNNAN, "ticket_id", "etl_date"), scratch])


def load_catalog_days_job(tickets: DataFrame, table: str, days=None) -> None:
    """Replace load days of the catalog table ``table``, made at the first load.

    ``days`` names the days to load, by default every day in ``tickets``. The
    table is partitioned by load day and game, both text. Games that a reloaded
    day no longer has, and days named without tickets, keep no rows; other days
    stay as they were.
    """
    if days is not None:
        tickets = tickets.where(F.col("dt").isin(*days))
    sinks.overwrite_table_partitions(tickets.select(*COLUMNS), table, by=TABLE_PARTITIONS, within=("dt", days))


def catalog_day_load(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Tickets, sales and outlets per load day and game, read back from the named table."""
    table = table or f"tickets_{uuid.uuid4().hex[:12]}"
    load_catalog_days_job(all_tickets(spark, base), table)
    return spark.table(table).groupBy("dt", "cwl_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("cost").cast("decimal(30,2)").alias("sales"),
        F.count_distinct("station_id").alias("outlets"))
