"""Scratch-card pack jobs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.operators import instant as I
from drawmart.session import run_dir
from drawmart.sources import sinks
from drawmart.sources.tables import read_table


# The tickets of a pack differ in their number only, so they are far smaller in a shuffle than in memory.
PACK_TASK_MB = 8


def enriched_packs(spark: SparkSession, base: str) -> DataFrame:
    return I.enrich_packs(read_table(spark, base, "pack_sales"), read_table(spark, base, "instant_catalog"),
                          read_table(spark, base, "instant_names"), read_table(spark, base, "pack_sizes"))


def instant_d2(spark: SparkSession, base: str) -> DataFrame:
    return I.explode_packs(enriched_packs(spark, base))


def instant_packs_to_d2_job(packs_d2: DataFrame, target: str, dt: str) -> None:
    """Replace the ``dt`` partition of the instant D2 table (empty input empties it)."""
    sinks.overwrite_static_partition(packs_d2, target, dt=dt)


def instant_packs_to_d2(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Instant D2 rows loaded under day ``dt``, by default the day of the latest delivery."""
    if dt is None:
        dt = read_table(spark, base, "pack_sales").agg(F.substring(F.max("tratime"), 1, 10)).first()[0]
    rows = instant_d2(spark, base)
    out = f"{run_dir(spark, 'instant_d2')}/d2"
    instant_packs_to_d2_job(rows, out, dt or "none")
    return spark.read.schema(rows.schema.add("dt", "string")).parquet(out).select(*I.INSTANT_D2_COLUMNS, "dt")


def instant_days_to_d2_job(packs_d2: DataFrame, target: str, days: DataFrame) -> None:
    """Replace the delivery days ``dt`` listed in ``days``; one without packs keeps no rows."""
    rows = packs_d2.withColumn("dt", F.substring("jkp_date", 1, 10))
    sinks.overwrite_days(rows, target, "dt", days, task_mb=PACK_TASK_MB)


def instant_d2_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Stored tickets and value per delivery day and outlet after every day was loaded twice."""
    rows = instant_d2(spark, base)
    days = read_table(spark, base, "pack_sales").select(F.substring("tratime", 1, 10).alias("dt"))
    out = f"{run_dir(spark, 'instant_by_day')}/d2"
    for _ in range(2):
        instant_days_to_d2_job(rows, out, days)
    stored = spark.read.schema(rows.schema.add("dt", "string")).parquet(out)
    return stored.groupBy("dt", "jkp_to_station").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("jkp_cost").cast("decimal(30,2)").alias("value"))


def overwrite_day_partition(spark: SparkSession, base: str) -> DataFrame:
    """Static partition overwrite by name: write 07-01, then 07-02, then an empty 07-01."""
    rows = instant_d2(spark, base)
    out = f"{run_dir(spark, 'instant_days')}/d2"
    instant_packs_to_d2_job(rows, out, "2026-07-01")
    instant_packs_to_d2_job(rows, out, "2026-07-02")
    instant_packs_to_d2_job(rows.where(F.lit(False)), out, "2026-07-01")
    stored = spark.read.schema(rows.schema.add("dt", "string")).parquet(out)
    return stored.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum("jkp_cost").cast("decimal(30,2)").alias("cost"))


def pack_amount_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return I.find_pack_amount_mismatches(enriched_packs(spark, base))


def instant_deliveries_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Scratch tickets, packs and face value delivered to each outlet."""
    rows = instant_d2(spark, base).withColumn("_pack", F.regexp_replace("jkp_code", "_[^_]*$", ""))
    return rows.groupBy("jkp_to_station").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("_pack").alias("packs"),
        F.sum("jkp_cost").cast("decimal(30,2)").alias("value"))


def instant_sales_by_product_month(spark: SparkSession, base: str) -> DataFrame:
    rows = instant_d2(spark, base).withColumn("month", F.substring("jkp_date", 1, 7))
    return rows.groupBy("jkp_game", "month").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("jkp_cost").cast("decimal(30,2)").alias("value"))


# Reference SQL (DuckDB) for the pack reports: the catalogue joins and the
# expansion into single tickets restated over the raw tables.
_INSTANT_ROWS_SQL = """
WITH game AS (
  SELECT c.traprod, c.startdate, c.enddate, n.gamename
  FROM instant_catalog c JOIN instant_names n ON c.traprod = n.traprod
), joined AS (
  SELECT p.*, g.startdate, g.enddate, g.gamename, s.piecesinunit, s.price AS pack_price
  FROM pack_sales p JOIN game g ON p.product = g.traprod JOIN pack_sizes s ON p.product = s.traprod
), tickets AS (
  SELECT joined.*, i FROM joined,
         LATERAL (SELECT unnest(range(1, coalesce(try_cast(piecesinunit AS INTEGER), 0) + 1)) AS i)
)
"""

INSTANT_DELIVERIES_BY_STATION_SQL = _INSTANT_ROWS_SQL + """
SELECT totraagt AS jkp_to_station, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(DISTINCT concat_ws('_', batchnumber, unit)) AS BIGINT) AS packs,
       CAST(sum(CAST(pack_price AS DECIMAL(20, 2))) AS DECIMAL(30, 2)) AS value
FROM tickets GROUP BY totraagt
"""

INSTANT_SALES_BY_PRODUCT_MONTH_SQL = _INSTANT_ROWS_SQL + """
SELECT gamenumber AS jkp_game, substr(tratime, 1, 7) AS month, CAST(count(*) AS BIGINT) AS tickets,
       CAST(sum(CAST(pack_price AS DECIMAL(20, 2))) AS DECIMAL(30, 2)) AS value
FROM tickets GROUP BY ALL
"""

PACK_AMOUNT_MISMATCHES_SQL = """
WITH game AS (
  SELECT c.traprod FROM instant_catalog c JOIN instant_names n ON c.traprod = n.traprod
)
SELECT p.batchnumber, p.unit, p.product, CAST(p.wageramt AS DECIMAL(20, 2)) AS wageramt,
       CAST(CAST(s.price AS DECIMAL(20, 2)) * CAST(s.piecesinunit AS DECIMAL(20, 0)) AS DECIMAL(20, 2)) AS expected
FROM pack_sales p JOIN game g ON p.product = g.traprod JOIN pack_sizes s ON p.product = s.traprod
WHERE CAST(p.wageramt AS DECIMAL(20, 2)) IS DISTINCT FROM
      CAST(CAST(s.price AS DECIMAL(20, 2)) * CAST(s.piecesinunit AS DECIMAL(20, 0)) AS DECIMAL(20, 2))
"""

INSTANT_PACKS_TO_D2_SQL = _INSTANT_ROWS_SQL + """
SELECT concat_ws('_', batchnumber, unit, CAST(i AS VARCHAR)) AS jkp_code, fromtype AS jkp_from_type,
       fromtratrm AS jkp_from_station, fromtratrm AS jkp_from_machine, totype AS jkp_to_type,
       totraagt AS jkp_to_station, totratrm AS jkp_to_machine, settletype AS jkp_sold_type,
       startdate AS jkp_start_date, enddate AS jkp_end_date, tratime AS jkp_date, batchnumber AS jkp_serial,
       gamenumber AS jkp_game, CAST(pack_price AS DECIMAL(20, 2)) AS jkp_cost,
       '""" + I.INSTANT_LABEL_PREFIX + """' || gamename AS jkp_label,
       (SELECT substr(max(tratime), 1, 10) FROM pack_sales) AS dt
FROM tickets
"""
