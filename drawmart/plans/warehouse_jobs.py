"""The nightly load: a day's raw tickets through D2 into the sales fact, every row accounted for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.functions import betrules as R
from drawmart.operators import bets as B
from drawmart.operators import conform as K
from drawmart.plans import fact_jobs
from drawmart.session import run_dir
from drawmart.sources import sinks
from drawmart.sources.tables import read_table

FEEDS = ("bj", "fj", "yn")
MEASURES = ("raw_rows", "repeats", "rejected", "no_draw", "d2_rows", "fact_lines", "tickets", "d2_sales", "fact_sales")


def _conformed(feed: str, priced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """D2 rows and rejected tickets of a priced feed, both with their load day as ``etl_date``."""
    if feed == "bj":
        return K.beijing_d2(priced).withColumnRenamed("dt", "etl_date"), K.beijing_rejects(priced)
    if feed == "fj":
        return K.fujian_d2(priced), K.fujian_rejects(priced)
    return K.yunnan_d2(priced), priced.where(F.lit(False)).drop("bets")


def _fact(feed: str, d2: DataFrame) -> DataFrame:
    lines = B.maps_to_bets(d2)
    if feed == "bj":
        return fact_jobs.beijing_fact_from_d2(lines, keep=("etl_date", "cwl_id"))
    return fact_jobs.province_fact_from_d2(lines)


def _priced(feed: str, raw: DataFrame) -> DataFrame:
    return {"bj": K.beijing_priced, "fj": K.fujian_priced, "yn": K.yunnan_priced}[feed](raw)


def load_days_job(feed: str, raw: DataFrame, warehouse: str, days=None) -> DataFrame:
    """Load some days of one feed (``bj``, ``fj`` or ``yn``); returns the account of their rows.

    ``raw`` holds raw rows by ``etl_date``; ``days`` names those to load, by
    default every day present. Under ``warehouse/<feed>`` the tables ``d2``,
    ``fact`` and ``rejects`` are partitioned by load day, and each loaded day is
    replaced in all three, also when nothing is left of it. So loading a day
    again changes nothing, and a day named without raw rows becomes empty.

    The fact is built from D2 as stored, and the account counts what the three
    tables hold after the load. It has a row for each load day and game with raw
    rows: ``raw_rows``; ``repeats`` dropped; ``rejected`` tickets; ``no_draw``,
    accepted tickets that play no draw; ``d2_rows``; ``fact_lines``;
    ``tickets`` and ``fact_sales`` of the fact; and ``d2_sales``, the stake of
    the D2 rows that the fact counts.
    """
    spark, out = raw.sparkSession, f"{warehouse.rstrip('/')}/{feed}"
    if days is None:
        loaded = raw.select("etl_date").distinct()
    else:
        loaded = spark.createDataFrame([(d,) for d in days], "etl_date string")
        raw = raw.where(F.col("etl_date").isin(*days))
    priced = _priced(feed, raw)
    if feed == "bj":
        # Repeats are dropped once, so the rows are kept in the shared folder. The vendor feeds keep
        # theirs: D2 is written as it is priced, and finding the rejected tickets prices next to no board.
        step = run_dir(spark, f"priced_{feed}")
        priced.write.parquet(step)
        priced = spark.read.schema(priced.schema).parquet(step)
    tables = {}
    tables["d2"], tables["rejects"] = _conformed(feed, priced)

    def replaced(name: str) -> DataFrame:
        sinks.overwrite_days(tables[name], f"{out}/{name}", "etl_date", loaded)
        rows = spark.read.schema(tables[name].schema).parquet(f"{out}/{name}")
        return rows if days is None else rows.where(F.col("etl_date").isin(*days))

    d2, rejects = replaced("d2"), replaced("rejects")
    tables["fact"] = _fact(feed, d2)
    return _account(feed, raw, priced, d2, rejects, replaced("fact"))


def _account(feed: str, raw: DataFrame, priced: DataFrame, d2: DataFrame, rejects: DataFrame,
             fact: DataFrame) -> DataFrame:
    rows, game = F.count(F.lit(1)), F.col("cwl_id")
    counted = F.col("status").isin(*(K.VALID_TERMINAL if feed == "bj" else K.VALID_PROVINCIAL))
    parts = [_counts(rejects, game, rejected=rows),
             _counts(d2, game, d2_rows=rows, d2_sales=F.sum(F.when(counted, F.col("total_cost")))),
             _counts(fact, game, fact_lines=rows, tickets=F.sum("cs_ticket_mark"), fact_sales=F.sum("cs_ticket_price"))]
    if feed == "bj":
        idle = (game == R.THREE_D) & (F.coalesce(F.col("draws"), F.lit(0)) <= 0) & F.col("reject_reason").isNull()
        parts.append(_counts(priced, game, repeats=-rows, no_draw=F.count_if(idle)))
        parts.append(_counts(raw, K.game_of_product(F.col("traprod")), raw_rows=rows, repeats=rows))
    else:
        parts.append(_counts(raw, game, raw_rows=rows))
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    for name in set(MEASURES) - set(whole.columns):
        whole = whole.withColumn(name, F.lit(0))
    return (whole.groupBy("etl_date", "cwl_id")
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in MEASURES]).where("raw_rows > 0")
            .select(F.lit(feed).alias("feed"), "etl_date", "cwl_id", *MEASURES))


def _counts(df: DataFrame, game: Column, **measures: Column) -> DataFrame:
    return df.groupBy("etl_date", game.alias("cwl_id")).agg(*[m.alias(name) for name, m in measures.items()])


def daily_warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    """Every load day of the three feeds through D2 into the fact: the account by feed, day and game."""
    warehouse = run_dir(spark, "warehouse")
    accounts = [load_days_job(feed, read_table(spark, base, f"{feed}_tickets"), warehouse) for feed in FEEDS]
    return reduce(DataFrame.unionByName, accounts)
