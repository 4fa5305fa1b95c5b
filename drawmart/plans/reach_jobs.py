"""Outlet and stake figures for any period from summaries stored by load day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawmart.operators import reach
from drawmart.plans import tickets as TK
from drawmart.session import run_dir
from drawmart.sources import sinks


def summarize_days_job(sales: DataFrame, target: str) -> DataFrame:
    """Store the summaries of every load day in ``sales``; returns all that ``target`` holds.

    A day loaded again replaces its summaries, so it never counts twice.
    """
    summaries = reach.day_summaries(sales)
    sinks.overwrite_days(summaries, target, "etl_date", sales)
    return sales.sparkSession.read.schema(summaries.schema).parquet(target)


def station_reach_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Active outlets and typical ticket cost per month, year and province, from stored day summaries."""
    sales = TK.valid_sales(spark, base, keep=("etl_date",)).drop("bets")
    return reach.reach_by_period(summarize_days_job(sales, f"{run_dir(spark, 'reach')}/days"))
