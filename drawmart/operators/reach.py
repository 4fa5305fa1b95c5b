"""Small summaries of a day's sales that can be merged for any period.

A summary holds a HyperLogLog sketch of the outlets seen and a KLL sketch of the
ticket costs. Merged sketches are as exact as one over all rows, and an outlet in
several summaries counts once, so months and years come from stored summaries
and old tickets are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawmart.functions import columns as C

# 2**13 registers: about 1.2 % standard error of a number of outlets.
OUTLET_BITS = 13
# Ranks of costs are off by about 0.4 % at this size; below it they are exact.
COST_SIZE = 800


def day_summaries(sales: DataFrame, day: str = "etl_date") -> DataFrame:
    """One summary for each load day, sale month and province of ``sales``.

    ``sales`` has ``day``, ``province``, ``station_id``, ``order_datetime`` and
    ``total_cost``. Rows that load late are summed under the month of their sale.
    """
    month = F.substring(C.sale_day(F.col("order_datetime")), 1, 7).alias("month")
    return sales.groupBy(day, month, "province").agg(
        F.count(F.lit(1)).alias("tickets"), F.hll_sketch_agg("station_id", OUTLET_BITS).alias("outlets"),
        F.kll_sketch_agg_bigint("total_cost", COST_SIZE).alias("costs"))


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Tickets, outlets, median and 95th percentile of the cost by month and by year, and province."""
    periods = F.explode(F.array("month", F.substring("month", 1, 4))).alias("period")

    def cost(rank: float) -> Column:
        known = F.kll_sketch_get_n_bigint("costs") > 0  # no ticket may have a cost
        return F.when(known, F.kll_sketch_get_quantile_bigint("costs", F.lit(rank)))

    merged = summaries.select(periods, "province", "tickets", "outlets", "costs").groupBy("period", "province").agg(
        F.sum("tickets").cast("long").alias("tickets"), F.hll_union_agg("outlets").alias("outlets"),
        F.kll_merge_agg_bigint("costs", COST_SIZE).alias("costs"))
    return merged.select("period", "province", "tickets", F.hll_sketch_estimate("outlets").cast("double").alias("stations"),
                         cost(0.5).alias("p50"), cost(0.95).alias("p95"))
