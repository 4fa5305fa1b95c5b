"""Finding all stored tickets of an outlet or of a draw without reading the whole table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.operators import conform as K
from drawmart.plans import tickets as TK
from drawmart.session import run_dir
from drawmart.sources.clustering import write_clustered

LOOKUP_COLUMNS = ("province", "cwl_id", "ticket", "station_id", "valid_issue", "order_datetime", "total_cost", "status")


def stored_tickets(spark: SparkSession, base: str) -> DataFrame:
    """D2 rows of the three feeds, whatever their status, with current station ids."""
    feeds = ((TK.beijing_d2, K.PROVINCE_BEIJING, "serial"), (TK.fujian_d2, K.PROVINCE_FUJIAN, "ticket_id"),
             (TK.yunnan_d2, K.PROVINCE_YUNNAN, "ticket_id"))
    return reduce(DataFrame.unionByName, [
        d2(spark, base, keep_lines=True).withColumns({
            "province": F.lit(province), "ticket": F.col(ticket), "station_id": K.migrate_station_id(F.col("station_id"))})
        .select(*LOOKUP_COLUMNS) for d2, province, ticket in feeds])


def find_tickets(tickets: DataFrame, station: str, issue: str) -> DataFrame:
    """Rows of the outlet as ``lookup`` ``station`` and of the draw, of any game, as ``issue``.

    Two scans, each with one plain filter that reaches the files.
    """
    found = [tickets.where(F.col(column) == value).select(F.lit(name).alias("lookup"), *LOOKUP_COLUMNS)
             for name, column, value in (("station", "station_id", station), ("issue", "valid_issue", issue))]
    return found[0].unionByName(found[1])


def clustered_ticket_lookup(spark: SparkSession, base: str, station: str = "11000888", issue: str = "2026041",
                            files: int = 256) -> DataFrame:
    """Tickets of one outlet and of one draw from a table stored once for both lookups."""
    tickets, out = stored_tickets(spark, base), f"{run_dir(spark, 'ticket_lookup')}/tickets"
    # Priced once: the table is written plainly first, as its order takes several passes.
    tickets.write.parquet(f"{out}_unordered")
    write_clustered(spark.read.schema(tickets.schema).parquet(f"{out}_unordered"), out, ["valid_issue", "station_id"], files)
    return find_tickets(spark.read.schema(tickets.schema).parquet(out), station, issue)
