"""Scratch-card packs: catalogue enrichment and expansion into single tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawmart.functions.columns import to_int
from drawmart.operators.joins import bounded_broadcast

INSTANT_LABEL_PREFIX = "即开型-"

INSTANT_D2_COLUMNS = ("jkp_code", "jkp_from_type", "jkp_from_station", "jkp_from_machine",
                      "jkp_to_type", "jkp_to_station", "jkp_to_machine", "jkp_sold_type",
                      "jkp_start_date", "jkp_end_date", "jkp_date", "jkp_serial", "jkp_game",
                      "jkp_cost", "jkp_label")


def enrich_packs(sales: DataFrame, catalog: DataFrame, names: DataFrame, sizes: DataFrame,
                 from_station: str = "fromtratrm") -> DataFrame:
    """Pack sales joined to the product catalogues on the product code.

    Inner joins throughout: unknown products drop out, and duplicate catalogue
    rows or repeated packs multiply, as the catalogues define them. The three
    catalogues are lookup data, broadcast after a size check.
    """
    game = catalog.select("traprod", "startdate", "enddate").join(
        names.select("traprod", "gamename"), "traprod")
    game = bounded_broadcast(game)
    size = bounded_broadcast(sizes.select(F.col("traprod").alias("_size_prod"), "piecesinunit",
                                          F.col("price").alias("pack_price")))
    j = sales.join(game, sales["product"] == game["traprod"]).join(
        size, sales["product"] == size["_size_prod"])
    return j.withColumn("jkp_label", F.concat(F.lit(INSTANT_LABEL_PREFIX), F.col("gamename"))) \
            .withColumn("jkp_from", F.col(from_station))


def explode_packs(enriched: DataFrame) -> DataFrame:
    """One instant D2 row per piece ``i`` in ``1..piecesinunit`` (none for 0)."""
    pieces = F.posexplode(F.array_repeat(F.lit(0), to_int(F.col("piecesinunit"))))
    rows = enriched.select("*", pieces.alias("_i", "_z"))
    return rows.select(
        F.concat_ws("_", "batchnumber", "unit", (F.col("_i") + 1).cast("string")).alias("jkp_code"),
        F.col("fromtype").alias("jkp_from_type"),
        F.col("jkp_from").alias("jkp_from_station"),
        F.col("jkp_from").alias("jkp_from_machine"),
        F.col("totype").alias("jkp_to_type"),
        F.col("totraagt").alias("jkp_to_station"),
        F.col("totratrm").alias("jkp_to_machine"),
        F.col("settletype").alias("jkp_sold_type"),
        F.col("startdate").alias("jkp_start_date"),
        F.col("enddate").alias("jkp_end_date"),
        F.col("tratime").alias("jkp_date"),
        F.col("batchnumber").alias("jkp_serial"),
        F.col("gamenumber").alias("jkp_game"),
        F.col("pack_price").cast("decimal(20,2)").alias("jkp_cost"),
        "jkp_label",
    )


def find_pack_amount_mismatches(enriched: DataFrame) -> DataFrame:
    """Enriched packs whose paid amount differs from pack price × pieces."""
    paid = F.col("wageramt").cast("decimal(20,2)")
    expected = (F.col("pack_price").cast("decimal(20,2)") * F.col("piecesinunit").cast("decimal(20,0)")) \
        .cast("decimal(20,2)")
    return enriched.select("batchnumber", "unit", "product", paid.alias("wageramt"),
                           expected.alias("expected")).where(~F.col("wageramt").eqNullSafe(F.col("expected")))
