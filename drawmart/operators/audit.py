"""Reconciliation of the sales fact against the official daily report.

The official side is the report conformed to the fact's labels; the cube side
is the star-joined fact summed by issue and province. Both carry ``cur_date``,
the day audited, so any number of days is reconciled in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawmart.functions import columns as C
from drawmart.functions.betrules import INSTANT
from drawmart.operators.fact import INSTANT_PLAY_MODE

# Official instant sales are filed under this game id.
OFFICIAL_INSTANT_ID = "64"
# Official game names renamed to the fact's labels; the old keno name is dropped first.
OFFICIAL_NAME_RENAMES = {"快乐8(新)": "快乐8", "3D": "福彩3D"}
OFFICIAL_DROPPED_NAME = "快乐8"

SNAPSHOT_COLUMNS = ("gameid", "gamename", "drawnumber", "provinceid", "sales", "cur_date")
CUBE_COLUMNS = ("cube_game_name", "cube_draw_number", "cube_province", "cube_tickets",
                "cube_total_price", "cube_ticket_price", "cur_date")
AUDIT_COLUMNS = ("gamename", "drawnumber", "provinceid", "sales", "cube_game_name",
                 "cube_draw_number", "cube_province", "cube_tickets", "cube_total_price",
                 "cube_ticket_price", "result", "cur_date")
REPORT_ORDER = ("gamename", "drawnumber", "provinceid")


def _day_filter(df: DataFrame, day, col: str) -> DataFrame:
    return df if day is None else df.where(F.col(col) == F.lit(day))


def conform_official_draw_sales(report: DataFrame, day: str | None = None) -> DataFrame:
    """Draw-game rows of the report with the fact's game, issue and province labels.

    The old keno name is dropped before the new one is renamed to it; repeats stay.
    """
    rows = _day_filter(report, day, "datadate").where(
        (F.col("gameid") != INSTANT) & (F.col("gamename") != OFFICIAL_DROPPED_NAME))
    name = F.col("gamename")
    for old, new in OFFICIAL_NAME_RENAMES.items():
        name = F.when(F.col("gamename") == old, F.lit(new)).otherwise(name)
    return rows.select(
        "gameid", name.alias("gamename"), C.issue_label(F.col("drawnumber")).alias("drawnumber"),
        C.province_label(F.col("provinceid"), F.col("provincename")).alias("provinceid"),
        "sales", F.col("datadate").alias("cur_date"))


def distinct_official_instant_sales(report: DataFrame, day: str | None = None) -> DataFrame:
    """Instant rows, labelled by day and de-duplicated (the report repeats them)."""
    rows = _day_filter(report, day, "datadate").where(F.col("gameid") == INSTANT)
    return rows.select(
        F.lit(OFFICIAL_INSTANT_ID).alias("gameid"), "gamename",
        C.instant_issue_label(F.col("datadate")).alias("drawnumber"),
        C.province_label(F.col("provinceid"), F.col("provincename")).alias("provinceid"),
        "sales", F.col("datadate").alias("cur_date")).distinct()


def official_snapshot(report: DataFrame, day: str | None = None) -> DataFrame:
    """The draw and instant branches together (UNION ALL)."""
    return conform_official_draw_sales(report, day).unionByName(
        distinct_official_instant_sales(report, day))


def _sums(df: DataFrame, *by) -> DataFrame:
    return df.groupBy(*by).agg(
        F.sum("cs_ticket_mark").cast("long").alias("cube_tickets"),
        F.sum("cs_total_price").cast("decimal(20,2)").alias("cube_total_price"),
        F.sum("cs_ticket_price").cast("decimal(20,2)").alias("cube_ticket_price"))


def summarize_draw_sales(star: DataFrame) -> DataFrame:
    """Sums per (day, issue name, province) of draw games; the day is the issue's draw day."""
    rows = star.where(F.col("issue_playmode") != INSTANT_PLAY_MODE)
    return _sums(rows, "cur_date", F.col("issue_name").alias("label"), "s_province")


def summarize_instant_sales(star: DataFrame) -> DataFrame:
    """Sums per (day, day label, province) of instant sales."""
    rows = star.where(F.col("issue_playmode") == INSTANT_PLAY_MODE)
    return _sums(rows, "cur_date", F.col("issue_dayofyear").alias("label"), "s_province")


def cube_snapshot(star: DataFrame, day: str | None = None) -> DataFrame:
    """Fact totals keyed like the official report: game, issue label and province."""
    if day is not None:
        star = star.where(F.col("issue_dayofyear") == C.day_label(F.lit(day)))
    star = star.withColumn("cur_date", C.label_day(F.col("issue_dayofyear")))
    sums = summarize_draw_sales(star).unionByName(summarize_instant_sales(star))
    game, issue = C.split_issue_name(F.col("label"))
    return sums.select(game.alias("cube_game_name"), issue.alias("cube_draw_number"),
                       F.col("s_province").alias("cube_province"), "cube_tickets",
                       "cube_total_price", "cube_ticket_price", "cur_date")


def reconcile(official: DataFrame, cube: DataFrame, how: str = "left") -> DataFrame:
    """Official rows matched to cube totals; ``result`` is 'true' only on equal sales.

    ``how='left'`` reports official rows only (cube-only keys are absent);
    ``how='full'`` adds a 'false' row for every cube key the report lacks.
    """
    cube = cube.withColumnRenamed("cur_date", "cube_date")
    cond = ((official["cur_date"] == cube["cube_date"])
            & (official["gamename"] == cube["cube_game_name"])
            & (official["drawnumber"] == cube["cube_draw_number"])
            & (official["provinceid"] == cube["cube_province"]))
    j = official.join(cube, cond, how)
    return j.select(
        "gamename", "drawnumber", "provinceid", "sales", "cube_game_name", "cube_draw_number",
        "cube_province", "cube_tickets", "cube_total_price", "cube_ticket_price",
        C.match_flag(F.col("sales"), F.col("cube_ticket_price")).alias("result"),
        F.coalesce(F.col("cur_date"), F.col("cube_date")).alias("cur_date"))


def audit_mismatches(audit: DataFrame) -> DataFrame:
    """Rows whose sales do not match, in report order."""
    return audit.where(F.col("result") == "false").orderBy(*REPORT_ORDER)


def period_audit(official: DataFrame, cube: DataFrame) -> DataFrame:
    """Both snapshots reconciled draw by draw and summed per month and per year, game and province.

    Exact repeats of official rows count once. Both sides meet in one
    aggregation, so a draw that one side lacks stays. ``result`` is 'true' only
    if every draw agrees, also where differences cancel out.
    """
    key = ("gamename", "drawnumber", "provinceid", "cur_date")
    nothing = F.lit(None).cast("decimal(20,2)")
    sides = official.distinct().select(*key, F.col("sales").alias("official"), nothing.alias("cube")).unionByName(
        cube.select(F.col("cube_game_name").alias("gamename"), F.col("cube_draw_number").alias("drawnumber"),
                    F.col("cube_province").alias("provinceid"), "cur_date", nothing.alias("official"),
                    F.col("cube_ticket_price").alias("cube")))
    draws = sides.groupBy(*key).agg(F.sum("official").alias("official"), F.sum("cube").alias("cube"))
    periods = draws.withColumn("period", F.explode(F.array(F.substring("cur_date", 1, 7), F.substring("cur_date", 1, 4))))
    one_side = F.col("official").isNull() | F.col("cube").isNull()
    money = {c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(30,2)") for c in ("official", "cube")}
    return periods.groupBy("period", "gamename", "provinceid").agg(
        money["official"].alias("official"), money["cube"].alias("cube"),
        (money["official"] - money["cube"]).cast("decimal(30,2)").alias("difference"),
        F.count_if(F.col("official") == F.col("cube")).alias("matched"),
        F.count_if(F.col("official") != F.col("cube")).alias("differing"),
        F.count_if(F.col("cube").isNull()).alias("official_only"),
        F.count_if(F.col("official").isNull()).alias("cube_only"),
        F.when(F.count_if(one_side | (F.col("official") != F.col("cube"))) == 0, "true").otherwise("false")
        .alias("result"))
