"""D2 tickets → star-schema sales fact, and the fact's dimension joins.

A ticket becomes one fact row per bet line. The ticket measures sit on the
first line only (mark 1, ticket price = stake) so that summing any column over
any grouping counts each ticket once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawmart.functions import betrules as R
from drawmart.functions import columns as C
from drawmart.operators.bets import explode_lines
from drawmart.operators.joins import bounded_broadcast

# Three-digit game prefix of fact issue keys.
GAME_PREFIX = {R.TWO_ZONE: 101, R.THREE_D: 102, R.PICK_SEVEN: 103, R.KENO: 106}
ISSUE_KEY_SCALE = 10_000_000

INSTANT_PLAY_MODE = "即开型-即开票"


def game_prefix(game: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in sorted(GAME_PREFIX.items()) for x in kv])
    return F.try_element_at(m, game).cast("long")


def issue_key(game: Column, issue: Column) -> Column:
    """Game prefix × 10^7 + issue number, e.g. 1022025189."""
    return game_prefix(game) * ISSUE_KEY_SCALE + C.to_long(issue)


def ticket_play_types(bets: Column) -> Column:
    """The ticket's distinct numeric play types sorted as numbers, joined by ','."""
    nums = F.array_compact(F.transform(bets["play_type"], lambda t: C.to_int(t)))
    return F.array_join(F.transform(F.array_sort(F.array_distinct(nums)), lambda x: x.cast("string")), ",")


def explode_fact_lines(d2: DataFrame) -> DataFrame:
    """One row per bet line of each D2 row, with ``cs_index`` and the line as ``line``.

    Lines come from the in-memory ``bets`` array, already in position order.
    """
    with_types = d2.select("*", ticket_play_types(F.col("bets")).alias("_ticket_pl"))
    return explode_lines(with_types, pos="cs_index")


def _line_measures(d2_lines: DataFrame) -> dict:
    first = F.col("cs_index") == 0
    return {
        "cs_index": F.col("cs_index").cast("int"),
        "cs_ticket_mark": F.when(first, F.lit(1)).otherwise(F.lit(0)),
        "cs_ticket_price": F.when(first, F.col("total_cost")).otherwise(F.lit(0)).cast("long"),
        "cs_total_price": F.col("line.total_cost").cast("long"),
        "cs_issue_fk": issue_key(F.col("cwl_id"), F.col("valid_issue")),
        "cs_issue_sell_fk": issue_key(F.col("cwl_id"), F.col("sell_issue")),
        "cs_date_fk": C.date_key(F.col("order_datetime")),
        "cs_time_fk": C.seconds_of_day(F.col("order_datetime")),
        "cs_s_fk": C.to_long(F.col("station_id")),
        "cs_multiple_fk": F.col("line.times").cast("int"),
        "cs_pl_fk": C.to_int(F.col("line.play_type")),
        "cs_ticket_pl_fk": F.col("_ticket_pl"),
        "cs_offset": (C.to_long(F.col("valid_issue")) - C.to_long(F.col("sell_issue"))).cast("int"),
    }


def beijing_fact(d2: DataFrame, cp_code: Column | None = None, keep=()) -> DataFrame:
    """The 18-column terminal fact (plus raw_hash and valid_issue) from D2 rows with ``bets``,
    followed by the D2 columns named in ``keep``."""
    m = _line_measures(lines := explode_fact_lines(d2))
    cp = cp_code if cp_code is not None else F.lit(None).cast("int")
    return lines.select(
        "raw_hash", "valid_issue",
        m["cs_index"].alias("cs_index"),
        F.col("serial").alias("cs_ticket_code"),
        m["cs_ticket_mark"].alias("cs_ticket_mark"),
        m["cs_ticket_price"].alias("cs_ticket_price"),
        F.lit(2).alias("cs_price"),
        m["cs_total_price"].alias("cs_total_price"),
        F.col("line.total_num").cast("int").alias("cs_frequency"),
        m["cs_issue_fk"].alias("cs_issue_fk"),
        m["cs_date_fk"].alias("cs_date_fk"),
        m["cs_time_fk"].alias("cs_time_fk"),
        cp.alias("cs_cp_fk"),
        m["cs_s_fk"].alias("cs_s_fk"),
        m["cs_multiple_fk"].alias("cs_multiple_fk"),
        m["cs_pl_fk"].alias("cs_pl_fk"),
        m["cs_ticket_pl_fk"].alias("cs_ticket_pl_fk"),
        m["cs_offset"].alias("cs_t_offset_fk"),
        F.lit(None).cast("long").alias("cs_w_fk"),
        m["cs_issue_sell_fk"].alias("cs_issue_sell_fk"),
        *keep,
    )


def province_fact(d2: DataFrame, cp_code: Column | None = None) -> DataFrame:
    """The 15-column provincial fact with its partition columns, from D2 rows with ``bets``."""
    m = _line_measures(lines := explode_fact_lines(d2))
    cp = cp_code if cp_code is not None else F.lit(None).cast("int")
    return lines.select(
        m["cs_issue_sell_fk"].alias("cs_issue_sell_fk"),
        m["cs_issue_fk"].alias("cs_issue_fk"),
        m["cs_date_fk"].alias("cs_date_fk"),
        m["cs_index"].alias("cs_index"),
        F.col("ticket_id").alias("cs_ticket_code"),
        m["cs_ticket_mark"].alias("cs_ticket_mark"),
        m["cs_ticket_price"].alias("cs_ticket_price"),
        m["cs_total_price"].alias("cs_total_price"),
        m["cs_time_fk"].alias("cs_time_fk"),
        cp.alias("cs_cp_fk"),
        m["cs_s_fk"].alias("cs_s_fk"),
        m["cs_multiple_fk"].alias("cs_multiple_fk"),
        m["cs_pl_fk"].alias("cs_pl_fk"),
        m["cs_ticket_pl_fk"].alias("cs_ticket_pl_fk"),
        m["cs_offset"].alias("cs_to_fk"),
        "etl_date", "cwl_id",
        C.issue_from_key(m["cs_issue_fk"]).alias("issue"),
    )


STAR_COLUMNS = ("cs_ticket_code", "cs_index", "cs_issue_fk", "issue_name", "issue_dayofyear",
                "s_province", "cs_ticket_mark", "cs_total_price", "cs_ticket_price")


def join_star(fact: DataFrame, issue_dim: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Attach issue and station dimensions; facts with an orphan key drop out.

    Both dimensions are lookup data (draws of a few games; the outlet
    network), broadcast after a size check, so a busy outlet causes no skewed
    shuffle partition. Only the dimension columns used downstream are read.
    """
    issue = bounded_broadcast(issue_dim.select(
        F.col("issue_pk").alias("cs_issue_fk"), "issue_name", "issue_dayofyear", "issue_playmode"))
    station = bounded_broadcast(station_dim.select(F.col("s_pk").alias("cs_s_fk"), "s_province"))
    return fact.join(issue, "cs_issue_fk").join(station, "cs_s_fk")


def join_star_by_bucket(fact: DataFrame, issue_dim: DataFrame, station: DataFrame) -> DataFrame:
    """:func:`join_star` for facts and stations stored in matching buckets of the station key.

    Each task joins one bucket of the facts, where they lie, with the same bucket
    of the stations; neither side moves, however large the network of outlets.
    ``station`` has ``s_pk`` and ``s_province``.
    """
    issue = bounded_broadcast(issue_dim.select(
        F.col("issue_pk").alias("cs_issue_fk"), "issue_name", "issue_dayofyear", "issue_playmode"))
    met = fact.join(station.select("s_pk", "s_province"), F.col("cs_s_fk") == F.col("s_pk")).drop("s_pk")
    return met.join(issue, "cs_issue_fk")


def fact_control_totals(star: DataFrame, by=("cwl_id",)) -> DataFrame:
    """Sums of ticket marks, line prices and ticket prices, as a load check."""
    return star.groupBy(*by).agg(
        F.sum("cs_ticket_mark").cast("long").alias("tickets"),
        F.sum("cs_total_price").cast("long").alias("total_price"),
        F.sum("cs_ticket_price").cast("long").alias("ticket_price"))


def unmatched_keys(fact: DataFrame, issue_dim: DataFrame, station_dim: DataFrame) -> DataFrame:
    """Issue and station keys of facts that no dimension row has, with the sales behind each.

    These are the facts that :func:`join_star` drops. Facts are summed per key
    pair first, so the dimensions meet a few rows per key and not every fact. A
    NULL key is unmatched; a fact that lacks both dimensions counts under both.
    """
    sums = fact.groupBy("cs_issue_fk", "cs_s_fk").agg(
        F.count("*").alias("lines"), F.sum("cs_ticket_mark").alias("tickets"),
        F.sum("cs_ticket_price").alias("ticket_price"),
        F.min("cs_date_fk").alias("first_day"), F.max("cs_date_fk").alias("last_day"))
    measures = ("lines", "tickets", "ticket_price", "first_day", "last_day")

    def missing(name: str, key: str, known: DataFrame) -> DataFrame:
        return (sums.join(known, F.col(key) == F.col("_pk"), "left_anti")
                .select(F.lit(name).alias("dimension"), F.col(key).alias("fact_key"), *measures))

    lost = (missing("issue", "cs_issue_fk", issue_dim.select(F.col("issue_pk").alias("_pk")))
            .unionByName(missing("station", "cs_s_fk", station_dim.select(F.col("s_pk").alias("_pk")))))
    return lost.groupBy("dimension", "fact_key").agg(
        *[F.sum(m).cast("long").alias(m) for m in measures[:3]],
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def fill_play_mode(fact: DataFrame, winners: DataFrame) -> DataFrame:
    """``fact`` with ``cs_cp_fk`` set to the code of the play-mode rule that won its issue, or NULL.

    ``winners`` has one ``rule`` for each ``issue_pk``.
    """
    codes = bounded_broadcast(winners.select("issue_pk", F.col("rule.code").cast("long").alias("_code")))
    return (fact.join(codes, F.col("cs_issue_fk") == F.col("issue_pk"), "left")
            .withColumn("cs_cp_fk", F.col("_code")).select(*fact.columns))


def play_mode_totals(fact: DataFrame, winners: DataFrame) -> DataFrame:
    """Tickets and sales for each ``cs_cp_fk``, with the label of its first winning rule."""
    measures = ("tickets", "lines", "total_price", "ticket_price")
    issues = fact.groupBy("cs_cp_fk", "cs_issue_fk").agg(
        F.sum("cs_ticket_mark").alias("tickets"), F.count("*").alias("lines"),
        F.sum("cs_total_price").alias("total_price"), F.sum("cs_ticket_price").alias("ticket_price"))
    return (issues.join(winners.select("issue_pk", "rule"), F.col("cs_issue_fk") == F.col("issue_pk"), "left")
            .groupBy("cs_cp_fk")
            .agg(F.min_by("rule.cp_play_mode", "rule.pos").alias("cp_play_mode"),
                 *[F.sum(m).cast("long").alias(m) for m in measures]))
