"""D2 → sales fact jobs, the star join and its load check."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.operators import bets as B
from drawmart.operators import conform as K
from drawmart.operators import fact as FT
from drawmart.operators import playmodes as PM
from drawmart.plans import tickets as TK
from drawmart.session import run_dir
from drawmart.sources import sinks
from drawmart.sources.tables import read_table


def beijing_fact_from_d2(d2: DataFrame, lo: str | None = None, hi: str | None = None, keep=()) -> DataFrame:
    """Fact rows of valid terminal D2 rows (``bets`` in memory), optionally one issue range."""
    rows = K.filter_valid_status(K.filter_issue_range(d2, lo, hi), K.VALID_TERMINAL)
    return FT.beijing_fact(rows, keep=keep)


def beijing_d2_to_fact_job(d2: DataFrame, target: str, etl_date: str, cwlid: str,
                           valid_issue: str, lo: str | None = None, hi: str | None = None) -> DataFrame:
    """Terminal D2, stored (five maps) or in memory (``bets``) → fact, written under the
    one partition named by the arguments; returns what was written.

    The whole issue range lands in that partition, so the files keep each row's own
    issue as ``ticket_issue``; a reader of the whole table sees both.
    """
    fact = (beijing_fact_from_d2(d2 if "bets" in d2.columns else B.maps_to_bets(d2), lo, hi)
            .withColumnRenamed("valid_issue", "ticket_issue"))
    path = sinks.overwrite_static_partition(fact, target, etl_date=etl_date, cwlid=cwlid, valid_issue=valid_issue)
    return (d2.sparkSession.read.schema(fact.schema).parquet(path)
            .withColumnRenamed("ticket_issue", "valid_issue"))


def beijing_d2_to_fact(spark: SparkSession, base: str) -> DataFrame:
    """Terminal fact over every issue of the feed, stored as one load."""
    return beijing_d2_to_fact_job(TK.beijing_d2(spark, base, keep_lines=True),
                                  f"{run_dir(spark, 'beijing_fact')}/fact", "all", "all", "all")


def province_fact_from_d2(d2: DataFrame) -> DataFrame:
    return FT.province_fact(K.filter_valid_status(d2, K.VALID_PROVINCIAL))


def province_d2_to_fact_job(d2: DataFrame, target: str) -> DataFrame:
    """Fujian/Yunnan D2, stored or in memory → fact, partitioned by etl_date, cwl_id and
    issue, replacing only the partitions that receive rows; returns the stored fact."""
    fact = province_fact_from_d2(d2 if "bets" in d2.columns else B.maps_to_bets(d2))
    sinks.overwrite_dynamic_partitions(fact, target, by=("etl_date", "cwl_id", "issue"))
    return d2.sparkSession.read.schema(fact.schema).parquet(target)


PROVINCE_D2_FOR_FACT = ("ticket_id", "sell_issue", "valid_issue", "order_datetime", "station_id",
                        "total_cost", "status", "bets", "etl_date", "cwl_id")


def province_d2(spark: SparkSession, base: str) -> DataFrame:
    fj = TK.fujian_d2(spark, base, keep_lines=True).select(*PROVINCE_D2_FOR_FACT)
    yn = TK.yunnan_d2(spark, base, keep_lines=True).select(*PROVINCE_D2_FOR_FACT)
    return fj.unionByName(yn)


def province_d2_to_fact(spark: SparkSession, base: str) -> DataFrame:
    """Provincial fact over both feeds, stored by load day, game and issue."""
    return province_d2_to_fact_job(province_d2(spark, base), f"{run_dir(spark, 'province_fact')}/fact")


STAR_INPUT = ("cs_ticket_code", "cs_index", "cs_issue_fk", "cs_s_fk", "cs_ticket_mark",
              "cs_total_price", "cs_ticket_price", "cwl_id")


def star_fact(spark: SparkSession, base: str, province_only: bool = False) -> DataFrame:
    """All fact lines joined to issue and station dimensions (internal, with play mode)."""
    return FT.join_star(star_input(spark, base, province_only), read_table(spark, base, "issue_dim"),
                        read_table(spark, base, "station_dim"))


def star_input(spark: SparkSession, base: str, province_only: bool = False) -> DataFrame:
    """Fact lines of the provincial feeds and, unless ``province_only``, the terminal feed."""
    prov = province_fact_from_d2(province_d2(spark, base)).select(*STAR_INPUT)
    facts = prov
    if not province_only:
        bj = beijing_fact_from_d2(TK.beijing_d2(spark, base, keep_lines=True)).withColumn(
            "cwl_id", F.lit(None).cast("string")).select(*STAR_INPUT)
        facts = bj.unionByName(prov)
    return facts


def bucketed_star_join(spark: SparkSession, base: str, buckets: int = 32) -> DataFrame:
    """The rows of :func:`star_join_fact` from facts and stations stored in matching buckets."""
    run = uuid.uuid4().hex[:12]
    fact = sinks.write_bucketed(star_input(spark, base), f"star_facts_{run}", "cs_s_fk", buckets)
    station = sinks.write_bucketed(read_table(spark, base, "station_dim", ["s_pk", "s_province"]),
                                   f"star_stations_{run}", "s_pk", buckets)
    return FT.join_star_by_bucket(fact, read_table(spark, base, "issue_dim"), station).select(*FT.STAR_COLUMNS)


def star_join_fact(spark: SparkSession, base: str) -> DataFrame:
    """Fact lines with their issue and station labels; orphan keys drop out."""
    return star_fact(spark, base).select(*FT.STAR_COLUMNS)


def draw_sales_by_issue_province(spark: SparkSession, base: str) -> DataFrame:
    """Cube totals per draw issue and province over every draw day."""
    star = star_fact(spark, base).where(F.col("issue_playmode") != FT.INSTANT_PLAY_MODE)
    return FT.fact_control_totals(star, by=("issue_name", "s_province"))


def fact_control_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-game totals of the provincial fact after the star join (a load check)."""
    return FT.fact_control_totals(star_fact(spark, base, province_only=True), by=("cwl_id",))


def unmatched_fact_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys through which the star join, and so the audit, loses sales."""
    columns = ("cs_issue_fk", "cs_s_fk", "cs_ticket_mark", "cs_ticket_price", "cs_date_fk")
    facts = (beijing_fact_from_d2(TK.beijing_d2(spark, base, keep_lines=True)).select(*columns)
             .unionByName(province_fact_from_d2(province_d2(spark, base)).select(*columns)))
    return FT.unmatched_keys(facts, read_table(spark, base, "issue_dim"), read_table(spark, base, "station_dim"))


def fill_play_mode_job(fact: DataFrame, winners: DataFrame, target: str) -> DataFrame:
    """Store ``fact`` with its play-mode key filled; returns the stored fact."""
    filled = FT.fill_play_mode(fact, winners)
    filled.write.mode("overwrite").parquet(target)
    return fact.sparkSession.read.schema(filled.schema).parquet(target)


def play_mode_sales(spark: SparkSession, base: str) -> DataFrame:
    """Tickets and sales per play mode over both facts, stored with their play-mode key."""
    winners = PM.winning_rules(read_table(spark, base, "issue_dim", ["issue_pk", "issue_playmode"]),
                               read_table(spark, base, "play_modes"))
    out = run_dir(spark, "play_mode_facts")
    terminal = fill_play_mode_job(beijing_fact_from_d2(TK.beijing_d2(spark, base, keep_lines=True)),
                                  winners, f"{out}/terminal")
    provincial = fill_play_mode_job(province_fact_from_d2(province_d2(spark, base)), winners, f"{out}/provincial")
    columns = ("cs_cp_fk", "cs_issue_fk", "cs_ticket_mark", "cs_total_price", "cs_ticket_price")
    return FT.play_mode_totals(terminal.select(*columns).unionByName(provincial.select(*columns)), winners)


# Reference SQL (DuckDB): fact lines of the three feeds restated over the raw
# tables (see the conformance SQL in ``plans.tickets``), then the star join.
_GAME_PREFIX_SQL = ("CASE {c} WHEN '10001' THEN 101 WHEN '10002' THEN 102 WHEN '10003' THEN 103 "
                    "WHEN '90016' THEN 106 END")


def _fact_lines_sql(d2: str, lines: str, statuses: str, ticket_code: str) -> str:
    prefix = _GAME_PREFIX_SQL.format(c="d.cwl_id")
    return f"""
  SELECT d.cwl_id, {ticket_code} AS ticket_code, CAST(l.pos AS INTEGER) AS pos,
         CASE WHEN l.pos = 0 THEN 1 ELSE 0 END AS mark,
         CASE WHEN l.pos = 0 THEN d.total_cost ELSE 0 END AS ticket_price,
         2 * l.times * l.total_num AS line_price,
         CAST({prefix} AS BIGINT) * 10000000 + TRY_CAST(d.valid_issue AS BIGINT) AS issue_fk,
         TRY_CAST(d.station_id AS BIGINT) AS s_fk
  FROM {d2} d JOIN {lines} l ON l.rid = d.rid WHERE d.status IN ({statuses})"""


_FACTS_SQL = "WITH " + TK.sales_cte_sql() + """,
province_facts AS (""" + _fact_lines_sql("fj_d2", "fj_lines", "'0', '2'", "d.ticket_id") + """
  UNION ALL""" + _fact_lines_sql("yn_d2", "yn_lines", "'0', '2'", "'1'") + """
),
terminal_facts AS (""" + _fact_lines_sql("bj_d2", "bj_slot_lines", "'0'", "d.serial") + """
)"""

FACT_CONTROL_TOTALS_SQL = _FACTS_SQL + """
SELECT f.cwl_id, CAST(sum(mark) AS BIGINT) AS tickets, CAST(sum(line_price) AS BIGINT) AS total_price,
       CAST(sum(ticket_price) AS BIGINT) AS ticket_price
FROM province_facts f JOIN issue_dim i ON i.issue_pk = f.issue_fk JOIN station_dim s ON s.s_pk = f.s_fk
GROUP BY f.cwl_id
"""

DRAW_SALES_BY_ISSUE_PROVINCE_SQL = _FACTS_SQL + """
SELECT i.issue_name, s.s_province, CAST(sum(mark) AS BIGINT) AS tickets,
       CAST(sum(line_price) AS BIGINT) AS total_price, CAST(sum(ticket_price) AS BIGINT) AS ticket_price
FROM (SELECT * FROM province_facts UNION ALL SELECT * FROM terminal_facts) f
JOIN issue_dim i ON i.issue_pk = f.issue_fk JOIN station_dim s ON s.s_pk = f.s_fk
WHERE i.issue_playmode <> '""" + FT.INSTANT_PLAY_MODE + """'
GROUP BY i.issue_name, s.s_province
"""

STAR_JOIN_FACT_SQL = _FACTS_SQL + """
SELECT f.ticket_code AS cs_ticket_code, f.pos AS cs_index, f.issue_fk AS cs_issue_fk, i.issue_name,
       i.issue_dayofyear, s.s_province, f.mark AS cs_ticket_mark,
       CAST(f.line_price AS BIGINT) AS cs_total_price, CAST(f.ticket_price AS BIGINT) AS cs_ticket_price
FROM (SELECT * FROM province_facts UNION ALL SELECT * FROM terminal_facts) f
JOIN issue_dim i ON i.issue_pk = f.issue_fk JOIN station_dim s ON s.s_pk = f.s_fk
"""

PROVINCE_D2_TO_FACT_SQL = "WITH " + TK.sales_cte_sql() + """,
prov AS (
  SELECT 'fj' AS feed, rid, ticket_id, cwl_id, sell_issue, valid_issue, order_datetime, station_id,
         total_cost, status, etl_date FROM fj_d2
  UNION ALL
  SELECT 'yn', rid, ticket_id, cwl_id, sell_issue, valid_issue, order_datetime, station_id,
         total_cost, status, etl_date FROM yn_d2
),
plines AS (
  SELECT 'fj' AS feed, rid, pos, play_type, times, total_num FROM fj_lines
  UNION ALL SELECT 'yn', rid, pos, play_type_checked, times, total_num FROM yn_lines
),
ptypes AS (
  SELECT feed, rid, coalesce(array_to_string(list_sort(list_distinct(
           list(TRY_CAST(play_type AS INTEGER)) FILTER (WHERE TRY_CAST(play_type AS INTEGER) IS NOT NULL))),
           ','), '') AS pl
  FROM plines GROUP BY feed, rid
),
keyed AS (
  SELECT p.*, l.pos, l.play_type, l.times, l.total_num, t.pl,
         CAST(""" + _GAME_PREFIX_SQL.format(c="p.cwl_id") + """ AS BIGINT) * 10000000 AS game_base
  FROM prov p JOIN plines l ON l.feed = p.feed AND l.rid = p.rid
  JOIN ptypes t ON t.feed = p.feed AND t.rid = p.rid
  WHERE p.status IN ('0', '2')
)
SELECT game_base + TRY_CAST(sell_issue AS BIGINT) AS cs_issue_sell_fk,
       game_base + TRY_CAST(valid_issue AS BIGINT) AS cs_issue_fk,
       TRY_CAST(substr(order_datetime, 1, 4) || substr(order_datetime, 6, 2) || substr(order_datetime, 9, 2)
                AS INTEGER) AS cs_date_fk,
       CAST(pos AS INTEGER) AS cs_index, ticket_id AS cs_ticket_code,
       CASE WHEN pos = 0 THEN 1 ELSE 0 END AS cs_ticket_mark,
       CAST(CASE WHEN pos = 0 THEN total_cost ELSE 0 END AS BIGINT) AS cs_ticket_price,
       CAST(2 * times * total_num AS BIGINT) AS cs_total_price,
       TRY_CAST(substr(order_datetime, 12, 2) AS INTEGER) * 3600
         + TRY_CAST(substr(order_datetime, 15, 2) AS INTEGER) * 60
         + TRY_CAST(substr(order_datetime, 18, 2) AS INTEGER) AS cs_time_fk,
       CAST(NULL AS INTEGER) AS cs_cp_fk, TRY_CAST(station_id AS BIGINT) AS cs_s_fk,
       times AS cs_multiple_fk, TRY_CAST(play_type AS INTEGER) AS cs_pl_fk, pl AS cs_ticket_pl_fk,
       CAST(TRY_CAST(valid_issue AS BIGINT) - TRY_CAST(sell_issue AS BIGINT) AS INTEGER) AS cs_to_fk,
       etl_date, cwl_id, substr(CAST(game_base + TRY_CAST(valid_issue AS BIGINT) AS VARCHAR), 4) AS issue
FROM keyed
"""

BEIJING_D2_TO_FACT_SQL = "WITH " + TK.beijing_cte_sql() + """,
ptypes AS (
  SELECT rid, coalesce(array_to_string(list_sort(list_distinct(
           list(TRY_CAST(play_type AS INTEGER)) FILTER (WHERE TRY_CAST(play_type AS INTEGER) IS NOT NULL))),
           ','), '') AS pl
  FROM bj_slot_lines GROUP BY rid
),
keyed AS (
  SELECT d.*, l.pos, l.play_type, l.times, l.total_num, t.pl,
         CAST(""" + _GAME_PREFIX_SQL.format(c="d.cwl_id") + """ AS BIGINT) * 10000000 AS game_base
  FROM bj_d2 d JOIN bj_slot_lines l ON l.rid = d.rid JOIN ptypes t ON t.rid = d.rid
  WHERE d.status = '0'
)
SELECT raw_hash, valid_issue, CAST(pos AS INTEGER) AS cs_index, serial AS cs_ticket_code,
       CASE WHEN pos = 0 THEN 1 ELSE 0 END AS cs_ticket_mark,
       CAST(CASE WHEN pos = 0 THEN total_cost ELSE 0 END AS BIGINT) AS cs_ticket_price,
       2 AS cs_price, CAST(2 * times * total_num AS BIGINT) AS cs_total_price,
       total_num AS cs_frequency, game_base + TRY_CAST(valid_issue AS BIGINT) AS cs_issue_fk,
       TRY_CAST(substr(order_datetime, 1, 4) || substr(order_datetime, 6, 2) || substr(order_datetime, 9, 2)
                AS INTEGER) AS cs_date_fk,
       TRY_CAST(substr(order_datetime, 12, 2) AS INTEGER) * 3600
         + TRY_CAST(substr(order_datetime, 15, 2) AS INTEGER) * 60
         + TRY_CAST(substr(order_datetime, 18, 2) AS INTEGER) AS cs_time_fk,
       CAST(NULL AS INTEGER) AS cs_cp_fk, TRY_CAST(station_id AS BIGINT) AS cs_s_fk,
       times AS cs_multiple_fk, TRY_CAST(play_type AS INTEGER) AS cs_pl_fk, pl AS cs_ticket_pl_fk,
       CAST(TRY_CAST(valid_issue AS BIGINT) - TRY_CAST(sell_issue AS BIGINT) AS INTEGER) AS cs_t_offset_fk,
       CAST(NULL AS BIGINT) AS cs_w_fk, game_base + TRY_CAST(sell_issue AS BIGINT) AS cs_issue_sell_fk
FROM keyed
"""
