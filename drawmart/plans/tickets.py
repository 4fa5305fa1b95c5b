"""Conformed tickets of the three provincial feeds, read from a table folder.

These are the shared inputs of the D2 jobs, the fact jobs and the sales
reports. Every function takes the folder that holds the raw tables; nothing
here writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.operators import conform as K
from drawmart.operators.bets import explode_lines
from drawmart.sources.tables import read_table


def beijing_priced(spark: SparkSession, base: str, **kw) -> DataFrame:
    return K.beijing_priced(read_table(spark, base, "bj_tickets"), **kw)


def beijing_d2(spark: SparkSession, base: str, dt=None, keep_lines=False, **kw) -> DataFrame:
    """Beijing D2 rows (accepted tickets, 3D draw rows), dt = each row's load day by default."""
    return K.beijing_d2(beijing_priced(spark, base, **kw), dt=dt, keep_lines=keep_lines)


def fujian_d2(spark: SparkSession, base: str, keep_lines=False) -> DataFrame:
    return K.fujian_d2(K.fujian_priced(read_table(spark, base, "fj_tickets")), keep_lines=keep_lines)


def yunnan_d2(spark: SparkSession, base: str, reformat=False, keep_lines=False) -> DataFrame:
    return K.yunnan_d2(K.yunnan_priced(read_table(spark, base, "yn_tickets")), reformat=reformat,
                       keep_lines=keep_lines)


SALES_COLUMNS = ("province", "cwl_id", "station_id", "sell_issue", "valid_issue",
                 "order_datetime", "total_cost", "bets")


def valid_sales(spark: SparkSession, base: str, migrate_stations: bool = True, keep=()) -> DataFrame:
    """Valid (status '0') D2 rows of all three feeds with their bet lines.

    Columns: province, cwl_id, station_id (legacy ids migrated), sell_issue,
    valid_issue, order_datetime, total_cost, bets, and those in ``keep``, such
    as the load day ``etl_date``. A multi-draw ticket has one
    row per draw it plays. The three branches are unioned without a shuffle.
    """
    bj = beijing_d2(spark, base, keep_lines=True).where(F.col("status") == "0") \
        .withColumn("province", F.lit(K.PROVINCE_BEIJING)).withColumnRenamed("dt", "etl_date")
    fj = fujian_d2(spark, base, keep_lines=True).where(F.col("status") == "0")
    yn = yunnan_d2(spark, base, keep_lines=True).where(F.col("status") == "0")
    columns = (*SALES_COLUMNS, *keep)
    out = bj.select(*columns).unionByName(fj.select(*columns)).unionByName(yn.select(*columns))
    if migrate_stations:
        out = out.withColumn("station_id", K.migrate_station_id(F.col("station_id")))
    return out


def valid_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per bet line of :func:`valid_sales`, with its 0-based ``position``."""
    sales = valid_sales(spark, base)
    keep = ("province", "cwl_id", "station_id", "valid_issue")
    return explode_lines(sales, keep=keep).select(*keep, "position", "line.*")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the Beijing conformance, over a view ``bj_tickets``.
# It restates the rules row by row, so the Spark plan can be checked against
# an independent formulation. Views: bj_rows (one row per distinct raw row,
# with rid), bj_slot_lines (priced used slots), bj_d2 (accepted draw rows).

_BJ_RAW = ["trasn", "tratime", "traagt", "traprod", "entry", "qp", "pia", "kenomultiplier",
           "nbrbrds", "indraw", "draws"] + [f"brd{n}_{k}" for n in range(1, 6) for k in range(1, 5)] \
    + ["traamt", "iscancel", "ismancan"]


def _slot_sql(n: int) -> str:
    return (f"SELECT rid, cwl_id, {n} AS slot, trim(brd{n}_1) AS play_type, "
            f"trim(brd{n}_2) AS times_text, trim(brd{n}_4) AS bet_number FROM bj_rows")


def count_numbers_sql(x: str) -> str:
    """SQL text counting the numbers of a board text, as :func:`betrules.count_numbers`."""
    return f"(CASE WHEN trim({x}) IS NULL OR trim({x}) = '' THEN 0 ELSE len(string_split_regex(trim({x}), ' +')) END)"


def _binom_sql(n: str, k: str) -> str:
    return f"list_reduce(range(1, {k} + 1), lambda acc, j: (acc * ({n} - {k} + j)) // j, 1::BIGINT)"


def beijing_cte_sql(hash_columns=None) -> str:
    """WITH-clause body defining bj_rows, bj_slot_lines and bj_d2 over ``bj_tickets``."""
    cols = hash_columns or (_BJ_RAW + ["etl_date"])
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in cols)
    raw = ", ".join(cols)
    rules = ", ".join(
        [f"('10002', '{c}', 'single', 0)" for c in ("2000", "2010", "2011")]
        + [f"('90016', '{k}', 'pick', {k})" for k in range(1, 11)]
        + ["('10003', '7', 'pick', 7)", "('10001', '6', 'two_zone', 6)"])
    slots = "\nUNION ALL ".join(_slot_sql(n) for n in range(1, 6))
    return f"""
bj_distinct AS (SELECT DISTINCT {raw} FROM bj_tickets),
bj_rows AS (
  SELECT *, row_number() OVER () AS rid,
    md5('[' || concat_ws(',', {parts}) || ']') AS raw_hash,
    CASE traprod WHEN '12' THEN '10001' WHEN '9' THEN '10002' WHEN '8' THEN '10003'
                 WHEN '22' THEN '90016' END AS cwl_id
  FROM bj_distinct
),
bj_slots AS ({slots}),
bj_rules(cwl_id, code, kind, pick) AS (VALUES {rules}),
bj_shapes AS (
  SELECT s.rid, s.slot, s.play_type, s.bet_number, TRY_CAST(s.times_text AS INTEGER) AS times,
         r.kind, r.pick,
         CASE WHEN r.kind = 'two_zone' THEN {count_numbers_sql("split_part(s.bet_number, '+', 1)")}
              ELSE {count_numbers_sql("s.bet_number")} END AS n,
         CASE WHEN position('+' IN s.bet_number) > 0
              THEN {count_numbers_sql("substr(s.bet_number, position('+' IN s.bet_number) + 1)")} ELSE 0 END AS blues
  FROM bj_slots s LEFT JOIN bj_rules r ON r.cwl_id = s.cwl_id AND r.code = s.play_type
  WHERE s.play_type IS NOT NULL AND s.play_type NOT IN ('null', '')
),
bj_slot_lines AS (
  SELECT rid, slot, play_type, bet_number, times, kind,
         row_number() OVER (PARTITION BY rid ORDER BY slot) - 1 AS pos,
         CAST(CASE kind WHEN 'single' THEN 1 WHEN 'pick' THEN {_binom_sql("n", "pick")}
                        WHEN 'two_zone' THEN {_binom_sql("n", "pick")} * blues END AS INTEGER) AS total_num
  FROM bj_shapes
),
bj_bad AS (SELECT rid, min(pos) AS bad_position FROM bj_slot_lines WHERE kind IS NULL GROUP BY rid),
bj_d2 AS (
  SELECT rid, raw_hash, trasn AS serial, cwl_id, traagt AS station_id, traagt || '01' AS machine_id,
         indraw AS sell_issue, CAST(CAST(indraw AS BIGINT) + i AS VARCHAR) AS valid_issue,
         tratime AS order_datetime, entry AS order_method,
         CASE WHEN cwl_id = '10002' THEN CAST(trunc(traamt) AS BIGINT) // draws
              ELSE CAST(trunc(traamt) AS BIGINT) END AS total_cost,
         CAST(coalesce(iscancel, 0) AS VARCHAR) AS status,
         CAST(coalesce(ismancan, 0) AS VARCHAR) AS cancel_flag
  FROM (SELECT *, unnest(range(0, CASE WHEN cwl_id = '10002' THEN greatest(draws, 0) ELSE 1 END)) AS i
        FROM bj_rows WHERE cwl_id IS NOT NULL AND rid NOT IN (SELECT rid FROM bj_bad))
)"""


# Reference SQL (DuckDB) for the two vendor feeds, over views ``fj_tickets`` and
# ``yn_tickets``: boards split from the bet text, priced, and the accepted rows.
# Views: fj_lines / yn_lines (priced boards by rid and 0-based pos), fj_d2 and
# yn_d2 (conformed rows), and sales / sale_lines over all three feeds.

def _vendor_board_sql(feed: str, text: str) -> str:
    rules = ", ".join(
        [f"('10002', '{c}', 'single', 0)" for c in ("2000", "2010", "2011")]
        + [f"('90016', '20{k}', 'pick', {k})" for k in range(1, 10)]
        + ["('90016', '200', 'pick', 10)", "('10003', '7', 'pick', 7)", "('10001', '6', 'two_zone', 6)"])
    return f"""
{feed}_rules(cwl_id, code, kind, pick) AS (VALUES {rules}),
{feed}_boards AS (
  SELECT rid, cwl_id, unnest(string_split(trim({text}), ';')) AS board,
         unnest(range(0, len(string_split(trim({text}), ';')))) AS pos
  FROM {feed}_rows
),
{feed}_shapes AS (
  SELECT b.rid, b.pos, len(string_split(b.board, '$')) = 3 AS well_formed,
         string_split(b.board, '$')[1] AS play_type,
         TRY_CAST(string_split(b.board, '$')[2] AS INTEGER) AS times,
         trim(string_split(b.board, '$')[3]) AS bet_number, r.kind, r.pick
  FROM {feed}_boards b LEFT JOIN {feed}_rules r
    ON r.cwl_id = b.cwl_id AND r.code = string_split(b.board, '$')[1]
),
{feed}_counted AS (
  SELECT *,
    CASE WHEN kind = 'two_zone' THEN {count_numbers_sql("split_part(bet_number, '+', 1)")}
         ELSE {count_numbers_sql("bet_number")} END AS n,
    CASE WHEN position('+' IN bet_number) > 0 THEN {count_numbers_sql("string_split(bet_number, '+')[-1]")}
         ELSE 0 END AS blues
  FROM {feed}_shapes
),
{feed}_lines AS (
  SELECT rid, pos, well_formed, kind, times, bet_number,
         CASE WHEN kind IS NULL THEN NULL ELSE play_type END AS play_type_checked, play_type,
         CAST(CASE kind WHEN 'single' THEN 1 WHEN 'pick' THEN {_binom_sql("n", "pick")}
                        WHEN 'two_zone' THEN {_binom_sql("n", "pick")} * blues END AS INTEGER) AS total_num
  FROM {feed}_counted
),
{feed}_bad AS (
  SELECT rid, min(pos) AS bad_position FROM {feed}_lines
  WHERE NOT coalesce(well_formed AND kind IS NOT NULL, false) GROUP BY rid
)"""


def vendor_cte_sql() -> str:
    """WITH-clause body defining the Fujian and Yunnan views over the raw tables."""
    return f"""
fj_rows AS (
  SELECT *, row_number() OVER () AS rid,
    CASE WHEN coalesce(cwl_id = '90016' AND play_serial_number = '6'
                       AND starts_with(trim(bet_number), '20'), false)
         THEN replace(bet_number, '^', '$') ELSE bet_number END AS text
  FROM fj_tickets
),{_vendor_board_sql("fj", "text")},
fj_d2 AS (
  SELECT rid, serial AS ticket_id, cwl_id, etl_date, agent_id AS station_id, sell_issue, valid_issue,
         sale_time AS order_datetime,
         TRY_CAST(bet_total AS BIGINT) * 2 AS total_cost,
         CASE WHEN TRY_CAST(cancel_flag AS BIGINT) = 0 THEN '0' ELSE '1' END AS status
  FROM fj_rows WHERE rid NOT IN (SELECT rid FROM fj_bad)
),
yn_rows AS (SELECT *, row_number() OVER () AS rid FROM yn_tickets),{_vendor_board_sql("yn", "content")},
yn_d2 AS (
  SELECT rid, '1' AS ticket_id, cwl_id, etl_date, stationid AS station_id, sales_issue AS sell_issue, valid_issue,
         sales_time AS order_datetime, TRY_CAST(ordernum AS BIGINT) * 2 AS total_cost, '0' AS status
  FROM yn_rows
)"""


def sales_cte_sql() -> str:
    """WITH-clause body adding ``sales`` (valid D2 rows of all feeds, stations migrated)
    and ``sale_lines`` (their priced bet lines) to the per-feed views."""
    return beijing_cte_sql() + "," + vendor_cte_sql() + """,
sales AS (
  SELECT '11' AS province, 'bj' AS feed, rid, cwl_id,
         CASE WHEN length(station_id) = 6 THEN '11' || station_id ELSE station_id END AS station_id,
         sell_issue, valid_issue, order_datetime, total_cost FROM bj_d2 WHERE status = '0'
  UNION ALL
  SELECT '35', 'fj', rid, cwl_id, CASE WHEN length(station_id) = 6 THEN '11' || station_id ELSE station_id END,
         sell_issue, valid_issue, order_datetime, total_cost FROM fj_d2 WHERE status = '0'
  UNION ALL
  SELECT '53', 'yn', rid, cwl_id, CASE WHEN length(station_id) = 6 THEN '11' || station_id ELSE station_id END,
         sell_issue, valid_issue, order_datetime, total_cost FROM yn_d2 WHERE status = '0'
),
sale_lines AS (
  SELECT s.*, l.pos, l.play_type, l.bet_number, l.times, l.total_num, 2 * l.times * l.total_num AS line_cost
  FROM sales s JOIN bj_slot_lines l ON s.feed = 'bj' AND l.rid = s.rid
  UNION ALL
  SELECT s.*, l.pos, l.play_type, l.bet_number, l.times, l.total_num, 2 * l.times * l.total_num
  FROM sales s JOIN fj_lines l ON s.feed = 'fj' AND l.rid = s.rid
  UNION ALL
  SELECT s.*, l.pos, l.play_type_checked, l.bet_number, l.times, l.total_num, 2 * l.times * l.total_num
  FROM sales s JOIN yn_lines l ON s.feed = 'yn' AND l.rid = s.rid
)"""
