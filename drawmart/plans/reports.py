"""Sales reports over the conformed tickets.

Each report takes (spark, base) where ``base`` is the folder of raw tables and
returns a DataFrame; all aggregate with Spark's partial (map-side)
aggregation, so a busy outlet or game never lands whole in one task before
being reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawmart.functions import betrules as R
from drawmart.functions import columns as C
from drawmart.operators import bets as B
from drawmart.operators import conform as K
from drawmart.plans import tickets as TK
from drawmart.plans.tickets import count_numbers_sql
from drawmart.session import run_dir
from drawmart.sources.tables import read_table


def issue_sales_3d(spark: SparkSession, base: str) -> DataFrame:
    """Valid 3D tickets, bet lines and sales per played issue from the terminal feed.

    Exact repeat raw rows count once; a multi-draw ticket counts once in each
    issue it plays; rejected tickets and tickets with no draw do not count.
    The product filter sits on the raw column, so it reaches the Parquet scan
    and runs before the de-duplication shuffle.
    """
    d2 = TK.beijing_d2(spark, base, keep_lines=True, game="pck3")
    return (d2.where((F.col("cwl_id") == R.THREE_D) & (F.col("status") == "0"))
            .groupBy("valid_issue")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.sum(F.size("bets")).cast("long").alias("bet_lines"),
                 F.sum("total_cost").cast("long").alias("sales")))


ISSUE_SALES_3D_SQL = "WITH " + TK.beijing_cte_sql() + """,
lines AS (SELECT rid, count(*) AS n FROM bj_slot_lines GROUP BY rid)
SELECT d.valid_issue, count(*) AS tickets, CAST(sum(coalesce(l.n, 0)) AS BIGINT) AS bet_lines,
       CAST(sum(d.total_cost) AS BIGINT) AS sales
FROM bj_d2 d LEFT JOIN lines l ON l.rid = d.rid
WHERE d.cwl_id = '10002' AND d.status = '0'
GROUP BY d.valid_issue
"""


def _totals(df: DataFrame, *by) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("tickets"),
                               F.sum("total_cost").cast("long").alias("sales"))


def station_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Valid tickets and sales per (migrated) station and sale day, all feeds."""
    sales = TK.valid_sales(spark, base).withColumn("sale_day", C.sale_day(F.col("order_datetime")))
    return _totals(sales, "station_id", "sale_day")


def hourly_sales_curve(spark: SparkSession, base: str) -> DataFrame:
    """Valid tickets and sales per game and hour of sale, with the hour's share of the game."""
    sales = TK.valid_sales(spark, base).withColumn(
        "hour", C.to_int(F.substring(F.col("order_datetime"), 12, 2)))
    per_hour = _totals(sales, "cwl_id", "hour")
    game_total = F.sum("sales").over(Window.partitionBy("cwl_id"))
    return per_hour.withColumn("share", F.try_divide(F.col("sales").cast("double"), game_total))


def _line_totals(lines: DataFrame, *by, bets: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("lines")]
    if bets:
        aggs.append(F.sum("total_num").cast("long").alias("bets"))
    aggs.append(F.sum("total_cost").cast("long").alias("sales"))
    return lines.groupBy(*by).agg(*aggs)


def sales_by_play_type(spark: SparkSession, base: str) -> DataFrame:
    """Bet lines, single bets and line sales per game and play type (NULL = undecodable)."""
    return _line_totals(TK.valid_lines(spark, base), "cwl_id", "play_type")


def sales_by_multiple(spark: SparkSession, base: str) -> DataFrame:
    """Bet lines and line sales per game and multiple."""
    lines = TK.valid_lines(spark, base).withColumnRenamed("times", "multiple")
    return _line_totals(lines, "cwl_id", "multiple", bets=False)


def advance_sale_profile(spark: SparkSession, base: str) -> DataFrame:
    """Draw rows and sales per game by issues ahead of the issue on sale (no rollover fix)."""
    sales = TK.valid_sales(spark, base).withColumn(
        "offset", (C.to_long(F.col("valid_issue")) - C.to_long(F.col("sell_issue"))).cast("int"))
    return sales.groupBy("cwl_id", "offset").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_cost").cast("long").alias("sales"))


def ticket_play_combos(spark: SparkSession, base: str) -> DataFrame:
    """Valid tickets and sales per game by the sorted set of play types they carry."""
    from drawmart.operators.fact import ticket_play_types
    sales = TK.valid_sales(spark, base).withColumn("combo", ticket_play_types(F.col("bets")))
    return _totals(sales, "cwl_id", "combo")


def cancellation_rate_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Share of cancelled terminal tickets per (migrated) station, after de-duplication."""
    raw = K.dedupe_raw(read_table(spark, base, "bj_tickets"))
    rows = raw.select(K.migrate_station_id(F.col("traagt")).alias("station_id"),
                      (F.col("iscancel") == 1).eqNullSafe(True).cast("long").alias("c"),
                      (F.col("ismancan") == 1).eqNullSafe(True).cast("long").alias("m"))
    per = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("tickets"),
                                         F.sum("c").alias("cancelled"), F.sum("m").alias("manual"))
    return per.withColumn("rate", F.col("cancelled") / F.col("tickets"))


CANCELLATION_RATE_BY_STATION_SQL = """
SELECT CASE WHEN length(traagt) = 6 THEN '11' || traagt ELSE traagt END AS station_id,
       CAST(count(*) AS BIGINT) AS tickets,
       CAST(count(*) FILTER (WHERE iscancel = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE ismancan = 1) AS BIGINT) AS manual,
       count(*) FILTER (WHERE iscancel = 1) / count(*) AS rate
FROM (SELECT DISTINCT * FROM bj_tickets)
GROUP BY 1
"""


TOP_STATIONS = 10


def top_stations_by_sales(spark: SparkSession, base: str, k: int = TOP_STATIONS) -> DataFrame:
    """The ``k`` best-selling stations of each game (ties by station id)."""
    per = TK.valid_sales(spark, base).groupBy("cwl_id", "station_id").agg(
        F.sum("total_cost").cast("long").alias("sales"))
    order = Window.partitionBy("cwl_id").orderBy(F.col("sales").desc(), F.col("station_id").asc())
    return per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("cwl_id", F.col("rank").cast("int"), "station_id", "sales")


def keno_pick_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Keno boards, bets and sales by pick size and count of numbers marked (terminal and Fujian)."""
    lines = TK.valid_lines(spark, base).where(
        (F.col("cwl_id") == R.KENO) & F.col("province").isin(K.PROVINCE_BEIJING, K.PROVINCE_FUJIAN))
    code = C.to_int(F.col("play_type"))
    pick = F.when(F.col("province") == K.PROVINCE_BEIJING, code) \
        .when(F.col("play_type") == "200", F.lit(10)).otherwise(code - 200)
    from drawmart.functions.betrules import count_numbers
    rows = lines.select(pick.alias("pick"), count_numbers(F.col("bet_number")).alias("numbers"),
                        "total_num", "total_cost")
    return rows.groupBy("pick", "numbers").agg(
        F.count(F.lit(1)).alias("boards"), F.sum("total_num").cast("long").alias("bets"),
        F.sum("total_cost").cast("long").alias("sales"))


def national_issue_sales(spark: SparkSession, base: str) -> DataFrame:
    """Valid tickets, sales and contributing provinces per game and played issue."""
    return TK.valid_sales(spark, base).groupBy("cwl_id", "valid_issue").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("total_cost").cast("long").alias("sales"),
        F.count_distinct("province").cast("int").alias("provinces"))


NATIONAL_ISSUE_SALES_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT cwl_id, valid_issue, count(*) AS tickets, CAST(sum(total_cost) AS BIGINT) AS sales,
       CAST(count(DISTINCT province) AS INTEGER) AS provinces
FROM sales GROUP BY cwl_id, valid_issue
"""


def province_game_day_sales(spark: SparkSession, base: str) -> DataFrame:
    sales = TK.valid_sales(spark, base).withColumn("sale_day", C.sale_day(F.col("order_datetime")))
    return _totals(sales, "province", "cwl_id", "sale_day")


TREND_DAYS = 7


def daily_sales_trend(spark: SparkSession, base: str, days: int = TREND_DAYS) -> DataFrame:
    """Valid tickets and sales per game and sale day, with the trailing ``days``-day
    sales total and daily average, across the three feeds."""
    return sales_trend(TK.valid_sales(spark, base), days)


def sales_trend(sales: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Per game and sale day: tickets, sales, and the sales of the ``days`` calendar
    days ending that day (days without sales count as 0) with their daily average.

    The window runs over per-day totals, so each game's window partition holds
    one row per sale day however busy the game is.
    """
    dated = sales.withColumn("sale_day", C.parse_day(F.col("order_datetime")))
    per_day = _totals(dated.where(F.col("sale_day").isNotNull()), "cwl_id", "sale_day")
    trailing = Window.partitionBy("cwl_id").orderBy(F.unix_date(F.col("sale_day"))) \
        .rangeBetween(-(days - 1), 0)
    total = F.sum("sales").over(trailing)
    return per_day.select(
        "cwl_id", F.date_format("sale_day", "yyyy-MM-dd").alias("sale_day"), "tickets", "sales",
        total.cast("long").alias("trailing_sales"),
        (total / F.lit(days)).cast("double").alias("trailing_daily_avg"))


def station_game_mix(spark: SparkSession, base: str) -> DataFrame:
    """Each station's sales per game and that game's share of the station's sales."""
    return game_mix(TK.valid_sales(spark, base))


def game_mix(sales: DataFrame) -> DataFrame:
    """Tickets and sales per (station, game), and the game's share of the station's sales.

    Totals are aggregated per (station, game) first; the station total is a
    window over those few rows per station, not over tickets.
    """
    per = _totals(sales, "station_id", "cwl_id")
    station_total = F.sum("sales").over(Window.partitionBy("station_id"))
    return per.withColumn("share", F.try_divide(F.col("sales").cast("double"), station_total))


PROVINCE_GAME_DAY_SALES_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT province, cwl_id, translate(substr(order_datetime, 1, 10), '/', '-') AS sale_day,
       count(*) AS tickets, CAST(sum(total_cost) AS BIGINT) AS sales
FROM sales GROUP BY ALL
"""

STATION_DAILY_SALES_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT station_id, translate(substr(order_datetime, 1, 10), '/', '-') AS sale_day,
       count(*) AS tickets, CAST(sum(total_cost) AS BIGINT) AS sales
FROM sales GROUP BY ALL
"""

SALES_BY_PLAY_TYPE_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT cwl_id, play_type, count(*) AS lines, CAST(sum(total_num) AS BIGINT) AS bets,
       CAST(sum(line_cost) AS BIGINT) AS sales
FROM sale_lines GROUP BY ALL
"""


SALES_BY_MULTIPLE_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT cwl_id, times AS multiple, count(*) AS lines, CAST(sum(line_cost) AS BIGINT) AS sales
FROM sale_lines GROUP BY ALL
"""

ADVANCE_SALE_PROFILE_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT cwl_id, CAST(TRY_CAST(valid_issue AS BIGINT) - TRY_CAST(sell_issue AS BIGINT) AS INTEGER) AS "offset",
       count(*) AS rows, CAST(sum(total_cost) AS BIGINT) AS sales
FROM sales GROUP BY ALL
"""

TOP_STATIONS_BY_SALES_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT cwl_id, CAST(rnk AS INTEGER) AS rank, station_id, sales FROM (
  SELECT cwl_id, station_id, CAST(sum(total_cost) AS BIGINT) AS sales,
         row_number() OVER (PARTITION BY cwl_id
                            ORDER BY sum(total_cost) DESC NULLS LAST, station_id ASC NULLS FIRST) AS rnk
  FROM sales GROUP BY cwl_id, station_id)
WHERE rnk <= 10
"""

HOURLY_SALES_CURVE_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT cwl_id, hour, tickets, sales, sales / sum(sales) OVER (PARTITION BY cwl_id) AS share FROM (
  SELECT cwl_id, TRY_CAST(substr(order_datetime, 12, 2) AS INTEGER) AS hour, count(*) AS tickets,
         CAST(sum(total_cost) AS BIGINT) AS sales
  FROM sales GROUP BY ALL)
"""

UNDECODABLE_TICKETS_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT 'bj' AS feed, r.trasn AS id, r.cwl_id, CAST(b.bad_position AS INTEGER) AS position
FROM bj_bad b JOIN bj_rows r ON r.rid = b.rid WHERE r.cwl_id IS NOT NULL
UNION ALL
SELECT 'fj', r.serial, r.cwl_id, CAST(b.bad_position AS INTEGER)
FROM fj_bad b JOIN fj_rows r ON r.rid = b.rid
"""

BET_COUNT_MISMATCHES_SQL = "WITH " + TK.sales_cte_sql() + """,
fj_decoded AS (
  SELECT r.rid, r.serial, r.cwl_id, r.valid_issue, TRY_CAST(r.bet_total AS BIGINT) AS declared,
         CASE WHEN bool_or(l.rid IS NOT NULL AND (l.times IS NULL OR l.total_num IS NULL)) THEN NULL
              ELSE coalesce(sum(CAST(l.times AS BIGINT) * l.total_num), 0) END AS decoded
  FROM fj_rows r LEFT JOIN fj_lines l ON l.rid = r.rid
  WHERE r.rid NOT IN (SELECT rid FROM fj_bad) GROUP BY ALL
),
yn_decoded AS (
  SELECT r.rid, r.cwl_id, r.valid_issue, TRY_CAST(r.ordernum AS BIGINT) AS declared,
         CASE WHEN bool_or(l.rid IS NOT NULL AND (l.times IS NULL OR l.total_num IS NULL)) THEN NULL
              ELSE coalesce(sum(CAST(l.times AS BIGINT) * l.total_num), 0) END AS decoded
  FROM yn_rows r LEFT JOIN yn_lines l ON l.rid = r.rid
  WHERE r.rid NOT IN (SELECT rid FROM yn_bad) GROUP BY ALL
)
SELECT 'fj' AS feed, serial AS id, cwl_id, valid_issue, declared, decoded FROM fj_decoded
WHERE declared <> decoded
UNION ALL
SELECT 'yn', NULL, cwl_id, valid_issue, declared, decoded FROM yn_decoded WHERE declared <> decoded
"""

STAKE_MISMATCH_TICKETS_SQL = "WITH " + TK.beijing_cte_sql() + """,
per_draw AS (
  SELECT r.rid,
         CASE WHEN bool_or(l.rid IS NOT NULL AND (l.times IS NULL OR l.total_num IS NULL)) THEN NULL
              ELSE coalesce(sum(CAST(2 * l.times * l.total_num AS BIGINT)), 0) END AS cost
  FROM bj_rows r LEFT JOIN bj_slot_lines l ON l.rid = r.rid
  WHERE r.cwl_id IS NOT NULL AND r.rid NOT IN (SELECT rid FROM bj_bad) GROUP BY r.rid
)
SELECT r.trasn, r.traprod, r.etl_date, r.iscancel, r.draws, r.traamt,
       CAST(greatest(r.draws, 0) AS BIGINT) * p.cost AS expected
FROM per_draw p JOIN bj_rows r ON r.rid = p.rid
WHERE CAST(trunc(r.traamt) AS BIGINT) <> CAST(greatest(r.draws, 0) AS BIGINT) * p.cost
"""


TICKET_PLAY_COMBOS_SQL = "WITH " + TK.sales_cte_sql() + """,
combos AS (
  SELECT s.feed, s.rid, s.valid_issue, s.cwl_id, s.total_cost,
         coalesce(array_to_string(list_sort(list_distinct(
           list(TRY_CAST(l.play_type AS INTEGER)) FILTER (WHERE TRY_CAST(l.play_type AS INTEGER) IS NOT NULL))),
           ','), '') AS combo
  FROM sales s LEFT JOIN sale_lines l ON l.feed = s.feed AND l.rid = s.rid AND l.valid_issue = s.valid_issue
  GROUP BY s.feed, s.rid, s.valid_issue, s.cwl_id, s.total_cost
)
SELECT cwl_id, combo, count(*) AS tickets, CAST(sum(total_cost) AS BIGINT) AS sales FROM combos GROUP BY ALL
"""

KENO_PICK_DISTRIBUTION_SQL = "WITH " + TK.sales_cte_sql() + """
SELECT CASE WHEN province = '11' THEN TRY_CAST(play_type AS INTEGER)
            WHEN play_type = '200' THEN 10 ELSE TRY_CAST(play_type AS INTEGER) - 200 END AS pick,
       """ + count_numbers_sql("bet_number") + """ AS numbers,
       count(*) AS boards, CAST(sum(total_num) AS BIGINT) AS bets, CAST(sum(line_cost) AS BIGINT) AS sales
FROM sale_lines WHERE cwl_id = '90016' AND province IN ('11', '35')
GROUP BY ALL
"""


def _feed_days(spark: SparkSession, base: str):
    yield "bj", read_table(spark, base, "bj_tickets"), F.col("etl_date")
    yield "fj", read_table(spark, base, "fj_tickets"), F.col("etl_date")
    yield "yn", read_table(spark, base, "yn_tickets"), F.col("etl_date")
    yield "pack", read_table(spark, base, "pack_sales"), F.substring(F.col("tratime"), 1, 10)


def duplicate_raw_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows, distinct rows and exact repeats per raw feed and day.

    Identical rows are first counted together (one shuffle on whole rows, with
    map-side combining), then the groups are summed per day.
    """
    out = None
    for feed, df, day in _feed_days(spark, base):
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_day = groups.groupBy(day.alias("day")).agg(
            F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        per_day = per_day.select(F.lit(feed).alias("feed"), "day", "rows", "distinct_rows",
                                 (F.col("rows") - F.col("distinct_rows")).alias("repeats"))
        out = per_day if out is None else out.unionByName(per_day)
    return out


DUPLICATE_RAW_ROWS_SQL = """
WITH feeds AS (
  SELECT 'bj' AS feed, etl_date AS day, count(*) AS n FROM bj_tickets GROUP BY ALL
  UNION ALL SELECT 'fj', etl_date, count(*) FROM fj_tickets GROUP BY ALL
  UNION ALL SELECT 'yn', etl_date, count(*) FROM yn_tickets GROUP BY ALL
  UNION ALL SELECT 'pack', substr(tratime, 1, 10), count(*) FROM pack_sales GROUP BY ALL
), distinct_rows AS (
  SELECT 'bj' AS feed, etl_date AS day, count(*) AS d FROM (SELECT DISTINCT * FROM bj_tickets) GROUP BY ALL
  UNION ALL SELECT 'fj', etl_date, count(*) FROM (SELECT DISTINCT * FROM fj_tickets) GROUP BY ALL
  UNION ALL SELECT 'yn', etl_date, count(*) FROM (SELECT DISTINCT * FROM yn_tickets) GROUP BY ALL
  UNION ALL SELECT 'pack', substr(tratime, 1, 10), count(*) FROM (SELECT DISTINCT * FROM pack_sales) GROUP BY ALL
)
SELECT f.feed, f.day, CAST(f.n AS BIGINT) AS rows, CAST(d.d AS BIGINT) AS distinct_rows,
       CAST(f.n - d.d AS BIGINT) AS repeats
FROM feeds f JOIN distinct_rows d ON f.feed = d.feed AND f.day IS NOT DISTINCT FROM d.day
"""


def late_arrivals_report(spark: SparkSession, base: str, late_days: int = 2) -> DataFrame:
    """Per feed and load day: rows, rows loaded ``late_days`` or more after sale, worst delay."""
    out = None
    for feed, table, time_col in (("bj", "bj_tickets", "tratime"), ("fj", "fj_tickets", "sale_time"),
                                  ("yn", "yn_tickets", "sales_time")):
        df = read_table(spark, base, table, columns=["etl_date", time_col])
        lag = F.datediff(C.parse_day("etl_date"), C.parse_day(time_col))
        per = df.select("etl_date", lag.alias("lag")).groupBy("etl_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("lag") >= late_days).cast("long")).alias("late_rows"),
            F.max("lag").cast("int").alias("max_lag"))
        per = per.select(F.lit(feed).alias("feed"), "etl_date", "rows", "late_rows", "max_lag")
        out = per if out is None else out.unionByName(per)
    return out


LATE_ARRIVALS_REPORT_SQL = """
WITH lags AS (
  SELECT 'bj' AS feed, etl_date,
         date_diff('day', try_cast(substr(tratime, 1, 10) AS DATE), try_cast(etl_date AS DATE)) AS lag
  FROM bj_tickets
  UNION ALL SELECT 'fj', etl_date,
         date_diff('day', try_cast(substr(sale_time, 1, 10) AS DATE), try_cast(etl_date AS DATE))
  FROM fj_tickets
  UNION ALL SELECT 'yn', etl_date,
         date_diff('day', try_cast(substr(sales_time, 1, 10) AS DATE), try_cast(etl_date AS DATE))
  FROM yn_tickets
)
SELECT feed, etl_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag >= 2) AS BIGINT) AS late_rows, CAST(max(lag) AS INT) AS max_lag
FROM lags GROUP BY feed, etl_date
"""


# Relative standard deviation asked of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_boards_per_issue(spark: SparkSession, base: str) -> DataFrame:
    """Boards per game and issue, and an approximate count of distinct number sets."""
    lines = TK.valid_lines(spark, base)
    value = F.concat_ws(" ", F.col("play_type"),
                        F.array_join(F.split(F.trim(F.col("bet_number")), " +"), " "))
    per = lines.groupBy("cwl_id", "valid_issue").agg(
        F.count(F.lit(1)).alias("boards"),
        F.approx_count_distinct(value, DISTINCT_RSD).alias("_approx"))
    return per.select("cwl_id", "valid_issue", "boards",
                      F.least(F.col("_approx"), F.col("boards")).cast("double").alias("distinct_boards"))


def approx_stake_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile of valid ticket cost per game."""
    return TK.valid_sales(spark, base).groupBy("cwl_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("total_cost", 0.5, QUANTILE_ACCURACY).cast("long").alias("p50"),
        F.percentile_approx("total_cost", 0.95, QUANTILE_ACCURACY).cast("long").alias("p95"))


def approx_active_stations_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct selling stations per province and sale day."""
    sales = TK.valid_sales(spark, base).withColumn("sale_day", C.sale_day(F.col("order_datetime")))
    return sales.groupBy("province", "sale_day").agg(
        F.approx_count_distinct("station_id", DISTINCT_RSD).cast("double").alias("stations"))


def undecodable_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Terminal and Fujian tickets with a board the rules cannot price, and its position.

    The rejected tickets are stored with their whole raw rows, one table for each feed.
    """
    out = run_dir(spark, "undecodable")

    def kept(feed: str, rejects: DataFrame, serial: str) -> DataFrame:
        rejects.write.parquet(f"{out}/{feed}")
        return spark.read.schema(rejects.schema).parquet(f"{out}/{feed}").select(
            F.lit(feed).alias("feed"), F.col(serial).alias("id"), "cwl_id", F.col("bad_position").alias("position"))

    no_rule = B.first_undecodable(F.col("bets"))
    bj = K.beijing_rejects(TK.beijing_priced(spark, base).where("cwl_id IS NOT NULL AND bad_position IS NOT NULL")
                           .withColumn("bad_position", no_rule).where("bad_position IS NOT NULL"))
    fj = K.fujian_rejects(K.fujian_priced(read_table(spark, base, "fj_tickets")))
    return kept("bj", bj, "trasn").unionByName(kept("fj", fj, "serial"))


def stake_mismatch_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Decodable terminal tickets whose stake differs from draws × the priced boards."""
    priced = TK.beijing_priced(spark, base).where("reject_reason IS NULL")
    per_draw = F.aggregate(F.col("bets")["total_cost"], F.lit(0).cast("long"),
                           lambda acc, x: acc + x.cast("long"))
    expected = F.greatest(F.col("draws"), F.lit(0)).cast("long") * per_draw
    return priced.select("trasn", "traprod", "etl_date", "iscancel", "draws", "traamt",
                         expected.alias("expected")) \
        .where(C.whole_amount(F.col("traamt")) != F.col("expected"))


def bet_count_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Provincial rows whose declared bet count differs from their priced boards."""
    def decoded(bets):
        return F.aggregate(bets, F.lit(0).cast("long"),
                           lambda acc, b: acc + b["times"].cast("long") * b["total_num"].cast("long"))

    fj = K.fujian_priced(read_table(spark, base, "fj_tickets")).where(F.col("bad_position").isNull()) \
        .select(F.lit("fj").alias("feed"), F.col("serial").alias("id"), "cwl_id", "valid_issue",
                C.to_long(F.col("bet_total")).alias("declared"), decoded(F.col("bets")).alias("decoded"))
    yn = K.yunnan_priced(read_table(spark, base, "yn_tickets")).where(F.col("bad_position").isNull()) \
        .select(F.lit("yn").alias("feed"), F.lit(None).cast("string").alias("id"), "cwl_id", "valid_issue",
                C.to_long(F.col("ordernum")).alias("declared"), decoded(F.col("bets")).alias("decoded"))
    return fj.unionByName(yn).where(F.col("declared") != F.col("decoded"))


def fujian_repair_trace(spark: SparkSession, base: str) -> DataFrame:
    """Every Fujian row with its original and repaired bet text and whether the repair applied."""
    return K.fujian_repair_trace(read_table(spark, base, "fj_tickets"))


FUJIAN_REPAIR_TRACE_SQL = """
SELECT serial, valid_issue, cwl_id, bet_number,
       CASE WHEN applies THEN replace(bet_number, '^', '$') ELSE bet_number END AS repaired_text,
       CASE WHEN applies THEN 'true' ELSE 'false' END AS repaired,
       play_serial_number AS play
FROM (SELECT *, coalesce(cwl_id = '90016' AND play_serial_number = '6'
                         AND starts_with(trim(bet_number), '20'), false) AS applies
      FROM fj_tickets)
"""
