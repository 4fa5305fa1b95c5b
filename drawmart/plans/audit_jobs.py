"""Official report snapshots and the daily sales audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.operators import audit as A
from drawmart.operators import fact as FT
from drawmart.plans.fact_jobs import _FACTS_SQL, star_fact
from drawmart.session import run_dir
from drawmart.sources import sinks
from drawmart.sources.tables import read_table, table_path


def official_sales_snapshot_job(report: DataFrame, target: str, day: str | None = None) -> DataFrame:
    """Conform the report for one day (or every day) and replace those cur_date partitions."""
    snap = A.official_snapshot(report, day)
    _store_snapshot(snap, target, day)
    return snap


def _store_snapshot(snap: DataFrame, target: str, day: str | None) -> None:
    """Replace the named day as a whole, even by nothing, or else each day that has rows."""
    if day is None:
        sinks.overwrite_dynamic_partitions(snap, target, by=("cur_date",))
    else:
        sinks.overwrite_static_partition(snap, target, cur_date=day)


def official_sales_snapshot(spark: SparkSession, base: str) -> DataFrame:
    out = f"{run_dir(spark, 'official_snapshot')}/snapshot"
    snap = official_sales_snapshot_job(read_table(spark, base, "official_sales"), out)
    return spark.read.schema(snap.schema).parquet(out).select(*A.SNAPSHOT_COLUMNS)


def audit_frame(spark: SparkSession, base: str, day: str | None = None, how: str = "left") -> DataFrame:
    """The reconciliation computed directly (no snapshots stored)."""
    official = A.official_snapshot(read_table(spark, base, "official_sales"), day)
    cube = A.cube_snapshot(star_fact(spark, base), day)
    return A.reconcile(official, cube, how)


def daily_sales_audit_job(spark: SparkSession, report: DataFrame, star: DataFrame, out: str,
                          day: str | None = None, how: str = "left"):
    """Store both snapshots under cur_date, reconcile the stored snapshots, write the
    sorted audit as one headerless GBK CSV file; returns (audit, mismatches).

    Joining the stored snapshots (not the sources) keeps the audit, its
    mismatch list and its CSV consistent with one another.
    """
    official = A.official_snapshot(report, day)
    cube = A.cube_snapshot(star, day)
    _store_snapshot(official, f"{out}/official", day)
    _store_snapshot(cube, f"{out}/cube", day)
    official_s = spark.read.schema(official.schema).parquet(f"{out}/official")
    cube_s = spark.read.schema(cube.schema).parquet(f"{out}/cube")
    if day is not None:
        official_s = official_s.where(F.col("cur_date") == day)
        cube_s = cube_s.where(F.col("cur_date") == day)
    audit = A.reconcile(official_s, cube_s, how)
    sinks.write_report_csv(audit, f"{out}/report_csv", sort_keys=("cur_date",) + A.REPORT_ORDER)
    return audit, A.audit_mismatches(audit)


def daily_sales_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every day's audit: each official row flagged true or false against the fact."""
    audit, _ = daily_sales_audit_job(spark, read_table(spark, base, "official_sales"),
                                     star_fact(spark, base), run_dir(spark, "audit"))
    return audit.select(*A.AUDIT_COLUMNS)


def period_sales_audit(spark: SparkSession, base: str) -> DataFrame:
    """Monthly and yearly audit of the official report against the exported sales cube."""
    cube = spark.read.parquet(table_path(base, "cube_sales")).withColumnsRenamed(
        {"tickets": "cs_ticket_mark", "total_price": "cs_total_price", "ticket_price": "cs_ticket_price"})
    return A.period_audit(A.official_snapshot(read_table(spark, base, "official_sales")), A.cube_snapshot(cube))


def audit_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows whose official sales differ from the cube ticket price, in report order."""
    return A.audit_mismatches(audit_frame(spark, base)).select(
        "gamename", "drawnumber", "provinceid", "sales", "cube_ticket_price", "result", "cur_date")


def reconcile_full_outer(spark: SparkSession, base: str) -> DataFrame:
    """The audit with cube-only keys reported as well (official columns NULL, result false)."""
    return audit_frame(spark, base, how="full").select(*A.AUDIT_COLUMNS)


OFFICIAL_SALES_SNAPSHOT_SQL = """
WITH labelled AS (
  SELECT *, CASE WHEN provinceid = '40' THEN '50' ELSE provinceid END || '$' || provincename AS province
  FROM official_sales
)
SELECT gameid,
       CASE gamename WHEN '快乐8(新)' THEN '快乐8' WHEN '3D' THEN '福彩3D' ELSE gamename END AS gamename,
       '第' || coalesce(drawnumber, '') || '期' AS drawnumber, province AS provinceid, sales,
       datadate AS cur_date
FROM labelled WHERE gameid <> '01000' AND gamename <> '快乐8'
UNION ALL
SELECT DISTINCT '64', gamename, '第' || replace(datadate, '-', '') || '期', province, sales, datadate
FROM labelled WHERE gameid = '01000'
"""


_AUDIT_SQL_BODY = """,
star AS (
  SELECT f.*, i.issue_name, i.issue_dayofyear, i.issue_playmode, s.s_province,
         strftime(try_strptime(i.issue_dayofyear, '%Y年%m月%d日'), '%Y-%m-%d') AS cur_date
  FROM (SELECT * FROM province_facts UNION ALL SELECT * FROM terminal_facts) f
  JOIN issue_dim i ON i.issue_pk = f.issue_fk JOIN station_dim s ON s.s_pk = f.s_fk
  WHERE i.issue_playmode IS NOT NULL
),
sums AS (
  SELECT cur_date, CASE WHEN issue_playmode = '""" + FT.INSTANT_PLAY_MODE + """' THEN issue_dayofyear
                        ELSE issue_name END AS label, s_province,
         CAST(sum(mark) AS BIGINT) AS cube_tickets, CAST(sum(line_price) AS DECIMAL(20, 2)) AS cube_total_price,
         CAST(sum(ticket_price) AS DECIMAL(20, 2)) AS cube_ticket_price
  FROM star GROUP BY ALL
),
cube AS (
  SELECT CASE WHEN strpos(label, '第') > 0 THEN split_part(label, '第', 1) ELSE '即开票' END AS cube_game_name,
         CASE WHEN strpos(label, '第') > 0 THEN substr(label, strpos(label, '第'))
              ELSE '第' || translate(label, '年月日', '') || '期' END AS cube_draw_number,
         s_province AS cube_province, cube_tickets, cube_total_price, cube_ticket_price, cur_date AS cube_date
  FROM sums
),
official AS (""" + OFFICIAL_SALES_SNAPSHOT_SQL + """)
SELECT o.gamename, o.drawnumber, o.provinceid, o.sales, c.cube_game_name, c.cube_draw_number,
       c.cube_province, c.cube_tickets, c.cube_total_price, c.cube_ticket_price,
       CASE WHEN o.sales = c.cube_ticket_price THEN 'true' ELSE 'false' END AS result,
       coalesce(o.cur_date, c.cube_date) AS cur_date
FROM official o {join} cube c
  ON o.cur_date = c.cube_date AND o.gamename = c.cube_game_name
 AND o.drawnumber = c.cube_draw_number AND o.provinceid = c.cube_province
"""

DAILY_SALES_AUDIT_SQL = _FACTS_SQL + _AUDIT_SQL_BODY.replace("{join}", "LEFT JOIN")

RECONCILE_FULL_OUTER_SQL = _FACTS_SQL + _AUDIT_SQL_BODY.replace("{join}", "FULL OUTER JOIN")

AUDIT_MISMATCHES_SQL = """
SELECT gamename, drawnumber, provinceid, sales, cube_ticket_price, result, cur_date
FROM (""" + DAILY_SALES_AUDIT_SQL + """) audit
WHERE result = 'false'
ORDER BY gamename, drawnumber, provinceid
"""
