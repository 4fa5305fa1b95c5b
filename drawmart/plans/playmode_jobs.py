"""Reports over the play-mode rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drawmart.operators import playmodes as PM
from drawmart.sources.tables import read_table


def play_mode_names(spark: SparkSession, base: str) -> DataFrame:
    return PM.play_mode_names(read_table(spark, base, "play_modes"))


def classify_play_mode(spark: SparkSession, base: str) -> DataFrame:
    """Every issue with the code of the first play-mode rule its label contains."""
    return PM.classify_play_mode(read_table(spark, base, "issue_dim", ["issue_pk", "issue_playmode"]),
                                 read_table(spark, base, "play_modes"))


CLASSIFY_PLAY_MODE_SQL = """
WITH rules AS (
  SELECT pos, code, string_split(cp_play_mode, '$')[-1] AS name FROM play_modes
)
SELECT i.issue_pk, i.issue_playmode, arg_min(r.code, r.pos) AS code
FROM issue_dim i LEFT JOIN rules r ON contains(i.issue_playmode, r.name)
GROUP BY i.issue_pk, i.issue_playmode
"""


PLAY_MODE_NAMES_SQL = """
SELECT pos, string_split(cp_play_mode, '$')[-1] AS name,
       CASE WHEN strpos(cp_play_mode, '-') = 0 THEN NULL
            WHEN length(split_part(cp_play_mode, '-', 2)) > 2
              THEN left(split_part(cp_play_mode, '-', 2), length(split_part(cp_play_mode, '-', 2)) - 2)
            ELSE '' END AS pick
FROM play_modes
"""
