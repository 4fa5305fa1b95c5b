"""Play-mode rules: names, pick names and first-match classification of labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawmart.functions import columns as C


def play_mode_names(rules: DataFrame) -> DataFrame:
    """Each rule's play name (after the last ``$``) and pick name (second ``-`` segment)."""
    return rules.select("pos", C.play_mode_name(F.col("cp_play_mode")).alias("name"),
                        C.play_pick_name(F.col("cp_play_mode")).alias("pick"))


def winning_rules(labels: DataFrame, rules: DataFrame, key: str = "issue_pk",
                  label: str = "issue_playmode") -> DataFrame:
    """Each label row with the lowest-``pos`` rule whose name occurs in the label, as ``rule``.

    ``rule`` holds ``pos``, ``code`` and ``cp_play_mode``, or is NULL if no rule
    fits. Names are found by an equi-join on the substrings of the distinct
    labels, so no label is held against the whole rule list. An empty rule name
    occurs in every label.
    """
    named = rules.select(C.play_mode_name(F.col("cp_play_mode")).alias("_name"),
                         F.struct("pos", "code", "cp_play_mode").alias("_rule"))
    n = F.char_length("_label")
    subs = (labels.select(F.col(label).alias("_label")).where("_label IS NOT NULL").distinct()
            .select("_label", F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("_s"))
            .select("_label", "_s", F.explode(F.sequence(F.lit(0), n - F.col("_s") + 1)).alias("_l"))
            .select("_label", F.substring("_label", F.col("_s"), F.col("_l")).alias("_name")))
    won = subs.join(named, "_name").groupBy("_label").agg(F.min_by("_rule", "_rule.pos").alias("rule"))
    return labels.select(key, label).join(won, F.col(label) == F.col("_label"), "left").select(key, label, "rule")


def classify_play_mode(labels: DataFrame, rules: DataFrame, key: str = "issue_pk",
                       label: str = "issue_playmode") -> DataFrame:
    """Each label row with the code of the rule that wins it, NULL if none fits."""
    return winning_rules(labels, rules, key, label).select(key, label, F.col("rule.code").alias("code"))
