"""Partition overwrites, appends and compacted writes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from drawmart.sources import sinks


def _frame(spark):
    return spark.createDataFrame([("d1", "g1", 1), ("d1", "g2", 2), ("d2", "g1", 3), ("d2", "g1", 4)],
                                 "dt string, g string, v int")


def _read(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("dt", "g", "v").collect())


def test_dynamic_overwrite_replaces_only_partitions_with_rows(spark, scratch):
    target = f"{scratch}/t"
    sinks.overwrite_dynamic_partitions(_frame(spark), target, by=("dt", "g"))
    update = spark.createDataFrame([("d2", "g1", 9)], "dt string, g string, v int")
    sinks.overwrite_dynamic_partitions(update, target, by=("dt", "g"))
    assert _read(spark, target) == [("d1", "g1", 1), ("d1", "g2", 2), ("d2", "g1", 9)]


def test_static_overwrite_with_empty_input_empties_the_partition(spark, scratch):
    target = f"{scratch}/t"
    sinks.overwrite_dynamic_partitions(_frame(spark), target, by=("dt", "g"))
    empty = _frame(spark).where(F.lit(False)).drop("dt", "g")
    sinks.overwrite_static_partition(empty.withColumn("dt", F.lit("d1")).withColumn("g", F.lit("g1")),
                                     target, dt="d1", g="g1")
    assert _read(spark, target) == [("d1", "g2", 2), ("d2", "g1", 3), ("d2", "g1", 4)]


def test_append_twice_doubles_rows(spark, scratch):
    target = f"{scratch}/t"
    sinks.append_rows(_frame(spark), target, by=("dt",))
    sinks.append_rows(_frame(spark).where(F.col("dt") == "d2"), target, by=("dt",))
    got = _read(spark, target)
    assert got.count(("d2", "g1", 3)) == 2 and got.count(("d1", "g1", 1)) == 1


def test_compacted_write_caps_files_per_partition(spark, scratch):
    target = f"{scratch}/t"
    df = spark.range(2000).select((F.col("id") % 3).cast("string").alias("dt"), F.col("id"))
    sinks.write_compacted(df.repartition(16), target, files=2, by=("dt",))
    for part in os.listdir(target):
        if part.startswith("dt="):
            data = [f for f in os.listdir(f"{target}/{part}") if f.endswith(".parquet")]
            assert 1 <= len(data) <= 2
    assert spark.read.parquet(target).count() == 2000


def test_single_csv_export_keeps_spaces_and_one_part(spark, scratch):
    out = f"{scratch}/csv"
    df = spark.createDataFrame([(" a ", 1), ("b", 2)], "k string, n int").repartition(3)
    sinks.write_single_csv(df, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.schema("k string, n int").options(**sinks.CSV_TEXT_OPTIONS).csv(out)
    assert sorted(tuple(r) for r in back.collect()) == [(" a ", 1), ("b", 2)]
