"""Landed files: selection by modification time, the manifest, the rule document."""

from __future__ import annotations

import datetime as dt
import json
import os

from drawmart.schemas import BJ_TICKETS
from drawmart.sources import files
from rows import bj_frame, bj_row


def _write_day_file(spark, folder, name, rows, when: dt.datetime):
    tmp = f"{folder}/_tmp_{name}"
    bj_frame(spark, rows).coalesce(1).write.option("nullValue", "null").csv(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{tmp}/{part}", f"{folder}/{name}")
    os.utime(f"{folder}/{name}", (when.timestamp(), when.timestamp()))


def test_files_selected_by_modification_day_not_name(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = dt.timezone.utc
    a, b = f"{scratch}/a", f"{scratch}/b"
    _write_day_file(spark, a, "bj_2026-04-26.csv", [bj_row()], dt.datetime(2026, 4, 26, 23, tzinfo=utc))
    _write_day_file(spark, a, "bj_2026-04-27.csv", [bj_row(trasn="2")], dt.datetime(2026, 4, 27, 0, 0, 1, tzinfo=utc))
    _write_day_file(spark, b, "bj_2026-01-01.csv", [bj_row(trasn="3"), bj_row(trasn="3")],
                    dt.datetime(2026, 4, 26, 0, 0, 0, tzinfo=utc))
    got = sorted(r.trasn for r in files.read_files_for_day(spark, [a, b], BJ_TICKETS, "2026-04-26").collect())
    assert got == ["20000000000000000001", "3", "3"]


def test_recent_files_window(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = dt.timezone.utc
    start = dt.datetime(2026, 8, 1, tzinfo=utc)
    for k in range(12):
        _write_day_file(spark, f"{scratch}/in", f"f{k}.csv", [bj_row(trasn=str(k))], start + dt.timedelta(minutes=k))
    got = sorted(int(r.trasn) for r in files.read_recent_files(
        spark, f"{scratch}/in", BJ_TICKETS, "2026-08-01 00:10:00", 5).collect())
    assert got == [6, 7, 8, 9, 10]


def test_manifest_lists_without_reading(spark, scratch):
    folder = f"{scratch}/m"
    os.makedirs(folder)
    with open(f"{folder}/x.csv", "w") as fh:
        fh.write("not,a,ticket\n")
    rows = files.file_manifest(spark, folder).collect()
    assert [(r.name, r.length) for r in rows] == [("x.csv", 13)]


def test_play_mode_document_keeps_order_and_repeats(spark, scratch):
    doc = {"data": [{"_c0": 3, "cp_play_mode": "01$双色球"}, {"_c0": 1, "cp_play_mode": "x"},
                    {"_c0": 2, "cp_play_mode": "x"}]}
    os.makedirs(f"{scratch}/doc")
    with open(f"{scratch}/doc/rules.json", "w", encoding="utf-8") as fh:
        json.dump(doc, fh, ensure_ascii=False, indent=2)
    got = [tuple(r) for r in files.read_play_mode_rules(spark, f"{scratch}/doc").orderBy("pos").collect()]
    assert got == [(0, 3, "01$双色球"), (1, 1, "x"), (2, 2, "x")]
