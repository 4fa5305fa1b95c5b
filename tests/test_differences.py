"""Differences between two versions of a table against a plain count of rows; all rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from drawmart.operators import differences

SCHEMA = "dt string, serial string, cost int, lines map<string,string>"


def frame(spark, rows, parts=3):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def plain(row):
    *values, lines = row
    return (*values, None if lines is None else tuple(sorted(dict(lines).items())))


def check(spark, before, after):
    got = differences.changed_rows(frame(spark, before), frame(spark, after, 5), "dt").collect()
    one, two = Counter(map(plain, before)), Counter(map(plain, after))
    wanted = sorted([(*r, one[r], two[r]) for r in one | two if one[r] != two[r]], key=str)
    assert sorted([(*plain(r[:4]), *r[4:]) for r in got], key=str) == wanted
    return wanted


ROWS = [(f"2026-05-{d:02}", f"{i}", i % 3, {"0": "a", "1": None if i % 4 else "b"}) for d in range(1, 6) for i in range(40)]
ROWS += [(None, None, None, None)] * 3 + [("2026-05-01", "no lines", 1, {})] * 2


@pytest.mark.parametrize("change", [
    lambda r: r[::-1],  # the same rows in another order
    lambda r: [(*x[:3], dict(reversed(x[3].items())) if x[3] else x[3]) for x in r],
    lambda r: r[1:], lambda r: r + r[7:8], lambda r: [(*r[5][:2], 99, r[5][3]), *r[:5], *r[6:]],
    lambda r: [x for x in r if x[0]], lambda r: [x for x in r if x[0] != "2026-05-03"], lambda r: r + [r[-1]] * 2, lambda r: []])
def test_every_kind_of_change(spark, change):
    wanted = check(spark, ROWS, change(ROWS))
    assert bool(wanted) == (Counter(map(plain, ROWS)) != Counter(map(plain, change(ROWS))))
    if len(wanted) == 1:
        check(spark, change(ROWS), ROWS)


def test_stored_digests_name_the_partitions_to_read(spark, scratch):
    before, after = frame(spark, ROWS), frame(spark, [r for r in ROWS if r[:2] != ("2026-05-02", "7")])
    digests = []
    for name, version in (("a", before), ("b", after)):
        differences.row_digests(version, "dt").write.parquet(f"{scratch}/{name}")
        digests.append(spark.read.parquet(f"{scratch}/{name}"))
    rows = differences.changed_rows(before, after, "dt", digests)
    assert [(r.serial, r.copies_before, r.copies_after) for r in rows.collect()] == [("7", 1, 0)]
    assert "2026-05-02" in rows._jdf.queryExecution().toString() and "2026-05-03" not in rows._jdf.queryExecution().toString()


def test_only_selected_columns_are_shuffled(spark):
    rows = differences.changed_rows(frame(spark, ROWS), frame(spark, ROWS[1:]), "dt").select("serial", "copies_after")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    matched = next(line for line in plan.splitlines() if "Aggregate [" in line)
    assert "serial" in matched and "cost" not in matched and "lines" not in matched
    assert [tuple(r) for r in rows.collect()] == [("0", 0)]
