"""Lookups in a clustered table: the right rows, and few of them read; all tickets are made up."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq

from drawmart.plans import lookup_jobs
from drawmart.sources.clustering import write_clustered

SCHEMA = "province string, cwl_id string, ticket string, station_id string, valid_issue string, " \
         "order_datetime string, total_cost long, status string"


def share_read(folder, column, value):
    """Share of the rows in row groups whose value range holds ``value``."""
    read = total = 0
    for file in glob.glob(f"{folder}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index(column)
        for i in range(meta.num_row_groups):
            group, known = meta.row_group(i), meta.row_group(i).column(at).statistics
            total += group.num_rows
            read += group.num_rows * (known is None or not known.has_min_max or known.min <= value <= known.max)
    return read / total


def test_each_lookup_reads_a_small_part(spark, scratch):
    rng = random.Random(2)
    # One outlet sells a tenth of all tickets.
    rows = [("11", "10002", f"{i % 29000}", "11000888" if i % 10 == 0 else f"{rng.randrange(11000000, 11000900)}",
             f"2026{rng.randrange(1, 300):03}", "2026-05-01 10:00:00", 2, "01"[i % 9 == 0]) for i in range(30000)]
    rows += [("35", "90016", "1", None, "2026041", None, None, "0"), ("35", "90016", "2", "11000777", None, None, None, "0"),
             ("11", "10002", "both", "11000888", "2026041", None, 2, "1"), ("11", "10002", "both", "11000888", "2026041", None, 2, "1")]
    write_clustered(spark.createDataFrame(rows, SCHEMA), f"{scratch}/t", ["valid_issue", "station_id"], 256)
    stored = spark.read.parquet(f"{scratch}/t")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)
    got = sorted(map(tuple, lookup_jobs.find_tickets(stored, "11000888", "2026041").collect()), key=str)
    assert got == sorted([("station", *r) for r in rows if r[3] == "11000888"]
                         + [("issue", *r) for r in rows if r[4] == "2026041"], key=str)
    assert lookup_jobs.find_tickets(stored, "11", "").collect() == []
    shares = [share_read(f"{scratch}/t", *x) for x in (("station_id", "11000123"), ("valid_issue", "2026041"))]
    assert max(shares) < 0.2, shares
    assert share_read(f"{scratch}/t", "station_id", "11000888") < 0.3
