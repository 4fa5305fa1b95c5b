"""Facts and stations in matching buckets join like the plain star join, without a shuffle."""

from __future__ import annotations

import uuid

from drawmart.operators import fact as FT
from drawmart.sources import sinks


def test_bucketed_join_moves_no_facts(spark):
    run = uuid.uuid4().hex[:8]
    facts = spark.createDataFrame([(i, None if i % 50 == 0 else i % 7, 1 + i % 3) for i in range(500)],
                                  "cs_ticket_code long, cs_s_fk long, cs_issue_fk long")
    stations = spark.createDataFrame([(i, f"{i}$x") for i in range(1, 6)] + [(3, "3$again")], "s_pk long, s_province string")
    issues = spark.createDataFrame([(1, "a", "b", "c"), (2, "d", "e", "f")],
                                   "issue_pk long, issue_name string, issue_dayofyear string, issue_playmode string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = FT.join_star_by_bucket(sinks.write_bucketed(facts, f"facts_{run}", "cs_s_fk", 4), issues,
                                        sinks.write_bucketed(stations, f"stations_{run}", "s_pk", 4))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
        wanted = FT.join_star(facts, issues, stations).select(*joined.columns)
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, wanted.collect()))
        assert joined.count() > 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for table in ("facts", "stations"):
            spark.sql(f"DROP TABLE IF EXISTS {table}_{run}")
