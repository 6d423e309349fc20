"""Streaming jobs on made-up files: exactly once across a stop and restart."""

from __future__ import annotations

import json
import os

from tabflow.operators.compare import new_rows_by_digest


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_table_rows_are_shuffled_once_as_digests(spark):
    schema = "id long, a string, b double"
    table = spark.createDataFrame([(1, None, 0.0), (2, "x", float("nan")), (2, "x", float("nan"))], schema)
    batch = spark.createDataFrame([(5, None, -0.0), (6, "x", float("nan")), (7, "X", None), (8, "X", None)], schema)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = new_rows_by_digest(batch, table, ["a", "b"])
        assert sorted(r.id for r in fresh.collect()) == [7, 8]
        plan = fresh._jdf.queryExecution().sparkPlan().toString()
        executed = fresh._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        assert "SortMergeJoin" in plan and executed.count("Exchange hashpartitioning(_digest") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_rows_are_compared_by_short_digests(spark):
    schema = "id long, a long, b long, c string, d string"
    table = spark.createDataFrame([(1, None, 5, "xy", ""), (2, 0, 0, None, "z")], schema)
    batch = spark.createDataFrame([(1, 5, None, "xy", ""), (2, None, 5, "x", "y"), (3, None, 5, "xy", None), (4, None, 0, None, "z"),
                                   (5, None, 5, "xy", ""), (6, 0, 0, None, "z"), (7, 0, 0, "z", None), (8, 0, 0, "", "z")], schema)
    fresh = new_rows_by_digest(batch, table, ["a", "b", "c", "d"])
    assert fresh.columns == batch.columns
    assert sorted(r.id for r in fresh.collect()) == [1, 2, 3, 4, 7, 8]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64" in plan and "md5" not in plan
