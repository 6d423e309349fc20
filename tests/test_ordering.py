"""Row numbering, prefix scans and key cuts: exact and independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow.operators import ordering
from tabflow.operators.quality import late_rows


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_row_index_ignores_partitioning(spark, parts):
    df = spark.range(3000).select((F.col("id") * 7919 % 3000).alias("k"), (F.col("id") % 5).alias("g"))
    got = ordering.with_row_index(df.repartition(parts), ["g", "k"], name="p").collect()
    expected = sorted((r.g, r.k) for r in df.collect())
    assert sorted((r.p, r.g, r.k) for r in got) == [(i + 1, g, k) for i, (g, k) in enumerate(expected)]


def test_row_index_splits_a_hot_key(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    out = ordering.with_row_index(df, ["k"], name="p")
    assert sorted(r.p for r in out.collect()) == list(range(1, 20001))


@pytest.mark.parametrize("how", ["sum", "max"])
def test_prefix_scan_matches_brute_force(spark, how):
    rows = [(i, None if i % 7 == 0 else float((i * 37) % 101 - 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(5)
    out = {r.id: r.acc for r in ordering.prefix_scan(df, ["id"], "v", how, "acc").collect()}
    run = None if how == "max" else 0.0
    for i, v in rows:
        assert out[i] == (pytest.approx(run) if run is not None else None), i
        if v is not None:
            run = v if (how == "max" and run is None) else (max(run, v) if how == "max" else run + v)


def test_keys_at_positions_and_head(spark):
    df = spark.range(100).select((F.col("id") * 3).alias("k"))
    assert ordering.keys_at_positions(df, "k", [1, 50, 100, 101]) == {1: 0, 50: 147, 100: 297}
    assert ordering.head_by_key(df, "k", 10).count() == 10
    sliced = ordering.range_by_key(df, "k", 90, 100, start=0).collect()
    assert sorted((r.position, r.k) for r in sliced) == [(p, (p) * 3) for p in range(91, 100)]


def test_top_rows_ranks(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (3,)], "v int")
    got = [tuple(r) for r in ordering.top_rows(df, 3, [F.col("v").desc()]).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 3), (3, 2)]


def test_keys_at_positions_of_shuffled_keys(spark):
    keys = [(i * 7919) % 100003 * 3 - 1000 for i in range(20000)]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    ordered = sorted(keys)
    positions = [1, 2, 50, 9999, 10000, 15001, 19999, 20000, 20001]
    got = ordering.keys_at_positions(df, "k", positions)
    assert got == {p: ordered[p - 1] for p in positions if p <= len(keys)}


def test_keys_at_positions_text_and_nulls_are_numbered(spark):
    text = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    assert ordering.keys_at_positions(text, "k", [1, 3]) == {1: "a", 3: "c"}
    with_null = spark.createDataFrame([(3,), (None,), (1,)], "k long")
    assert ordering.keys_at_positions(with_null, "k", [1, 2]) == {1: None, 2: 1}


def test_first_rows_and_skip_first_with_ties_and_nulls(spark):
    rows = [(i % 4 or None, i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    for n in (0, 1, 13, 38, 40, 50):
        got = [tuple(r) for r in ordering.first_rows(df, n, ["a", "b"]).collect()]
        assert sorted(got, key=str) == sorted(ordered[:n], key=str), n
    left = [tuple(r) for r in ordering.skip_first(df, [F.col("a").asc_nulls_last(), "b"]).collect()]
    assert sorted(left, key=str) == sorted(ordered[1:], key=str)


def test_late_rows_do_not_depend_on_the_time_zone(spark):
    # a made-up time in the hour that New York repeats in autumn
    times = spark.createDataFrame([(1, 1_730_700_000), (2, 1_730_613_000), (3, 1_730_609_400)], "id long, s long")
    rows = times.select("id", F.timestamp_seconds("s").alias("at"))
    found = []
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            late = late_rows(rows, "id", "at", 3600).select("id", F.unix_seconds("at").alias("s"), "lateness_seconds")
            found.append(sorted(tuple(r) for r in late.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert found[0] == found[1] == [(2, 1_730_613_000, 87_000), (3, 1_730_609_400, 90_600)]


@pytest.mark.parametrize("keys", [
    [None, None, 5, 5, 5, -3, 0], [-(1 << 63), (1 << 63) - 1, 0, -1, 1, None], [7] * 9,
    [(i * 2654435761) % (1 << 61) - (1 << 60) for i in range(3000)] + [None] * 5 + [12345] * 40, [None], [],
])
def test_keys_at_positions_of_any_whole_numbers(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "`a key` long")
    ordered = sorted(keys, key=lambda k: (k is not None, k or 0))
    positions = [0, *range(1, 12), 1500, len(keys), len(keys) + 1]
    assert ordering.keys_at_positions(df, "a key", positions) == {
        p: ordered[p - 1] for p in positions if 1 <= p <= len(keys)
    }
