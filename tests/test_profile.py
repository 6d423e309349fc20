"""Sketch error bounds against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabflow.operators import profile
from tests.conftest import dataset


def test_frequent_values_within_bound(spark):
    # a hot value with a third of the rows, then a long tail
    df = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string")).alias("d"))
    exact = {r.d: r.n for r in df.groupBy("d").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r.d: r.approx_rows for r in profile.frequent_values(df.repartition(6), "d", capacity=100).collect()}
    assert set(got) <= set(exact)
    for value, count in exact.items():
        if count >= n / 100:
            assert value in got
    for value, approx in got.items():
        assert abs(approx - exact[value]) <= n / 101 + 1


def test_district_counts_on_staging(spark):
    s = spark.read.parquet(f"{dataset('sf0.01')}/staged_listings.parquet").where("District is not null")
    exact = {r.District: r.n for r in s.groupBy("District").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    got = {r.District: r.approx_rows for r in profile.frequent_values(s, "District", 2000).collect()}
    assert all(v in got for v, c in exact.items() if c >= n / 100)
    assert all(abs(got[v] - exact[v]) <= n / 1000 for v in got)


def test_quantiles_rank_error(spark):
    s = spark.read.parquet(f"{dataset('sf0.01')}/staged_listings.parquet")
    prices = sorted(r.Price for r in s.where("Price is not null and not isnan(Price)").collect())
    n = len(prices)
    out = profile.approx_quantiles(s, "Price", [0.01, 0.5, 0.99], accuracy=10000, name="price").collect()
    last = None
    for r in out:
        at_or_below = sum(1 for p in prices if p <= r.price)
        assert r.price in set(prices)
        assert (r.q - 0.005) * n <= at_or_below <= (r.q + 0.005) * n + 1
        assert last is None or r.price >= last
        last = r.price


def test_distinct_tuples_within_five_percent(spark):
    s = spark.read.parquet(f"{dataset('sf0.01')}/staged_listings.parquet")
    cols = ["SquareFeet", "Bedrooms", "Bathrooms", "Neighborhood", "YearBuilt", "Price"]
    exact = s.select(*cols).distinct().count()
    approx = profile.approx_distinct(s, cols, name="a").first().a
    assert abs(approx - exact) <= 0.05 * exact


def test_column_profile_counts_nan_once(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,), (1.0,)], "x double")
    r = profile.column_profile(df).first()
    assert (r.column, r.type, r.rows, r.nulls, r.distinct_values) == ("x", "double", 4, 1, 2)


def test_price_by_area_report_against_brute_force(spark):
    from tabflow.plans.listings import price_by_area_report

    root = dataset("sf0.01")
    s = spark.read.parquet(f"{root}/staged_listings.parquet").toPandas()
    need = ["SquareFeet", "Bedrooms", "Bathrooms", "Neighborhood", "YearBuilt", "Price"]
    s = s.dropna(subset=need)
    s = s[(s.Price > 0) & (s.Price != float("inf"))]
    s["area"] = s.Neighborhood.str.strip(" \t\n\r\x0b\x0c\xa0").str.lower().map(
        {"rural": "Rural", "suburb": "Suburb", "urban": "Urban"})
    s = s.dropna(subset=["area"])
    got = {r.area: r for r in price_by_area_report(spark, root).collect()}
    assert set(got) == set(s.area)
    for area, g in s.groupby("area"):
        r, prices = got[area], sorted(g.Price)
        assert (r.rows, r.min_price, r.max_price) == (len(g), prices[0], prices[-1])
        assert abs(r.mean_price - g.Price.mean()) < 0.01
        for q, v in ((0.25, r.p25_price), (0.5, r.median_price), (0.75, r.p75_price)):
            at_or_below = sum(1 for p in prices if p <= v)
            assert (q - 0.001) * len(prices) <= at_or_below <= (q + 0.001) * len(prices) + 1
