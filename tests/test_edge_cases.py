"""Small inputs with known answers for the core operators."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from tabflow.operators import compare, features, models, ordering
from tabflow.session import fresh_database
from tabflow.sources import catalog
from tabflow.sources.json_records import to_json_records

NAN = float("nan")


def test_new_rows_null_safe_and_strict(spark):
    src = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (2.0,), (None,), (NAN,)], "k double")
    tgt = spark.createDataFrame([(1.0,), (None,), (NAN,)], "k double")
    safe = sorted(r.k for r in compare.new_rows(src, tgt, ["k"], null_safe=True).collect())
    strict = compare.new_rows(src, tgt, ["k"], null_safe=False).collect()
    assert safe == [2.0, 2.0]
    assert sorted((r.k is None, r.k) for r in strict) == [(False, 2.0), (False, 2.0), (True, None)]


def test_new_rows_keeps_source_column_order(spark):
    src = spark.createDataFrame([(1, 10, 20), (2, 11, 21)], "id int, a int, b int")
    tgt = spark.createDataFrame([(10, 20)], "a int, b int")
    out = compare.new_rows(src, tgt, ["a", "b"])
    assert out.columns == ["id", "a", "b"]
    assert [tuple(r) for r in out.collect()] == [(2, 11, 21)]


def test_append_by_name_and_by_position(spark):
    db = fresh_database(spark, "edge")
    for how, expected in (("name", (10, 20)), ("position", (20, 10))):
        name = f"{db}.t_{how}"
        catalog.overwrite_table(spark.createDataFrame([(1, 2)], "a int, b int"), name)
        row = spark.createDataFrame([(20, 10)], "b int, a int")
        assert catalog.append_table(row, name, by=how) == 1
        got = {tuple(r) for r in catalog.read_table(spark, name).collect()}
        assert got == {(1, 2), expected}


def test_append_by_name_rejects_other_columns(spark):
    name = f"{fresh_database(spark, 'edge')}.t"
    catalog.overwrite_table(spark.createDataFrame([(1, 2)], "a int, b int"), name)
    with pytest.raises(ValueError, match="missing \\['b'\\].*unexpected \\['c'\\]"):
        catalog.append_table(spark.createDataFrame([(1, 2)], "a int, c int"), name)
    assert catalog.read_table(spark, name).count() == 1


def test_incremental_load_then_rerun(spark):
    from tabflow.plans.loads import incremental_load

    rows = spark.range(12000).select(F.col("id"), (F.col("id") % 97).alias("v"))
    name = f"{fresh_database(spark, 'edge')}.t"
    catalog.overwrite_table(rows.where("id < 9000"), name)
    first = incremental_load(rows, name, keys=["id", "v"], percent=None)
    assert first.appended == 3000 and first.rows.count() == 3000
    assert catalog.read_table(spark, name).count() == 12000
    assert incremental_load(rows, name, keys=["id", "v"], percent=None).appended == 0


@pytest.mark.parametrize("start,before,after", [(1, 40000, 10000), (0, 40001, 9999)])
def test_position_slices(spark, start, before, after):
    df = spark.range(50000).repartition(7)
    indexed = ordering.with_row_index(df, ["id"], name="n", start=start)
    assert ordering.slice_rows(indexed, "n", hi=40000).count() == before
    assert ordering.slice_rows(indexed, "n", lo=40000, hi=50000).count() == after


def test_json_record_keeps_nulls(spark):
    rec = to_json_records(spark.createDataFrame([(1, None)], "a int, b int")).first().record
    assert json.loads(rec) == {"a": 1, "b": None}


def test_dictionary_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    d = {r.value: r.code for r in features.category_dictionary(df, ["v"]).collect()}
    assert d == {"c": 0.0, "a": 1.0, "b": 2.0}
    fitted = features.fit_indexers(df.where("v is not null"), ["v"]).labelsArray[0]
    assert list(fitted) == ["c", "a", "b"]


def test_numbers_are_coded_as_text(spark):
    df = spark.createDataFrame([(2.0,), (10.0,), (1.0,)], "v double").select(F.col("v").cast("string").alias("v"))
    d = {r.value: r.code for r in features.category_dictionary(df, ["v"]).collect()}
    assert d == {"1.0": 0.0, "10.0": 1.0, "2.0": 2.0}


def test_label_codes_fitted_once_on_train(spark):
    spec = models.ModelSpec(features=("x",), categorical=(), target="y", task="classification")
    train = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b")], "x double, y string")
    test = spark.createDataFrame([(1.0, "b"), (2.0, "b"), (3.0, "a"), (4.0, "z")], "x double, y string")
    enc = models.Encoders(spec, features.fit_indexers(train.withColumn("c", F.lit("k")), ["c"]),
                          models.StringIndexer(inputCol="y", outputCol="label", stringOrderType="frequencyDesc").fit(train))
    assert enc.classes == ["a", "b"]
    coded = enc.label.copy().setHandleInvalid("keep").transform(test).collect()
    codes = {(r.x, r.y): r.label for r in coded}
    assert codes[(3.0, "a")] == 0.0 and codes[(1.0, "b")] == 1.0


def test_new_rows_float_keys_follow_spark_equality(spark):
    src = spark.createDataFrame([(-0.0,), (NAN,), (1.5,), (1e300,)], "k double")
    tgt = spark.createDataFrame([(0.0,), (NAN,), (1e300,)], "k double")
    assert [r.k for r in compare.new_rows(src, tgt, ["k"]).collect()] == [1.5]
    assert [r.k for r in compare.new_rows(src, tgt, ["k"], null_safe=False).collect()] == [1.5]


def test_restrict_to_source_keys_keeps_matching_rows(spark):
    tgt = spark.createDataFrame([(1, None), (2, 2.0), (3, NAN), (4, 4.0)], "id int, k double")
    src = spark.createDataFrame([(None,), (NAN,), (5.0,)], "k double")
    assert sorted(r.id for r in compare.restrict_to_source_keys(tgt, src, ["k"]).collect()) == [1, 3]


def test_sql_parameters_are_bound(spark):
    from tabflow.sources.sql import run_sql, select_all_ordered

    spark.range(10).createOrReplaceTempView("ten_rows")
    assert [r.id for r in run_sql(spark, select_all_ordered("ten_rows", "id DESC"), {"n": 3}).collect()] == [9, 8, 7]
    assert run_sql(spark, select_all_ordered("ten_rows", "id", limit=False)).count() == 10
    quoted = run_sql(spark, "SELECT :v AS v", {"v": "x' OR '1'='1"}).first().v
    assert quoted == "x' OR '1'='1"
