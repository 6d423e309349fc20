"""Spark's CSV reader with a header: declared, inferred and text schemas."""

from __future__ import annotations

from tabflow.sources.csv_files import read_csv, write_csv


def test_inference_widens_small_integers(spark, tmp_path):
    df = spark.createDataFrame([(1, "a, b", 2.5), (2, 'say "hi"', None)], "n bigint, s string, x double")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"))
    assert dict(back.dtypes) == {"n": "bigint", "s": "string", "x": "double"}
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a, b", 2.5), (2, 'say "hi"', None)]
    text = read_csv(spark, str(tmp_path / "out"), infer=False)
    assert set(dict(text.dtypes).values()) == {"string"}
    declared = read_csv(spark, str(tmp_path / "out"), schema="n int, s string, x double")
    assert dict(declared.dtypes)["n"] == "int"
