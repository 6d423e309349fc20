"""Exports: row ranges as JSON Lines written by the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.ordering import range_by_key
from tabflow.plans.tables import STAGED, share, table
from tabflow.session import scratch_path
from tabflow.sources.json_records import to_json_records, write_json_lines


def export_slice(source: DataFrame, key: str, lo: int, hi: int, path: str, start: int = 1) -> DataFrame:
    """Write the rows at positions ``(lo, hi]`` of ``key`` order as JSON Lines.

    Each record is an object over all source columns (nulls as JSON null);
    the position is not exported. Returns key and record, read back from the
    written folder.
    """
    rows = range_by_key(source, key, lo, hi, start=start, name="_position").drop("_position")
    write_json_lines(to_json_records(rows, columns=source.columns), path)
    spark = source.sparkSession
    back = spark.read.text(path)
    return back.select(F.get_json_object("value", f"$.{key}").cast("bigint").alias(key), F.col("value").alias("record"))


def holdout_json_export(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None,
                        path: str | None = None) -> DataFrame:
    """The staging rows after the first 80% by id, as JSON records in a folder."""
    s = table(spark, root, STAGED)
    n = s.count()
    lo = share(n, 80) if lo is None else lo
    hi = n if hi is None else hi
    return export_slice(s, "id", lo, hi, path or scratch_path(spark, "holdout-json"))
