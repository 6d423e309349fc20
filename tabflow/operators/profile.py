"""Column profiles and one-pass sketches: counts, quantiles, distinct tuples.

The sketches bound their memory whatever the table size:

- ``frequent_values``: Spark's ``approx_top_k``, tracking five times as many values
  as it reports.
- ``approx_quantiles``: Spark's ``percentile_approx``, whose rank error is at
  most ``1 / accuracy`` of the row count.
- ``approx_distinct``: HyperLogLog++ (``approx_count_distinct``) over the
  tuple and its null mask.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(c: str) -> str:
    return f"`{c}`"


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: column, type, rows, nulls, distinct_values (exact).

    Each column is counted on a scan of its own, by value first, so that repeated values
    collapse before the shuffle.
    """
    def profile(name: str, kind: str) -> DataFrame:
        values = df.groupBy(F.col(_q(name)).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        total = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
        nulls = F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        return values.agg(total.alias("rows"), nulls.alias("nulls"), F.count("v").alias("distinct_values")).select(
            F.lit(name).alias("column"), F.lit(kind).alias("type"), "rows", "nulls", "distinct_values")

    return reduce(DataFrame.unionAll, [profile(name, kind) for name, kind in df.dtypes])


def frequent_values(df: DataFrame, column: str, capacity: int = 2000, name: str = "approx_rows") -> DataFrame:
    """Approximate row counts of the ``capacity`` most frequent non-null values of ``column``."""
    c = F.col(_q(column))
    top = df.where(c.isNotNull()).agg(F.expr(f"approx_top_k({_q(column)}, {capacity}, {5 * capacity})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(column), F.col("t.count").alias(name))


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float], accuracy: int = 10000,
                     q: str = "q", name: str = "value") -> DataFrame:
    """One row per quantile: ``q`` and a value of ``column`` at that rank.

    Nulls and NaN are left out. The rank error is at most ``1 / accuracy``.
    """
    c = F.col(_q(column))
    values = df.where(c.isNotNull() & ~F.isnan(c)).agg(
        F.percentile_approx(c, [float(x) for x in qs], accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"), F.col("_v").alias("v"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias(q), F.col("p.v").cast("double").alias(name))


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01, name: str = "approx_distinct") -> DataFrame:
    """One row: the approximate number of distinct tuples of ``columns``.

    Null equals null and NaN equals NaN; the null mask is hashed with the
    values so that tuples differing only in where a null sits stay apart.
    """
    mask = F.concat_ws("", *[F.col(_q(c)).isNull().cast("int").cast("string") for c in columns])
    tuple_ = F.struct(*[F.col(_q(c)) for c in columns], mask.alias("_nulls"))
    return df.agg(F.approx_count_distinct(tuple_, rsd).cast("bigint").alias(name))
