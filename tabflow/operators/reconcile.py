"""Staging-versus-warehouse reconciliation: repeats, edits, deletions.

Rows are compared on every column with null equal to null and NaN equal to
NaN (Spark's ``<=>`` and grouping semantics), text exactly. Repeats are found
by grouping, whose partial aggregation keeps a hot row or key from landing
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(c: str) -> str:
    return f"`{c}`"


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None, at_least: int = 2,
                  copies: str = "copies") -> DataFrame:
    """Each distinct row (on ``columns``) occurring ``at_least`` times, with its count."""
    cols = list(columns) if columns is not None else df.columns
    grouped = df.groupBy(*[_q(c) for c in cols]).agg(F.count(F.lit(1)).alias(copies))
    return grouped.where(F.col(copies) >= at_least) if at_least > 1 else grouped


def dedupe_keep_first(df: DataFrame, data_columns: Sequence[str], key: str = "id",
                      copies: str = "copies") -> DataFrame:
    """One row per group equal on ``data_columns``: the smallest ``key``, plus copies."""
    out = df.groupBy(*[_q(c) for c in data_columns]).agg(
        F.min(_q(key)).alias(key), F.count(F.lit(1)).alias(copies))
    return out.select(key, *[_q(c) for c in df.columns if c != key], copies)


def vanished_rows(target: DataFrame, source: DataFrame, key: str = "id", copies: str = "copies") -> DataFrame:
    """Distinct target rows whose key no source row has, with their counts."""
    gone = target.join(source.select(F.col(_q(key)).alias("_k")).dropDuplicates(),
                       F.col(_q(key)) == F.col("_k"), "left_anti")
    return repeated_rows(gone, target.columns, at_least=1, copies=copies)


def _distinct_with_copies(target: DataFrame) -> DataFrame:
    return target.groupBy(*[_q(c) for c in target.columns]).agg(F.count(F.lit(1)).alias("_copies"))


def changed_rows(source: DataFrame, target: DataFrame, key: str = "id",
                 carry: Sequence[str] = ("Price",)) -> DataFrame:
    """Keys in both tables whose target rows differ from the source row.

    Output: key; ``changed_columns``, the columns differing in any target row
    of the key, in table order; ``versions``, the distinct target rows of the
    key; and each ``carry`` column of the source row as ``<name>_staging``.
    The target is reduced to distinct rows first (a shuffle on all columns,
    so many versions of one key spread over tasks), then joined on the key.
    """
    cols = [c for c in source.columns if c != key]
    s = source.select(F.col(_q(key)).alias("_k"), *[F.col(_q(c)).alias(f"_s_{c}") for c in cols])
    joined = _distinct_with_copies(target).join(s, F.col(_q(key)) == F.col("_k"))
    flags = {c: ~F.col(_q(c)).eqNullSafe(F.col(f"_s_{c}")) for c in cols}
    per_key = joined.groupBy(F.col(_q(key)).alias(key)).agg(
        *[F.max(flag.cast("int")).alias(f"_d_{c}") for c, flag in flags.items()],
        F.count(F.lit(1)).alias("versions"),
        *[F.first(f"_s_{c}").alias(f"{c}_staging") for c in carry],
    )
    names = F.filter(F.array(*[F.when(F.col(f"_d_{c}") == 1, F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return (per_key.withColumn("changed_columns", names)
            .where(F.size("changed_columns") > 0)
            .select(key, "changed_columns", F.col("versions").cast("bigint").alias("versions"),
                    *[f"{c}_staging" for c in carry]))


def reconcile(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """One summary row comparing a source table with a target table.

    source_rows, target_rows; target_ids (distinct); new_ids (source keys
    absent from the target); gone_ids (distinct target keys absent from the
    source); changed_ids (keys in both with a target row differing from the
    source row); duplicate_rows (target rows minus distinct target rows).

    The source is reduced to one row per key and the target to distinct rows
    with their copy counts; one left join on the key compares them, and the
    per-key aggregation that follows keeps the join's partitioning. Three
    one-row aggregates are then combined by a union, without a cross join.
    """
    cols = [c for c in source.columns if c != key]
    s_keys = source.groupBy(F.col(_q(key)).alias("_k")).agg(
        F.count(F.lit(1)).alias("_s_rows"), F.first(F.struct(*[F.col(_q(c)) for c in cols])).alias("_s_row"))
    t_rows = _distinct_with_copies(target).select(
        F.col(_q(key)).alias("_k"), "_copies", F.struct(*[F.col(_q(c)) for c in cols]).alias("_t_row"))
    compared = t_rows.join(s_keys, "_k", "left")
    t_keys = compared.groupBy("_k").agg(
        F.sum("_copies").alias("t_rows"),
        F.count(F.lit(1)).alias("t_distinct"),
        F.max(F.col("_s_rows").isNotNull().cast("int")).alias("in_source"),
        F.max((F.col("_s_rows").isNotNull() & ~F.col("_t_row").eqNullSafe(F.col("_s_row"))).cast("int"))
        .alias("changed"),
    )
    target_side = t_keys.agg(
        F.sum("t_rows").alias("target_rows"),
        F.count(F.lit(1)).alias("target_ids"),
        F.count_if(F.col("in_source") == 0).alias("gone_ids"),
        F.count_if(F.col("changed") == 1).alias("changed_ids"),
        (F.sum("t_rows") - F.sum("t_distinct")).alias("duplicate_rows"),
    )
    source_side = s_keys.agg(F.sum("_s_rows").alias("source_rows"))
    new_side = s_keys.join(t_keys, "_k", "left_anti").agg(F.count(F.lit(1)).alias("new_ids"))
    names = ["source_rows", "target_rows", "target_ids", "new_ids", "gone_ids", "changed_ids", "duplicate_rows"]
    combined = target_side.unionByName(source_side, allowMissingColumns=True).unionByName(
        new_side, allowMissingColumns=True)
    return combined.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in names])
