"""Category dictionaries, keyed splits and feature vectors.

Codes follow ``StringIndexer(stringOrderType="frequencyDesc")``: 0 for the
most frequent value, ties by ascending text, nulls uncoded. The dictionary is
an aggregation (partial counts on every mapper) and a rank over the distinct
values of each column, so its cost grows with the number of categories, not
with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.keys import fold_of, split_side


def category_dictionary(df: DataFrame, columns: Sequence[str], code: str = "code", rows: str = "rows") -> DataFrame:
    """column, value, code (double) and rows for every non-null value of each column."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns
    ])).alias("e")).select("e.column", "e.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias(rows))
    rank = Window.partitionBy("column").orderBy(F.col(rows).desc(), F.col("value").asc())
    return counts.select("column", "value", (F.row_number().over(rank) - 1).cast("double").alias(code),
                         F.col(rows).cast("bigint").alias(rows))


def with_split(df: DataFrame, key: str = "id", seed: int = 42, train_percent: int = 60, name: str = "split") -> DataFrame:
    """Add ``name``: 'train' or 'test' from a seeded hash of ``key``."""
    return df.withColumn(name, split_side(F.col(key), seed, train_percent))


def with_fold(df: DataFrame, key: str = "id", seed: int = 42, folds: int = 5, name: str = "fold") -> DataFrame:
    """Add ``name``: a cross-validation fold from a hash of ``key``, salted apart from the split."""
    return df.withColumn(name, fold_of(F.col(key), seed, folds))


def non_null_rows(df: DataFrame, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return cond


def fit_indexers(train: DataFrame, columns: Sequence[str], suffix: str = "_code", keep_unseen: bool = True):
    """One multi-column ``StringIndexer`` fitted on ``train`` (one shared scan)."""
    indexer = StringIndexer(inputCols=list(columns), outputCols=[c + suffix for c in columns],
                            stringOrderType="frequencyDesc",
                            handleInvalid="keep" if keep_unseen else "error")
    return indexer.fit(train)


def assembler(inputs: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=output)

