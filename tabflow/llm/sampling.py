"""Bounded, repeatable samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a fixed split into parts."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def sample_ids(rows: DataFrame, id_column: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` ids of every label, picked by a hash of the id.

    Columns: the id and the label. A first cut by hash, from the label's count,
    leaves a few times ``per_label`` rows, so that no label's rows meet in one task.
    Rows with a null id or label are never picked.
    """
    rows = rows.select(id_column, label).where(
        F.col(id_column).isNotNull() & F.col(label).isNotNull()
    )
    counts = rows.groupBy(F.col(label).alias("counted")).agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64(id_column, F.lit(7)), F.lit(1 << 30)) / F.lit(1 << 30)
    few = (
        rows.join(F.broadcast(counts), F.col(label) == F.col("counted"))
        .where(chance < F.lit(2.0 * per_label) / F.col("n") + F.lit(50.0) / F.col("n"))
    )
    ranked = few.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(label).orderBy(F.xxhash64(id_column, F.lit(11)), id_column)
        ),
    )
    return ranked.where(F.col("rank") <= per_label).select(id_column, label)
