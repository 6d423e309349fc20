"""Rows as JSON objects keyed by column name, built and written on executors.

Nulls are kept as JSON null (``ignoreNullFields=false``), timestamps are
ISO-8601 with their UTC offset, and a NaN double is written as ``"NaN"``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def json_object(columns: Sequence[str]) -> Column:
    """One JSON object per row over ``columns``."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), JSON_OPTIONS)


def to_json_records(
    df: DataFrame, keep: Sequence[str] = (), name: str = "record",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``keep`` columns plus a JSON text column of all (or ``columns``) values."""
    cols = list(columns) if columns is not None else df.columns
    return df.select(*[F.col(f"`{k}`") for k in keep], json_object(cols).alias(name))


def write_json_lines(records: DataFrame, path: str, column: str = "record") -> None:
    """Write one JSON object per line, from the executors, into a new folder."""
    records.select(column).write.mode("errorifexists").text(path)
