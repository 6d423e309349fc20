"""Datasets from SQL text, with parameters bound as values."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run SQL text; named parameters (``:n``) are bound, never spliced in."""
    return spark.sql(text, args=args) if args else spark.sql(text)


def select_all_ordered(table: str, order_by: str, limit: bool = True) -> str:
    """``SELECT *`` of a registered table in a total order, with ``LIMIT :n``."""
    text = f"SELECT * FROM {table} ORDER BY {order_by}"
    return text + " LIMIT :n" if limit else text
