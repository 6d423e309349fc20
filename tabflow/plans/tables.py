"""Tables of a dataset folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGED = "staged_listings"
WAREHOUSE = "warehouse_listings"
CSV_LINES = "housing_csv_lines"
BANK = "bank_marketing"
PROSPECTS = "bank_prospects"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def share(count: int, percent: int) -> int:
    """``percent`` per cent of ``count``, rounded down, in exact integer arithmetic."""
    return count * percent // 100
