"""Row checks before training: validity with a first failing reason, and
late arrivals in an append-only table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.text import normalize_area
from tabflow.operators.ordering import prefix_scan

# The inputs the price model needs, checked for nulls first
PRICE_MODEL_INPUTS = ["SquareFeet", "Bedrooms", "Bathrooms", "Neighborhood", "YearBuilt", "Price"]


def listing_problem(required: Sequence[str] = PRICE_MODEL_INPUTS):
    """The first failing check of a listing row, or null when it is valid."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(f"`{c}`").isNull()
    price = F.col("Price")
    bad_price = F.isnan(price) | (F.abs(price) == F.lit(float("inf"))) | (price <= 0)
    return (F.when(any_null, F.lit("null_field"))
            .when(bad_price, F.lit("bad_price"))
            .when(normalize_area(F.col("Neighborhood")).isNull(), F.lit("bad_neighborhood")))


def validate_listings(df: DataFrame, key: str = "id", required: Sequence[str] = PRICE_MODEL_INPUTS) -> DataFrame:
    """id, valid, reason: 'null_field', 'bad_price' or 'bad_neighborhood', first failing."""
    reason = listing_problem(required)
    return df.select(F.col(key), reason.isNull().alias("valid"), reason.alias("reason"))


def late_rows(df: DataFrame, key: str = "id", at: str = "ListedAt", tolerance_seconds: int = 86400) -> DataFrame:
    """Rows listed more than ``tolerance_seconds`` before some row with a smaller key.

    ``high`` is the running maximum of ``at`` over all earlier keys, computed
    as a distributed prefix scan; output: key, ``at`` and lateness_seconds.
    Times are scanned as microseconds, which no session time zone shifts.
    """
    times = df.select(key, F.unix_micros(F.col(at)).alias("_at"))
    scanned = prefix_scan(times, [key], "_at", "max", "_high", exclusive=True)
    gap = F.col("_high").cast("bigint") - F.col("_at")
    return (scanned.where(gap > tolerance_seconds * 1_000_000)
            .select(key, F.timestamp_micros("_at").cast(df.schema[at].dataType).alias(at), F.floor(gap / 1_000_000).cast("bigint").alias("lateness_seconds")))
