"""Text clean-up for category columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.functions.casting import SPACE_CLASS

# The canonical area types of a listing's Neighborhood
AREA_TYPES = ("Rural", "Suburb", "Urban")


def trim_space(c: Column | str) -> Column:
    """Remove white space, no-break spaces included, from both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def normalize_category(c: Column | str, canonical: Iterable[str]) -> Column:
    """Map trimmed, case-folded text onto one of ``canonical``; anything else null."""
    key = F.lower(trim_space(c))
    out = None
    for value in canonical:
        cond = key == F.lit(value.lower())
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def normalize_area(c: Column | str) -> Column:
    """Neighborhood variants to Rural, Suburb or Urban; unrecognised text null."""
    return normalize_category(c, AREA_TYPES)


def with_upper(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add an upper-case copy of ``column`` as ``name``."""
    return df.withColumn(name, F.upper(F.col(column)))
