"""Corrections of a loaded warehouse table: withdraw a faulty load, add columns it lacks.

Both write the corrected table beside the old one and then swap them, so a correction that
stops leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.compare import LISTING_DATA_COLUMNS, new_rows_by_digest, restrict_to_source_keys
from tabflow.plans.loads import rows_of_first_batch
from tabflow.reporting import report
from tabflow.session import materialize
from tabflow.sources.catalog import overwrite_table, read_table


@dataclass
class Withdrawal:
    """How many rows a withdrawal removed, and the rows (a stored copy) it put in."""

    removed: int
    restored: DataFrame


def withdraw_load(source: DataFrame, table: str, load: int, keys: Sequence[str] = LISTING_DATA_COLUMNS,
                  load_column: str = "load") -> Withdrawal:
    """Make ``table`` what it would be if incremental load number ``load`` had never run.

    ``load_column`` of the table holds the load that appended a row, null for older rows.
    ``source`` has the rows that the loads were given, with their load in the same column;
    leave out loads that were withdrawn before. The load's rows go. A later load skipped rows
    that equal them on ``keys`` (null equals null); of those, the first load that has them
    brings them in now. Withdrawing a load again changes nothing.
    """
    held = read_table(source.sparkSession, table)
    of_load = F.col(load_column).eqNullSafe(F.lit(load))
    faulty, kept = held.where(of_load), held.where(~of_load)
    removed = faulty.count()
    later = source.where(F.col(load_column) > load)
    skipped = materialize(restrict_to_source_keys(later, faulty, keys), "skipped")
    missing = new_rows_by_digest(skipped, kept, keys)
    restored = materialize(rows_of_first_batch(missing, keys, load_column), "restored")
    if removed:
        overwrite_table(kept.unionByName(restored), table)
    report("withdraw_load", table=table, load=load, removed=removed, restored=restored.count())
    return Withdrawal(removed, restored)


def add_columns(table: str, source: DataFrame, columns: Sequence[str], key: str = "id") -> list[str]:
    """Add those of ``columns`` that ``table`` lacks, filled from the source row with the same ``key``.

    Rows whose key is null or absent from the source get nulls. No row is added or lost, and
    the other columns keep the table's values. If source rows share a key, all
    columns come from the same one of them, the smallest in the order of ``columns``.
    Returns the names of the added columns; a second run adds none.
    """
    held = read_table(source.sparkSession, table)
    missing = [c for c in columns if c not in held.columns]
    if missing:
        values = source.groupBy(F.col(f"`{key}`").alias("_key")).agg(
            F.min(F.struct(*[F.col(f"`{c}`") for c in missing])).alias("_values"))
        filled = held.join(values, F.col(f"`{key}`") == F.col("_key"), "left")
        overwrite_table(filled.select(*[F.col(f"`{c}`") for c in held.columns],
                                      *[F.col(f"_values.`{c}`").alias(c) for c in missing]), table)
    report("add_columns", table=table, added=missing)
    return missing
