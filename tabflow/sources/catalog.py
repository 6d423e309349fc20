"""Catalog namespaces and managed tables: create, overwrite, append, read.

Appends are counted while they are written (an ``Observation`` on the written
DataFrame), so a report never re-runs a lazy plan against the table it has
just changed.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace when absent; a repeat, or tables inside, are untouched."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def database_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the table is there, perhaps only after its recovery from a stopped replacement."""
    return spark.catalog.tableExists(name) or recover_table(spark, name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A fresh read of a catalog table; it sees every append made before it.

    A table that a stopped replacement left without its name is given it back first.
    """
    recover_table(spark, name)
    return spark.read.table(name)


def _rename(spark: SparkSession, name: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {name} RENAME TO {new_name}")


def recover_table(spark: SparkSession, name: str) -> bool:
    """Undo a replacement of ``name`` that stopped between its two renames; True if there was one.

    The name under which the old table was set aside tells of the intended swap. Its rows are
    the last complete ones, so it takes its own name again. Nothing is dropped.
    """
    if spark.catalog.tableExists(name):
        return False
    database, _, short = name.rpartition(".")
    if database and not spark.catalog.databaseExists(database):
        return False
    set_aside = re.compile(re.escape(short.lower()) + r"_old_[0-9a-f]{16}")
    found = [t.name for t in spark.catalog.listTables(database or None) if set_aside.fullmatch(t.name.lower())]
    if not found:
        return False
    latest = max(found)  # names end in the time of the replacement
    _rename(spark, f"{database}.{latest}" if database else latest, name)
    return True


def overwrite_table(df: DataFrame, name: str) -> None:
    """Create or replace a managed table with ``df``'s rows and schema.

    The rows are written under a new name first, which then takes the old table's place.
    A write that fails raises its error and leaves the old table as it was; ``df`` may
    read that table. The old table is dropped last, so one of the two always exists. If the
    session stops while neither has the name, ``recover_table`` gives it back to the old one.
    """
    spark = df.sparkSession
    recover_table(spark, name)
    run = f"{time.time_ns():016x}"
    written, replaced = f"{name}_new_{run}", f"{name}_old_{run}"
    try:
        df.write.saveAsTable(written)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {written}")
        raise
    if spark.catalog.tableExists(name):
        _rename(spark, name, replaced)
    _rename(spark, written, name)
    spark.sql(f"DROP TABLE IF EXISTS {replaced}")


def _check_same_names(df: DataFrame, target: list[str]) -> None:
    have, want = set(df.columns), set(target)
    if have != want or len(df.columns) != len(target):
        missing = [c for c in target if c not in have]
        extra = [c for c in df.columns if c not in want]
        raise ValueError(
            f"columns differ from the table's: missing {missing}, unexpected {extra}"
        )


def append_table(df: DataFrame, name: str, by: str = "name") -> int:
    """Append ``df`` to an existing table and return the number of rows written.

    ``by="name"`` puts each input column into the table column of the same
    name, whatever the input order, and rejects differing column sets before
    writing. ``by="position"`` fills the k-th table column with the k-th input
    column, as ``insertInto`` does; only the column count is checked.
    """
    spark = df.sparkSession
    target = spark.read.table(name).columns
    if by == "name":
        _check_same_names(df, target)
        df = df.select(*[F.col(f"`{c}`") for c in target])
    elif by == "position":
        if len(df.columns) != len(target):
            raise ValueError(
                f"input has {len(df.columns)} columns, table {name} has {len(target)}"
            )
    else:
        raise ValueError("by must be 'name' or 'position'")
    seen = Observation("append")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
    return int(seen.get["rows"])


def create_empty_like(df: DataFrame, name: str) -> None:
    """Create ``name`` with ``df``'s schema and no rows, when it is absent."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        df.limit(0).write.saveAsTable(name)
