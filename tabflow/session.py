"""Scratch space and catalog namespaces derived from the running session.

Jobs that must see one consistent copy of an intermediate result (a numbered
table, the delta of a load) write it once under the session's checkpoint
folder, which on a cluster is a shared file system path, and read it back.
That cuts the lineage, so a lost executor never recomputes the intermediate
against a table that has changed in the meantime.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for intermediate results: the session's checkpoint folder.

    ``spark.checkpoint.dir`` names it on a cluster. A local session without
    the setting gets a fresh temporary folder, as in tests.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabflow-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI, for driver-side file work."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a new, empty catalog database stored under the checkpoint folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
