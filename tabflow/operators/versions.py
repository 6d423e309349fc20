"""A folder of model versions, one of which is current.

Each model is saved whole under a name of its own; then a small record names it as the
current one. Records are only ever added, each by a write job whose file appears when the
job commits. So a stop at any point leaves the former model current and complete, readers
never see half a model, and earlier versions can be made current again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.models import load_model, save_model

_RECORD = "number long, version string, made_current_at timestamp"


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions in the order in which they became current: number, version and time."""
    try:
        return spark.read.schema(_RECORD).parquet(f"{folder}/current")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _RECORD)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Name of the current version, or None for a new folder."""
    last = history(spark, folder).orderBy(F.desc("number")).first()
    return last.version if last else None


def publish(model: PipelineModel, folder: str, spark: SparkSession) -> str:
    """Save ``model`` as a new version, make it current and return its name."""
    version = uuid.uuid4().hex[:12]
    save_model(model, f"{folder}/versions/{version}")
    make_current(spark, folder, version)
    return version


def make_current(spark: SparkSession, folder: str, version: str) -> None:
    """Make a saved version current, such as an earlier one. One writer at a time is assumed."""
    load_model(f"{folder}/versions/{version}")  # a version that can't be read never becomes current
    number = (history(spark, folder).agg(F.max("number")).first()[0] or 0) + 1
    record = spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(version).alias("version"),
                                   F.current_timestamp().alias("made_current_at"))
    record.write.mode("append").parquet(f"{folder}/current")


def load_current(spark: SparkSession, folder: str) -> PipelineModel:
    """The current model; a folder without one raises an error."""
    version = current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"no model has been published to {folder}")
    return load_model(f"{folder}/versions/{version}")
