"""CSV files through Spark's CSV reader and writer (header line, quoting).

Use a declared schema for production loads: inference reads the data once
more and gives the narrowest type seen, so small whole numbers come back as
``int``. ``read_csv`` widens them to ``bigint`` so repeated loads agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer: bool = True, **options) -> DataFrame:
    """Read CSV files with a header; types from ``schema``, inferred, or all text."""
    reader = spark.read.option("header", "true").options(**options)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true" if infer else "false").csv(path)
    ints = [c for c, t in df.dtypes if t in ("int", "smallint", "tinyint")]
    return df.withColumns({c: F.col(f"`{c}`").cast("bigint") for c in ints}) if ints else df


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line into a new folder."""
    df.write.mode("errorifexists").option("header", "true").csv(path)
