"""tabflow: load tabular data between files, databases and warehouse tables,
and learn from it, as DataFrame and MLlib operators that run on Spark.

Subpackages:

- ``tabflow.sources``: CSV lines, JDBC, catalog tables, SQL text, JSON records.
- ``tabflow.functions``: column expressions (keyed hashing, casting, text).
- ``tabflow.operators``: DataFrame operators (comparison, ordering,
  reconciliation, profiling, validation, features, models, metrics).
- ``tabflow.plans``: end-to-end jobs built from the operators, one per task
  a data team runs (loads, exports, ingestion, training, scoring).
- ``tabflow.streaming``: the same jobs as Structured Streaming queries.

The caller owns the ``SparkSession``; the library never creates or stops it.
"""

__version__ = "0.1.0"
