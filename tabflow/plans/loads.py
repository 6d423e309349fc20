"""Warehouse loads: full, incremental (whole-row, by key, by high-water mark),
upsert by key, and a replay of a table as successive incremental batches.

Every incremental job computes its delta against the table as it stands,
writes the delta once to the checkpoint folder and appends from that copy.
The append is one write job: Spark's file commit makes its files visible
together at job commit, and the rows reported are the rows written. A delta
is never recomputed after the append, when the table already holds it.
Parquet tables have no transactions, so one writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.compare import LISTING_DATA_COLUMNS, new_rows, row_digest
from tabflow.operators.ordering import head_by_key, keys_at_positions
from tabflow.reporting import report
from tabflow.session import materialize, scratch_path
from tabflow.sources.catalog import (
    append_table, create_empty_like, ensure_database, overwrite_table, read_table, table_exists,
)


@dataclass
class LoadResult:
    """The rows a load appended (a stored copy), how many, and the table size after."""

    rows: DataFrame
    appended: int
    table_rows: int | None = None
    mark: object | None = None


def _database_of(table: str) -> str | None:
    return table.rsplit(".", 1)[0] if "." in table else None


def full_load(source: DataFrame, table: str, n: int | None = None, key: str = "id",
              percent: int = 60) -> DataFrame:
    """Replace ``table`` with the ``n`` source rows of smallest ``key`` and read it back.

    ``n`` defaults to ``percent`` of the source rows, rounded down. The table's
    database is created when absent; earlier rows and schema are replaced.
    """
    spark = source.sparkSession
    db = _database_of(table)
    if db:
        ensure_database(spark, db)
    n = source.count() * percent // 100 if n is None else n
    overwrite_table(head_by_key(source, key, n), table)
    return read_table(spark, table)


def _first_share(source: DataFrame, key: str, n: int | None, percent: int | None) -> DataFrame:
    if n is None and percent is None:
        return source
    n = source.count() * percent // 100 if n is None else n
    return head_by_key(source, key, n)


def incremental_load(
    source: DataFrame, table: str, keys: Sequence[str] | None = LISTING_DATA_COLUMNS,
    null_safe: bool = True, n: int | None = None, percent: int | None = 80, key: str = "id",
) -> LoadResult:
    """Append the source rows (first ``n`` or ``percent`` by ``key``) the table lacks.

    A source row is new when no table row equals it on ``keys`` (null equals
    null unless ``null_safe=False``). An absent table is created empty first.
    """
    spark = source.sparkSession
    db = _database_of(table)
    if db:
        ensure_database(spark, db)
    if not table_exists(spark, table):
        create_empty_like(source, table)
    batch = _first_share(source, key, n, percent)
    delta = materialize(new_rows(batch, read_table(spark, table), keys, null_safe), "load-delta")
    appended = append_table(delta, table, by="name")
    report("incremental_load", table=table, appended=appended)
    return LoadResult(delta, appended)


#: Digest of the compared columns, by which a bucketed table is dealt out.
ROW_KEY = "row_key"


def bucketed_load(
    source: DataFrame, table: str, keys: Sequence[str] = LISTING_DATA_COLUMNS, buckets: int | None = None,
) -> LoadResult:
    """Append the source rows that a bucketed table lacks, without shuffling the table.

    Meant for tables that take many loads: each compares new rows with all that are there.
    The table has the source's columns and ``row_key``, a 128-bit digest of ``keys`` (null
    equals null, NaN equals NaN). It is stored in buckets of that digest, so a load moves only
    the source; of the table, it reads the digests. An absent table is created with ``buckets``
    buckets, by default as many as the session has shuffle partitions; fewer would make
    Spark shuffle the table after all.
    """
    spark = source.sparkSession
    keyed = source.withColumn(ROW_KEY, row_digest(source, keys))
    if not table_exists(spark, table):
        db = _database_of(table)
        if db:
            ensure_database(spark, db)
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        keyed.limit(0).write.bucketBy(count, ROW_KEY).sortBy(ROW_KEY).saveAsTable(table)
    # Rows dealt out like the buckets are written as one file for each.
    delta = materialize(rows_not_in_buckets(keyed, read_table(spark, table)), "load-delta")
    appended = append_table(delta.repartition(ROW_KEY), table, by="name")
    report("bucketed_load", table=table, appended=appended)
    return LoadResult(delta.drop(ROW_KEY), appended)


def rows_not_in_buckets(keyed: DataFrame, table: DataFrame) -> DataFrame:
    """Rows whose digest the table lacks."""
    return keyed.join(table.select(ROW_KEY), ROW_KEY, "left_anti").select(*[F.col(f"`{c}`") for c in keyed.columns])


def incremental_load_by_key(source: DataFrame, table: str, key: str = "id", n: int | None = None,
                            percent: int | None = 80) -> LoadResult:
    """Append source rows whose ``key`` the table lacks; data values play no part."""
    return incremental_load(source, table, keys=[key], null_safe=True, n=n, percent=percent, key=key)


def incremental_load_after_mark(source: DataFrame, table: str, key: str = "id") -> LoadResult:
    """Append the source rows whose ``key`` exceeds the table's greatest key.

    The mark is read from the table itself, so a stopped write leaves table and
    mark consistent and a rerun resumes where the last committed run ended.
    The new rows are a pushed-down range filter on the source.
    """
    spark = source.sparkSession
    if not table_exists(spark, table):
        create_empty_like(source, table)
    mark = read_table(spark, table).agg(F.max(key)).first()[0]
    delta = source if mark is None else source.where(F.col(key) > F.lit(mark))
    seen = append_table(delta, table, by="name")
    new_mark = read_table(spark, table).agg(F.max(key)).first()[0]
    report("incremental_load_after_mark", table=table, appended=seen, mark=new_mark)
    return LoadResult(delta, seen, mark=new_mark)


# Which warehouse row of a key survives an upsert when the source lacks the key:
# latest ListedAt, then greatest Price (NaN above every number), then the
# smallest remaining fields; nulls are the lowest values.
LISTING_PREFERENCE = [
    ("ListedAt", "desc"), ("Price", "desc"), ("SquareFeet", "asc"), ("Bedrooms", "asc"),
    ("Bathrooms", "asc"), ("YearBuilt", "asc"), ("Neighborhood", "asc"), ("District", "asc"),
]


def _preference_key(df: DataFrame, preference: Sequence[tuple[str, str]]):
    """A struct whose minimum is the preferred row (nulls lowest, NaN highest)."""
    types = dict(df.dtypes)
    fields = []
    for i, (c, way) in enumerate(preference):
        v = F.col(f"`{c}`")
        if way == "asc":
            fields.append(v.alias(f"_p{i}"))
            continue
        fields.append(v.isNull().alias(f"_p{i}n"))
        t = types[c]
        if t in ("double", "float"):
            fields.append((~F.isnan(v)).alias(f"_p{i}nan"))
            fields.append(F.when(~F.isnan(v), -v).alias(f"_p{i}"))
        elif t.startswith("timestamp"):
            fields.append((-F.unix_micros(v)).alias(f"_p{i}"))
        else:
            fields.append((-v).alias(f"_p{i}"))
    return F.struct(*fields, F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"))


def one_row_per_key(df: DataFrame, key: str = "id",
                    preference: Sequence[tuple[str, str]] = LISTING_PREFERENCE) -> DataFrame:
    """Keep the preferred row of each key, by an aggregate minimum (hot keys are split)."""
    picked = df.groupBy(F.col(f"`{key}`").alias("_key")).agg(F.min(_preference_key(df, preference)).alias("_best"))
    return picked.select("_best._row.*")


def upsert_by_key(source: DataFrame, table: str, key: str = "id",
                  preference: Sequence[tuple[str, str]] = LISTING_PREFERENCE) -> LoadResult:
    """Merge ``source`` into ``table`` by key and write the result in its place.

    A key in the source takes its source row; a key only in the table keeps
    its preferred row. The merge is written once, then takes the table's place.
    """
    spark = source.sparkSession
    target = read_table(spark, table)
    source_keys = source.select(F.col(f"`{key}`").alias("_k")).dropDuplicates()
    kept = target.join(source_keys, F.col(f"`{key}`") == F.col("_k"), "left_anti")
    merged = source.unionByName(one_row_per_key(kept, key, preference))
    target_keys = target.select(F.col(f"`{key}`").alias("_k")).dropDuplicates()
    counts = source_keys.join(target_keys.withColumn("_t", F.lit(1)), "_k", "left").agg(
        F.count_if(F.col("_t").isNotNull()).alias("replaced"), F.count_if(F.col("_t").isNull()).alias("inserted")
    ).first()
    overwrite_table(merged, table)
    report("upsert_by_key", table=table, replaced=counts["replaced"], inserted=counts["inserted"])
    return LoadResult(read_table(spark, table), int(counts["inserted"]), mark=int(counts["replaced"]))


@dataclass
class BatchReport:
    batch: int
    appended: int
    table_rows: int


def in_batches(source: DataFrame, batches: int = 10, key: str = "id", name: str = "load") -> DataFrame:
    """``source`` with ``name``: the number of the batch, from 1, that each row belongs to.

    Batch b holds positions floor((b-1)N/batches)+1 .. floor(bN/batches) in ``key`` order.
    """
    n = source.count()
    cuts = keys_at_positions(source, key, [b * n // batches for b in range(1, batches)])
    number = F.lit(batches)
    for b in range(batches - 1, 0, -1):
        pos = b * n // batches
        if pos in cuts:
            number = F.when(F.col(f"`{key}`") <= F.lit(cuts[pos]), F.lit(b)).otherwise(number)
    return source.withColumn(name, number.cast("int"))


def rows_of_first_batch(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows in the first batch that holds their values of ``keys``; null equals null.

    Only values that several batches hold can leave a row out. They are stored with their
    first batch, so that Spark knows their size: if they are few, no rows are shuffled.
    """
    numbered = rows.where(F.col(name).isNotNull())
    keyed = materialize(numbered.withColumn(ROW_KEY, row_digest(rows, keys)), "fresh-rows")
    spans = keyed.groupBy(ROW_KEY).agg(F.min(name).alias("_first"), F.max(name).alias("_last"))
    repeated = materialize(spans.where(F.col("_first") < F.col("_last")), "repeated-rows")
    later = (keyed[ROW_KEY] == repeated[ROW_KEY]) & (F.col(name) > F.col("_first"))
    return keyed.join(repeated, later, "left_anti").select(*[F.col(f"`{c}`") for c in rows.columns])


def replay_batches(source: DataFrame, table: str, batches: int = 10, key: str = "id",
                   keys: Sequence[str] = LISTING_DATA_COLUMNS, load_column: str | None = None) -> list[BatchReport]:
    """Load ``source`` as ``batches`` successive incremental loads in ``key`` order.

    ``in_batches`` deals out the rows. A row
    of batch b is appended when no row of the table equals it on ``keys`` as
    the table stands after batches 1..b-1; equal rows of one batch are all
    appended. That is decided for all batches in one pass: a row is appended
    exactly when the table started without its tuple and b is the first batch
    holding the tuple. Each batch is then appended as one unit, in order. The number of
    the batch goes to ``load_column``, if the table has one.
    """
    spark = source.sparkSession
    tagged = in_batches(source, batches, key, "_batch")
    fresh = new_rows(tagged, read_table(spark, table), keys, null_safe=True)
    first = rows_of_first_batch(fresh, keys, "_batch")
    path = scratch_path(spark, "replay")
    first.write.partitionBy("_batch").parquet(path)  # each append reads only its own batch
    appended = spark.read.schema(first.schema).parquet(path)
    total = read_table(spark, table).count()
    out = []
    for b in range(1, batches + 1):
        rows = appended.where(F.col("_batch") == b)
        rows = rows.withColumnRenamed("_batch", load_column) if load_column else rows.drop("_batch")
        written = append_table(rows, table, by="name")
        total += written
        out.append(BatchReport(b, written, total))
    return out


def load_twice(source: DataFrame, table: str, **options) -> list[tuple[int, int, int]]:
    """Run the whole-row incremental load twice; (run, appended, table rows) per run."""
    spark = source.sparkSession
    out = []
    for run in (1, 2):
        result = incremental_load(source, table, **options)
        out.append((run, result.appended, read_table(spark, table).count()))
    return out
