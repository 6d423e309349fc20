"""Analyses of the listing tables: what is new, changed, repeated or late,
slices by position, dictionaries, profiles and sketches.

Each function takes ``(spark, root)``, reads the dataset's tables and returns
a DataFrame; nothing is collected except bounded scalars (cut keys, counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.text import normalize_area
from tabflow.operators import compare, ordering, profile, quality, reconcile
from tabflow.operators.features import category_dictionary
from tabflow.operators.metrics import regression_metrics as metrics_of
from tabflow.plans.loads import bucketed_load, full_load
from tabflow.plans.tables import STAGED, WAREHOUSE, share, table
from tabflow.session import fresh_database
from tabflow.sources.sql import run_sql, select_all_ordered

DATA = compare.LISTING_DATA_COLUMNS
# Every listing column but the key, as compared when looking for repeats
ALL_BUT_ID = ["SquareFeet", "Bedrooms", "Bathrooms", "Neighborhood", "YearBuilt", "Price", "District", "ListedAt"]


def staged(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, STAGED)


def warehouse(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, WAREHOUSE)


def index_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Neighborhood dictionary: exact text, most frequent first, ties by text."""
    d = category_dictionary(staged(spark, root), ["Neighborhood"])
    return d.select(F.col("value").alias("Neighborhood"), "code", "rows")


def new_rows_whole_row(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows matching no warehouse row on the six data columns (null-safe)."""
    return compare.new_rows(staged(spark, root), warehouse(spark, root), DATA, null_safe=True)


def new_rows_strict_nulls(spark: SparkSession, root: str) -> DataFrame:
    """The same comparison with SQL equality: a row with a null is always new."""
    return compare.new_rows(staged(spark, root), warehouse(spark, root), DATA, null_safe=False)


def new_rows_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose id the warehouse lacks."""
    return compare.new_rows_by_key(staged(spark, root), warehouse(spark, root), ["id"])


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """How many staging rows are new on the six data columns, as one row."""
    return compare.row_count(new_rows_whole_row(spark, root), "new_rows")


def head_by_position(spark: SparkSession, root: str, hi: int | None = None) -> DataFrame:
    """Staging rows at positions ``<= hi`` in id order (default 80% of rows)."""
    s = staged(spark, root)
    hi = share(s.count(), 80) if hi is None else hi
    return ordering.head_by_key(s, "id", hi)


def position_range_slice(spark: SparkSession, root: str, lo: int | None = None, hi: int | None = None,
                         start: int = 1) -> DataFrame:
    """Staging rows at positions ``(lo, hi]`` in id order, positions from ``start``."""
    s = staged(spark, root)
    n = s.count()
    lo = share(n, 80) if lo is None else lo
    hi = n if hi is None else hi
    return ordering.range_by_key(s, "id", lo, hi, start=start, name="position")


def first_n_by_order(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """The first n staging rows by ListedAt (nulls last), then id."""
    s = staged(spark, root)
    n = share(s.count(), 60) if n is None else n
    return ordering.first_rows(s, n, ["ListedAt", "id"])


def latest_by_id(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n warehouse rows with the largest ids, ranked, ties broken on every column."""
    order = [F.col("id").desc_nulls_last(), F.col("ListedAt").desc_nulls_last(), F.col("Price").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ["SquareFeet", "Bedrooms", "Bathrooms", "Neighborhood",
                                                  "YearBuilt", "District"]]
    return ordering.top_rows(warehouse(spark, root), n, order, rank="rank")


def dedupe_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per repeated listing (all columns but id): the smallest id, plus copies."""
    return reconcile.dedupe_keep_first(staged(spark, root), ALL_BUT_ID, key="id")


def warehouse_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows stored more than once in every column, with their counts."""
    return reconcile.repeated_rows(warehouse(spark, root), at_least=2)


def deleted_rows_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Distinct warehouse rows whose id staging no longer has, with their counts."""
    return reconcile.vanished_rows(warehouse(spark, root), staged(spark, root), key="id")


def changed_rows_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Ids in both tables whose warehouse rows differ from staging, and where."""
    return reconcile.changed_rows(staged(spark, root), warehouse(spark, root), key="id", carry=["Price"])


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """New, vanished, changed and duplicated rows between staging and warehouse."""
    return reconcile.reconcile(staged(spark, root), warehouse(spark, root), key="id")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and distinct values of each staging column."""
    return profile.column_profile(staged(spark, root))


def normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    """Neighborhood as stored and as one of Rural, Suburb, Urban (or null)."""
    return staged(spark, root).select(
        "id", F.col("Neighborhood").alias("Neighborhood_raw"), normalize_area("Neighborhood").alias("Neighborhood"))


def validate_listings(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Each staging row valid or with its first failing check.

    The invalid rows, with every column and their reason, are written to a
    quarantine table (by default in a new database).
    """
    s = staged(spark, root)
    checked = quality.validate_listings(s)
    name = quarantine or f"{fresh_database(spark, 'quality')}.listing_quarantine"
    (s.withColumn("reason", quality.listing_problem()).where(F.col("reason").isNotNull())
      .write.mode("errorifexists").saveAsTable(name))
    return checked


def late_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows listed more than a day before a row inserted earlier, with how late."""
    return quality.late_rows(staged(spark, root), key="id", at="ListedAt", tolerance_seconds=86400)


def approx_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the frequent districts from one bounded-memory pass."""
    return profile.frequent_values(staged(spark, root), "District", capacity=2000, name="approx_rows")


# The Price quantiles reported before training
PRICE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Price quantiles from one pass; rank error at most 1e-4 of the rows."""
    return profile.approx_quantiles(staged(spark, root), "Price", PRICE_QUANTILES, accuracy=10000,
                                    q="q", name="price")


def approx_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct listings on the six data columns."""
    return profile.approx_distinct(staged(spark, root), DATA, rsd=0.01, name="approx_listings")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R-squared of a fixed price formula over the usable rows."""
    s = staged(spark, root).where(
        F.col("SquareFeet").isNotNull() & F.col("Bedrooms").isNotNull() & F.col("Bathrooms").isNotNull()
        & F.col("Price").isNotNull() & ~F.isnan("Price"))
    guess = 100 * F.col("SquareFeet") + 5000 * F.col("Bedrooms") + 3000 * F.col("Bathrooms")
    return metrics_of(s, guess, F.col("Price"))


def repeated_loads_into_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Rows that three loads of the staged listings append to one bucketed table.

    The first load brings the 80% with the smallest ids, the second all listings, and the
    third all again, which must append nothing.
    """
    s = staged(spark, root)
    name = f"{fresh_database(spark, 'warehouse')}.listings"
    first = ordering.head_by_key(s, "id", share(s.count(), 80))
    appended = [(i, bucketed_load(batch, name).appended) for i, batch in enumerate((first, s, s), 1)]
    return spark.createDataFrame(appended, "load int, appended bigint")


def sql_select_limit(spark: SparkSession, root: str, n: int = 5000) -> DataFrame:
    """``SELECT *`` of the registered staging table in id order, ``LIMIT :n`` bound."""
    view = "staged_listings_view"
    staged(spark, root).createOrReplaceTempView(view)
    return run_sql(spark, select_all_ordered(view, "id ASC"), {"n": n})


def price_by_area_report(spark: SparkSession, root: str) -> DataFrame:
    """Price summary per area type over the rows the price model can use.

    Rows pass every check of ``validate_listings``; Neighborhood is normalized
    to Rural, Suburb or Urban. Per area: rows, mean, minimum and maximum Price,
    and the quartiles from ``percentile_approx`` (rank error at most 1e-4 of the
    area's rows). Three groups, each aggregated on every mapper first.
    """
    valid = staged(spark, root).where(quality.listing_problem().isNull())
    by_area = valid.groupBy(normalize_area("Neighborhood").alias("area")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg("Price"), 2).alias("mean_price"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"),
        F.percentile_approx("Price", [0.25, 0.5, 0.75], 10000).alias("_q"),
    )
    return by_area.select("area", "rows", "mean_price", "min_price", "max_price",
                          *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25_price", "median_price", "p75_price"])])


def full_load_warehouse(spark: SparkSession, root: str, n: int | None = None, target: str | None = None) -> DataFrame:
    """Replace a warehouse table with the first 60% of staging rows by id; read back."""
    target = target or f"{fresh_database(spark, 'warehouse')}.warehouse_listings"
    return full_load(staged(spark, root), target, n=n, key="id", percent=60)


# Reference SQL (DuckDB dialect) over the tables registered under their own
# names; tests compare each query above with its statement.

_SIX_NULL_SAFE = " AND ".join(f"w.{c} IS NOT DISTINCT FROM s.{c}" for c in DATA)
_SIX_STRICT = " AND ".join(f"w.{c} = s.{c}" for c in DATA)
_TRIMMED_AREA = r"lower(regexp_replace(Neighborhood, '^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$', '', 'g'))"

NEIGHBORHOOD_DICTIONARY_SQL = """
SELECT Neighborhood, CAST(row_number() OVER (ORDER BY rows DESC, Neighborhood) - 1 AS DOUBLE) AS code, rows
FROM (SELECT Neighborhood, count(*) AS rows FROM staged_listings WHERE Neighborhood IS NOT NULL GROUP BY Neighborhood)
"""

NEW_ROWS_WHOLE_ROW_SQL = f"""
SELECT s.* FROM staged_listings s
WHERE NOT EXISTS (SELECT 1 FROM warehouse_listings w WHERE {_SIX_NULL_SAFE})
"""

NEW_ROWS_STRICT_SQL = f"""
SELECT s.* FROM staged_listings s
WHERE NOT EXISTS (SELECT 1 FROM warehouse_listings w WHERE {_SIX_STRICT})
"""

NEW_ROWS_BY_KEY_SQL = """
SELECT s.* FROM staged_listings s
WHERE NOT EXISTS (SELECT 1 FROM warehouse_listings w WHERE w.id = s.id)
"""

BUCKETED_LOADS_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY id) <= (SELECT count(*) * 80 // 100 FROM staged_listings) AS early
           FROM staged_listings)
SELECT 1::INT AS load, count(*) FILTER (early) AS appended FROM s
UNION ALL
SELECT 2, count(*) FROM s WHERE NOT early AND NOT EXISTS (
    SELECT 1 FROM s e WHERE e.early AND e.SquareFeet IS NOT DISTINCT FROM s.SquareFeet
    AND e.Bedrooms IS NOT DISTINCT FROM s.Bedrooms AND e.Bathrooms IS NOT DISTINCT FROM s.Bathrooms
    AND e.Neighborhood IS NOT DISTINCT FROM s.Neighborhood AND e.YearBuilt IS NOT DISTINCT FROM s.YearBuilt
    AND e.Price IS NOT DISTINCT FROM s.Price)
UNION ALL SELECT 3, 0
"""

NEW_ROW_COUNT_SQL = f"SELECT count(*) AS new_rows FROM ({NEW_ROWS_WHOLE_ROW_SQL})"

HEAD_BY_POSITION_SQL = """
SELECT * EXCLUDE (pos) FROM (SELECT *, row_number() OVER (ORDER BY id) AS pos FROM staged_listings)
WHERE pos <= (SELECT count(*) * 80 // 100 FROM staged_listings)
"""

POSITION_RANGE_SLICE_SQL = """
SELECT * EXCLUDE (pos), pos AS position
FROM (SELECT *, row_number() OVER (ORDER BY id) AS pos FROM staged_listings)
WHERE pos > (SELECT count(*) * 80 // 100 FROM staged_listings) AND pos <= (SELECT count(*) FROM staged_listings)
"""

FIRST_N_BY_ORDER_SQL = """
SELECT * EXCLUDE (pos)
FROM (SELECT *, row_number() OVER (ORDER BY ListedAt ASC NULLS LAST, id ASC) AS pos FROM staged_listings)
WHERE pos <= (SELECT count(*) * 60 // 100 FROM staged_listings)
"""

LATEST_BY_ID_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, id, SquareFeet, Bedrooms, Bathrooms, Neighborhood, YearBuilt, Price, District, ListedAt
FROM (SELECT *, row_number() OVER (ORDER BY id DESC NULLS LAST, ListedAt DESC NULLS LAST, Price DESC NULLS LAST,
        SquareFeet ASC NULLS LAST, Bedrooms ASC NULLS LAST, Bathrooms ASC NULLS LAST, Neighborhood ASC NULLS LAST,
        YearBuilt ASC NULLS LAST, District ASC NULLS LAST) AS rank FROM warehouse_listings)
WHERE rank <= 20
"""

DEDUPE_LISTINGS_SQL = """
SELECT min(id) AS id, SquareFeet, Bedrooms, Bathrooms, Neighborhood, YearBuilt, Price, District, ListedAt,
       count(*) AS copies
FROM staged_listings GROUP BY SquareFeet, Bedrooms, Bathrooms, Neighborhood, YearBuilt, Price, District, ListedAt
"""

WAREHOUSE_DUPLICATES_SQL = """
SELECT id, SquareFeet, Bedrooms, Bathrooms, Neighborhood, YearBuilt, Price, District, ListedAt, count(*) AS copies
FROM warehouse_listings GROUP BY ALL HAVING count(*) >= 2
"""

DELETED_ROWS_SQL = """
SELECT id, SquareFeet, Bedrooms, Bathrooms, Neighborhood, YearBuilt, Price, District, ListedAt, count(*) AS copies
FROM warehouse_listings w WHERE NOT EXISTS (SELECT 1 FROM staged_listings s WHERE s.id = w.id) GROUP BY ALL
"""

_DIFFERS = {c: f"(d.{c} IS DISTINCT FROM s.{c})" for c in ALL_BUT_ID}

CHANGED_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM warehouse_listings),
j AS (SELECT d.id, s.Price AS sp, {", ".join(f"{e} AS c_{c}" for c, e in _DIFFERS.items())}
      FROM d JOIN staged_listings s ON d.id = s.id)
SELECT id,
       list_filter([{", ".join(f"CASE WHEN bool_or(c_{c}) THEN '{c}' END" for c in ALL_BUT_ID)}],
                   lambda x: x IS NOT NULL) AS changed_columns,
       count(*) AS versions, any_value(sp) AS Price_staging
FROM j GROUP BY id HAVING bool_or({" OR ".join(f"c_{c}" for c in ALL_BUT_ID)})
"""

LOAD_RECONCILIATION_SQL = f"""
WITH sid AS (SELECT DISTINCT id FROM staged_listings), wid AS (SELECT DISTINCT id FROM warehouse_listings),
wd AS (SELECT DISTINCT * FROM warehouse_listings)
SELECT (SELECT count(*) FROM staged_listings) AS source_rows,
       (SELECT count(*) FROM warehouse_listings) AS target_rows,
       (SELECT count(*) FROM wid) AS target_ids,
       (SELECT count(*) FROM sid WHERE id NOT IN (SELECT id FROM wid)) AS new_ids,
       (SELECT count(*) FROM wid WHERE id NOT IN (SELECT id FROM sid)) AS gone_ids,
       (SELECT count(DISTINCT d.id) FROM wd d JOIN staged_listings s ON d.id = s.id
        WHERE {" OR ".join(_DIFFERS.values())}) AS changed_ids,
       (SELECT count(*) FROM warehouse_listings) - (SELECT count(*) FROM wd) AS duplicate_rows
"""

_PROFILE_TYPES = [("id", "bigint"), ("SquareFeet", "bigint"), ("Bedrooms", "bigint"), ("Bathrooms", "bigint"),
                  ("Neighborhood", "string"), ("YearBuilt", "bigint"), ("Price", "double"),
                  ("District", "string"), ("ListedAt", "timestamp")]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, '{t}' AS type, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM staged_listings" for c, t in _PROFILE_TYPES)

NORMALIZE_CATEGORIES_SQL = f"""
SELECT id, Neighborhood AS Neighborhood_raw,
       CASE {_TRIMMED_AREA} WHEN 'rural' THEN 'Rural' WHEN 'suburb' THEN 'Suburb' WHEN 'urban' THEN 'Urban' END
       AS Neighborhood
FROM staged_listings
"""

VALIDATE_LISTINGS_SQL = f"""
SELECT id, reason IS NULL AS valid, reason FROM (
  SELECT id, CASE
    WHEN SquareFeet IS NULL OR Bedrooms IS NULL OR Bathrooms IS NULL OR Neighborhood IS NULL
         OR YearBuilt IS NULL OR Price IS NULL THEN 'null_field'
    WHEN isnan(Price) OR isinf(Price) OR Price <= 0 THEN 'bad_price'
    WHEN {_TRIMMED_AREA} NOT IN ('rural', 'suburb', 'urban') THEN 'bad_neighborhood'
  END AS reason FROM staged_listings)
"""

LATE_LISTINGS_SQL = """
SELECT id, ListedAt, (epoch_us(high) - epoch_us(ListedAt)) // 1000000 AS lateness_seconds
FROM (SELECT id, ListedAt,
             max(ListedAt) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM staged_listings)
WHERE ListedAt IS NOT NULL AND high IS NOT NULL AND epoch_us(high) - epoch_us(ListedAt) > 86400000000
"""

REGRESSION_METRICS_SQL = """
SELECT count(*) AS rows, sqrt(avg(e * e)) AS rmse,
       1 - sum(e * e) / (var_pop(Price) * count(*)) AS r2
FROM (SELECT Price, CAST(100 * SquareFeet + 5000 * Bedrooms + 3000 * Bathrooms AS DOUBLE) - Price AS e
      FROM staged_listings
      WHERE SquareFeet IS NOT NULL AND Bedrooms IS NOT NULL AND Bathrooms IS NOT NULL
        AND Price IS NOT NULL AND NOT isnan(Price))
"""

SELECT_LIMIT_SQL = "SELECT * FROM staged_listings ORDER BY id LIMIT 5000"

FULL_LOAD_SQL = """
SELECT * EXCLUDE (pos) FROM (SELECT *, row_number() OVER (ORDER BY id) AS pos FROM staged_listings)
WHERE pos <= (SELECT count(*) * 60 // 100 FROM staged_listings)
"""
