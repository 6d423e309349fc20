"""Analyses and shaping of the bank contact table and the prospects file.

Each function takes ``(spark, root)`` and returns a DataFrame computed on the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.casting import WHOLE_NUMBER_PATTERN, cast_double, parse_whole_number
from tabflow.functions.keys import split_side
from tabflow.functions.text import trim_space, with_upper
from tabflow.operators import metrics, ordering
from tabflow.operators.features import category_dictionary, with_fold
from tabflow.operators.models import EDUCATION_SPEC
from tabflow.plans.tables import BANK, PROSPECTS, table
from tabflow.session import scratch_path
from tabflow.sources.json_records import to_json_records, write_json_lines

# The categorical columns of the bank table, each coded on its own
BANK_CATEGORIES = ["job", "marital", "education", "housing", "loan", "contact", "month"]
# The numeric text fields of the prospects file
PROSPECT_NUMBERS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
# Columns that identify a contact and are not model inputs
IDENTITY_COLUMNS = ["name", "job_upper", "id", "row_number"]


def bank(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, BANK)


def prospects(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, PROSPECTS)


def index_bank_categories(spark: SparkSession, root: str) -> DataFrame:
    """Dictionaries of the seven categorical columns, from one shared scan."""
    return category_dictionary(bank(spark, root), BANK_CATEGORIES)


def keyed_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """id and side ('train' or 'test') from a seeded hash of id."""
    return bank(spark, root).select("id", split_side(F.col("id"), 42, 60).alias("split"))


def cv_fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with a fold 0-4 from a hash of id salted apart from the split."""
    b = bank(spark, root).where(split_side(F.col("id"), 42, 60) == "train")
    return with_fold(b.select("id"), "id", 42, 5, "fold")


def index_label_values(spark: SparkSession, root: str) -> DataFrame:
    """education codes fitted on training rows, with row counts on each side."""
    b = bank(spark, root).where(F.col("education").isNotNull()).withColumn("split", split_side(F.col("id")))
    counts = b.groupBy("education").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"))
    codes = category_dictionary(b.where(F.col("split") == "train"), ["education"]).select(
        F.col("value").alias("education"), "code")
    out = counts.join(codes, "education", "left")
    return out.select("education", "code", F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"))


def education_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of each education value (null included) per split side."""
    b = bank(spark, root).withColumn("split", split_side(F.col("id")))
    per = b.groupBy("split", "education").agg(F.count(F.lit(1)).alias("rows"))
    totals = b.groupBy("split").agg(F.count(F.lit(1)).alias("_total"))
    return per.join(F.broadcast(totals), "split").select(
        "split", "education", F.col("rows").cast("bigint"), (F.col("rows") / F.col("_total")).alias("share"))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the rule 'management is tertiary, all else secondary'."""
    b = bank(spark, root).where(F.col("education").isNotNull())
    guess = F.when(F.col("job") == "management", F.lit("tertiary")).otherwise(F.lit("secondary"))
    return metrics.accuracy(b, guess, F.col("education"))


def binary_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of balance as a score for 'tertiary' against every other class."""
    b = bank(spark, root).where(F.col("balance").isNotNull() & F.col("education").isNotNull())
    label = (F.col("education") == "tertiary").cast("int")
    return metrics.binary_auc(b.select(F.col("balance").cast("double").alias("s"), label.alias("y")), "s", "y")


def select_columns_in_order(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen features in model order, then the label."""
    b = bank(spark, root)
    wanted = [*EDUCATION_SPEC.features, EDUCATION_SPEC.target]
    missing = [c for c in wanted if c not in b.columns]
    if missing:
        raise ValueError(f"bank table lacks columns {missing}")
    return b.select(*wanted)


def drop_named_columns(spark: SparkSession, root: str) -> DataFrame:
    """The bank table without its identity columns; absent names are ignored."""
    return bank(spark, root).drop(*IDENTITY_COLUMNS)


def _total_order(df: DataFrame) -> list:
    return [F.col("id").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in df.columns if c != "id"]


def row_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every bank row with its position 1..N in a total order over all columns."""
    b = bank(spark, root)
    out = ordering.with_row_index(b, _total_order(b), name="position", start=1)
    return out.select("position", *b.columns)


def skip_first_row(spark: SparkSession, root: str) -> DataFrame:
    """All bank rows but the first in the total order, without numbering."""
    b = bank(spark, root)
    return ordering.skip_first(b, _total_order(b))


def rows_as_json(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every bank row as one JSON object, written as JSON Lines and read back."""
    b = bank(spark, root)
    path = path or scratch_path(spark, "bank-json")
    write_json_lines(to_json_records(b, name="json"), path, column="json")
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def upper_case_job(spark: SparkSession, root: str) -> DataFrame:
    """job and its upper-case copy; the stored job_upper is ignored."""
    return with_upper(bank(spark, root).select("id", "job"), "job", "job_upper_new")


def cast_columns_to_double(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The prospects file with its numeric text fields as doubles, in place."""
    return cast_double(prospects(spark, root), PROSPECT_NUMBERS, strict=strict)


def prospect_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Per model input: present, unusable values, and categories unseen in training data."""
    p, b = prospects(spark, root), bank(spark, root)
    cats = [c for c in EDUCATION_SPEC.categorical]
    present = [c for c in EDUCATION_SPEC.features if c in p.columns]
    aggs = []
    for c in present:
        if c in cats:
            bad = F.col(c).isNull()
        else:
            bad = F.col(c).isNull() | ~trim_space(F.col(c)).rlike(WHOLE_NUMBER_PATTERN)
        aggs.append(F.count_if(bad).alias(f"m_{c}"))
    missing = p.agg(*aggs) if aggs else None
    seen = b.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                        for c in cats])).alias("e")).select("e.*").dropDuplicates()
    cat_present = [c for c in cats if c in p.columns]
    unseen = None
    if cat_present:
        asked = p.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                             for c in cat_present])).alias("e")).select("e.*")
        unseen = (asked.where(F.col("value").isNotNull())
                  .groupBy("column", "value").agg(F.count(F.lit(1)).alias("prospects"))
                  .join(seen, ["column", "value"], "left_anti")
                  .groupBy("column").agg(F.sum("prospects").alias("unseen")))
    rows = []
    for c in EDUCATION_SPEC.features:
        if c in present:
            rows.append(F.struct(F.lit(c).alias("column"), F.lit(True).alias("present"),
                                 F.col(f"m_{c}").cast("bigint").alias("missing")))
        else:
            rows.append(F.struct(F.lit(c).alias("column"), F.lit(False).alias("present"),
                                 F.lit(None).cast("bigint").alias("missing")))
    base = missing.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if unseen is not None:
        base = base.join(F.broadcast(unseen), "column", "left")
    else:
        base = base.withColumn("unseen", F.lit(None).cast("bigint"))
    unseen_value = (F.when(~F.col("present"), F.lit(None).cast("bigint"))
                    .when(F.col("column").isin(cats), F.coalesce(F.col("unseen"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint"))
    return base.select("column", "present", "missing", unseen_value.alias("unseen"))


def prospect_features(p: DataFrame) -> DataFrame:
    """Prospect text fields as model inputs: whole numbers parsed, categories as stored."""
    return p.withColumns({c: parse_whole_number(F.col(c)).cast("double") for c in PROSPECT_NUMBERS if c in p.columns})


# Reference SQL (DuckDB dialect) over the tables registered under their own
# names; tests compare each query above with its statement.

_TRAIN = "('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 < 60"
_SIDE = f"CASE WHEN {_TRAIN} THEN 'train' ELSE 'test' END"
_BANK_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "id", "name", "age", "job", "job_upper", "marital", "education", "balance", "housing", "loan", "contact",
    "day", "month", "duration", "campaign", "pdays", "previous"])
_TRIM = r"regexp_replace({c}, '^[\s\x0B\p{{Z}}]+|[\s\x0B\p{{Z}}]+$', '', 'g')"

BANK_DICTIONARIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, value, CAST(row_number() OVER (ORDER BY rows DESC, value) - 1 AS DOUBLE) AS code, rows "
    f"FROM (SELECT {c} AS value, count(*) AS rows FROM bank_marketing WHERE {c} IS NOT NULL GROUP BY {c})"
    for c in BANK_CATEGORIES)

KEYED_SPLIT_SQL = f"SELECT id, {_SIDE} AS split FROM bank_marketing"

FOLD_ASSIGNMENT_SQL = f"""
SELECT id, CAST(('0x' || substr(md5('fold:42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 5 AS INTEGER) AS fold
FROM bank_marketing WHERE {_TRAIN}
"""

LABEL_DICTIONARY_SQL = f"""
WITH b AS (SELECT education, {_SIDE} AS split FROM bank_marketing WHERE education IS NOT NULL),
c AS (SELECT education, count(*) FILTER (WHERE split = 'train') AS train_rows,
             count(*) FILTER (WHERE split = 'test') AS test_rows FROM b GROUP BY education),
d AS (SELECT education, CAST(row_number() OVER (ORDER BY train_rows DESC, education) - 1 AS DOUBLE) AS code
      FROM c WHERE train_rows > 0)
SELECT c.education, d.code, c.train_rows, c.test_rows FROM c LEFT JOIN d ON c.education = d.education
"""

CLASS_COUNTS_SQL = f"""
SELECT split, education, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (SELECT {_SIDE} AS split, education FROM bank_marketing) GROUP BY split, education
"""

RULE_ACCURACY_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE CASE WHEN job = 'management' THEN 'tertiary' ELSE 'secondary' END = education) AS correct,
       CASE WHEN count(*) > 0 THEN correct / count(*) END AS accuracy
FROM bank_marketing WHERE education IS NOT NULL
"""

BALANCE_AUC_SQL = """
WITH b AS (SELECT CAST(balance AS DOUBLE) AS s, CASE WHEN education = 'tertiary' THEN 1 ELSE 0 END AS y
           FROM bank_marketing WHERE balance IS NOT NULL AND education IS NOT NULL),
g AS (SELECT s, CAST(sum(y) AS DOUBLE) AS pos, CAST(sum(1 - y) AS DOUBLE) AS neg FROM b GROUP BY s),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END
       AS auc
FROM c
"""

TRAINING_COLUMNS_SQL = """
SELECT age, job, marital, housing, loan, contact, balance, day, month, duration, campaign, pdays, previous, education
FROM bank_marketing
"""

WITHOUT_IDENTITY_SQL = """
SELECT age, job, marital, education, balance, housing, loan, contact, day, month, duration, campaign, pdays, previous
FROM bank_marketing
"""

ROW_POSITIONS_SQL = f"SELECT row_number() OVER (ORDER BY {_BANK_ORDER}) AS position, * FROM bank_marketing"

SKIP_FIRST_ROW_SQL = f"""
SELECT * EXCLUDE (p) FROM (SELECT *, row_number() OVER (ORDER BY {_BANK_ORDER}) AS p FROM bank_marketing) WHERE p > 1
"""

UPPER_JOB_SQL = "SELECT id, job, upper(job) AS job_upper_new FROM bank_marketing"

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _as_double(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN CAST({t} AS DOUBLE) END AS {c}"


PROSPECT_DOUBLES_SQL = f"""
SELECT prospect_id, name, {_as_double('age')}, job, marital, housing, loan, contact, {_as_double('balance')},
       {_as_double('day')}, month, {_as_double('duration')}, {_as_double('campaign')}, {_as_double('pdays')},
       {_as_double('previous')}
FROM bank_prospects
"""


def _schema_row(c: str) -> str:
    if c in PROSPECT_NUMBERS:
        bad = f"{c} IS NULL OR NOT regexp_matches({_TRIM.format(c=c)}, '^[+-]?[0-9]+(\\.0)?$')"
        unseen = "0"
    else:
        bad = f"{c} IS NULL"
        unseen = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
                  f"(SELECT {c} FROM bank_marketing WHERE {c} IS NOT NULL))")
    return (f"SELECT '{c}' AS column, true AS present, count(*) FILTER (WHERE {bad}) AS missing, "
            f"CAST({unseen} AS BIGINT) AS unseen FROM bank_prospects")


PROSPECT_SCHEMA_SQL = "\nUNION ALL\n".join(_schema_row(c) for c in EDUCATION_SPEC.features)
