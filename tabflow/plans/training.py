"""Training, tuning, evaluation, saving and scoring of the two forest models.

- Price of a listing (regression) from SquareFeet, Bedrooms, Bathrooms,
  YearBuilt and the Neighborhood category, over the staging table.
- Education of a bank contact (classification) from seven numbers and six
  categories, over the bank table; applied to the prospects file.

Rows train when a seeded hash of their id falls in the first 60 of 100
buckets; category and label codes are fitted on training rows only. Tuning
is 5-fold cross-validation with folds from a second hash of the id.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import metrics, models, versions
from tabflow.operators.features import with_split
from tabflow.operators.models import EDUCATION_SPEC, PRICE_SPEC, ModelSpec
from tabflow.plans.bank import bank, prospect_features, prospects
from tabflow.operators.compare import new_rows_by_key
from tabflow.plans.listings import staged
from tabflow.plans.tables import CSV_LINES, WAREHOUSE, table
from tabflow.reporting import report
from tabflow.session import checkpoint_root, materialize, scratch_path
from tabflow.sources.csv_lines import read_listing_lines

# Tree depth and count of a forest fitted without tuning (Spark's defaults)
DEFAULT_FOREST = {"numTrees": 20, "maxDepth": 5}
# Those of a price model that is fitted without tuning but used for prices
PRICE_FOREST = {"numTrees": 50, "maxDepth": 8}


def _encoded(df: DataFrame, spec: ModelSpec):
    """Usable rows with split, plus encoders fitted on the training side."""
    rows = with_split(models.usable_rows(df, spec), spec.key)
    encoders = models.fit_encoders(rows.where(F.col("split") == "train"), spec)
    return rows, encoders


def _feature_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    rows, encoders = _encoded(df, spec)
    out = encoders.encode(rows)
    return out.select(spec.key, "split", vector_to_array(F.col("features")).alias("features"),
                      F.col("label").cast("double").alias("label"))


def prepare_price_features(spark: SparkSession, root: str) -> DataFrame:
    """id, split, the five price features as doubles, and label = Price."""
    return _feature_rows(staged(spark, root), PRICE_SPEC)


def prepare_bank_features(spark: SparkSession, root: str) -> DataFrame:
    """id, split, the thirteen education features as doubles, and the label code."""
    return _feature_rows(bank(spark, root), EDUCATION_SPEC)


def assemble_feature_vector(spark: SparkSession, root: str) -> DataFrame:
    """id and the five house features, Neighborhood coded over all staging rows.

    Rows with a null feature are left out, and their number is reported.
    """
    s = staged(spark, root)
    inputs = ["SquareFeet", "Bedrooms", "Bathrooms", "YearBuilt", "Neighborhood"]
    complete = F.lit(True)
    for c in inputs:
        complete = complete & F.col(c).isNotNull()
    rows = s.where(complete)
    indexer = models.fit_indexers(s.where(F.col("Neighborhood").isNotNull()), ["Neighborhood"],
                                  models.CODE_SUFFIX, keep_unseen=False)
    coded = indexer.transform(rows)
    out = models.assembler(["SquareFeet", "Bedrooms", "Bathrooms", "YearBuilt", "Neighborhood_code"]).transform(coded)
    left_out = s.where(~complete).count()
    report("assemble_feature_vector", rows_left_out=left_out)
    return out.select("id", vector_to_array(F.col("features")).alias("features"))


@dataclass
class Fitted:
    model: PipelineModel
    encoders: models.Encoders
    rows: DataFrame


def default_fit(df: DataFrame, spec: ModelSpec) -> Fitted:
    """A forest with Spark's default settings, fitted on the training side of the usable rows."""
    rows, encoders = _encoded(df, spec)
    train = rows.where(F.col("split") == "train")
    model, _ = models.fit_model(train, spec, encoders, seed=42, **DEFAULT_FOREST)
    return Fitted(model, encoders, rows)


def fit_forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Default forest of education; held-out rows with a known label, scored."""
    fit = default_fit(bank(spark, root), EDUCATION_SPEC)
    test = fit.rows.where(F.col("split") == "test").where(F.col("education").isin(fit.encoders.classes))
    scored = models.predict(fit.model, test)
    return scored.select("id", "education", "prediction", "probability")


def predict_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Every held-out bank row scored by the default forest, without its label."""
    fit = default_fit(bank(spark, root), EDUCATION_SPEC)
    test = fit.rows.where(F.col("split") == "test").drop("education")
    scored = models.predict(fit.model, test)
    return scored.select("id", "probability", "prediction_code", "prediction")


def fit_forest_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Default regression forest of Price; held-out rows with their prediction."""
    fit = default_fit(staged(spark, root), PRICE_SPEC)
    test = fit.rows.where(F.col("split") == "test")
    return models.predict(fit.model, test).select("id", "Price", "prediction")


@dataclass
class Tuned:
    """A saved model's folder, the score of each grid point, and the scored held-out rows."""

    model_path: str
    scores: DataFrame
    predictions: DataFrame


GRID_SCHEMA = "max_depth int, num_trees int, score double, best boolean"


def tune_and_save(df: DataFrame, spec: ModelSpec, path: str, overwrite: bool = False,
                  depths=models.DEPTHS, tree_counts=models.TREE_COUNTS, folds: int = 5,
                  parallelism: int = 8) -> Tuned:
    """Cross-validate the grid, refit the best on all training rows, save, evaluate.

    The saved folder holds the whole pipeline (encoders, forest and label
    decoding). Saving to an existing folder fails unless ``overwrite``.
    """
    rows, encoders = _encoded(df, spec)
    train = rows.where(F.col("split") == "train")
    if spec.task == "classification":
        encoders = replace(encoders, ranges=models.fit_ranges(train, spec))
    encoders, encoded = models.training_set(train, spec, encoders, folds)
    encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if spec.task == "classification":
            best, scores = models.cross_validate_classes(encoded, spec, encoders, depths, tree_counts, folds)
        else:
            estimator = models.forest(spec, encoders.max_bins, seed=42, **models.weighted(spec))
            best, scores = models.cross_validate(encoded, spec, estimator, depths, tree_counts, folds, "fold",
                                                 parallelism)
    finally:
        encoded.unpersist()
    model = models.assemble_model(encoders, best)
    models.save_model(model, path, overwrite=overwrite)
    test = rows.where(F.col("split") == "test")
    scored = models.predict_by_ranges(model, test, spec)
    if spec.task == "classification":
        scored = materialize(scored.select(*test.columns, "prediction"), "predictions")
        m = metrics.accuracy(scored, F.col("prediction"), F.col(spec.target)).first().asDict()
    else:
        m = metrics.regression_metrics(scored, F.col("prediction"), F.col(spec.target)).first().asDict()
    report(f"train {spec.target}", **m, grid=scores)
    return Tuned(path, df.sparkSession.createDataFrame(scores, GRID_SCHEMA), scored)


def tuned_model(spark: SparkSession, root: str, spec: ModelSpec) -> Tuned:
    """The tuned model of ``spec`` over the dataset at ``root``.

    Its folder, under the session's checkpoint folder, is named by a digest of the usable
    rows: jobs over the same rows share one model, and changed rows get a new one. The
    grid's scores are written last, so a folder that has them is complete.
    """
    source = bank(spark, root) if spec is EDUCATION_SPEC else staged(spark, root)
    usable = models.usable_rows(source, spec)
    rows, digest = usable.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64(spec.key, spec.target, *spec.features).cast("decimal(20,0)"))).first()
    folder = f"{checkpoint_root(spark).rstrip('/')}/{spec.target.lower()}-model-{rows}-{digest}"
    try:
        scores = spark.read.schema(GRID_SCHEMA).parquet(f"{folder}/scores")
    except AnalysisException:
        tuned = tune_and_save(source, spec, f"{folder}/model", overwrite=True)
        tuned.scores.coalesce(1).write.parquet(f"{folder}/scores")
        return tuned
    test = models.split_rows(usable, spec)[1]
    model = models.load_model(f"{folder}/model")
    return Tuned(f"{folder}/model", scores, models.predict_by_ranges(model, test, spec))


def cross_validate_forest(spark: SparkSession, root: str) -> DataFrame:
    """Mean 5-fold accuracy of every grid point of the education forest, best marked."""
    tuned = tuned_model(spark, root, EDUCATION_SPEC)
    return tuned.scores.withColumnRenamed("score", "mean_accuracy")


def train_education_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out bank rows with the tuned, saved education model's prediction."""
    tuned = tuned_model(spark, root, EDUCATION_SPEC)
    return tuned.predictions.select("id", "education", "prediction")


def train_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out listings with the tuned, saved price model's prediction."""
    tuned = tuned_model(spark, root, PRICE_SPEC)
    return tuned.predictions.select("id", "Price", "prediction")


def save_and_reload_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Predictions of a fitted price model and of its copy reloaded in a new session."""
    fit = default_fit(staged(spark, root), PRICE_SPEC)
    path = path or scratch_path(spark, "price-model")
    models.save_model(fit.model, path)
    loaded = PipelineModel.read().session(models.new_session(spark)).load(path)
    test = fit.rows.where(F.col("split") == "test").drop("Price", "split")
    first = fit.model.transform(test).select(*test.columns, F.col("prediction").alias("prediction_saved"))
    both = loaded.transform(first).withColumnRenamed("prediction", "prediction_loaded")
    return both.select("id", "prediction_saved", "prediction_loaded")


def compare_scores(model: PipelineModel, held_out: DataFrame, newer: DataFrame,
                   spec: ModelSpec = PRICE_SPEC) -> DataFrame:
    """Errors of a regression model on held-out and on newer rows, a row for each set.

    ``rmse_ratio`` is a set's error over the held-out error: well above 1, the model no
    longer fits what arrives. Scores that are undefined, as over an empty set, are null.
    """
    def scored(rows: DataFrame, name: str) -> DataFrame:
        found = metrics.regression_metrics(models.predict(model, rows), "prediction", spec.target)
        return found.select(F.lit(name).alias("row_set"), "rows", "rmse", "r2")

    held = scored(held_out, "held_out").first()
    base = F.lit(held["rmse"]).cast("double")
    both = held_out.sparkSession.createDataFrame([held], "row_set string, rows bigint, rmse double, r2 double")
    return both.unionByName(scored(newer, "new")).withColumn("rmse_ratio", F.try_divide("rmse", base))


def model_drift_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Whether a price model learned from the warehouse still fits newly staged listings.

    The model is fitted on the warehouse's training rows, saved with its encoders and
    loaded again; new listings are those whose id the warehouse lacks.
    """
    warehouse = table(spark, root, WAREHOUSE)
    train, held_out = models.split_rows(models.usable_rows(warehouse, PRICE_SPEC), PRICE_SPEC)
    model, _ = models.fit_model(train, PRICE_SPEC, **PRICE_FOREST)
    path = path or scratch_path(spark, "price-model")
    models.save_model(model, path)
    newer = new_rows_by_key(models.usable_rows(staged(spark, root), PRICE_SPEC), warehouse)
    return compare_scores(models.load_model(path), held_out, newer)


def keep_better(candidate: PipelineModel, folder: str, held_out: DataFrame, spec: ModelSpec = PRICE_SPEC) -> DataFrame:
    """Publish a regression model to ``folder`` only if it beats the current one there.

    Both score ``held_out``, which neither may have been trained on; the lower error wins,
    and the current model on a tie. Without a current model, or if only the candidate's
    error is defined, the candidate is published. Returns a row for each model: ``model``
    (saved or retrained), ``scored_rows``, ``rmse``, ``r2`` and ``kept``.
    """
    spark = held_out.sparkSession
    scores = {}
    if versions.current_version(spark, folder) is not None:
        scores["saved"] = versions.load_current(spark, folder)
    scores["retrained"] = candidate
    scores = {name: metrics.regression_metrics(models.predict_by_ranges(model, held_out, spec), "prediction", spec.target).first()
              for name, model in scores.items()}
    error = {name: float("inf") if m.rmse is None or m.rmse != m.rmse else m.rmse for name, m in scores.items()}
    kept = "retrained" if "saved" not in scores or error["retrained"] < error["saved"] else "saved"
    if kept == "retrained":
        versions.publish(candidate, folder, spark)
    report(f"keep the better {spec.target} model", kept=kept, **{f"{name}_rmse": m.rmse for name, m in scores.items()})
    return spark.createDataFrame([(name, m.rows, m.rmse, m.r2, name == kept) for name, m in scores.items()],
                                 "model string, scored_rows bigint, rmse double, r2 double, kept boolean")


def keep_better_price_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Retrain the price model on the staged listings; it replaces the saved one if it is better.

    The saved model is the one the warehouse's listings give; it is published to ``folder``
    first. Both models are compared on the staged listings that were held out. Returns a
    row for each model with its training rows, scores and whether it was kept.
    """
    folder = folder or scratch_path(spark, "price-models")
    old, _ = models.split_rows(models.usable_rows(table(spark, root, WAREHOUSE), PRICE_SPEC), PRICE_SPEC)
    new, held_out = models.split_rows(models.usable_rows(staged(spark, root), PRICE_SPEC), PRICE_SPEC)
    saved, _ = models.fit_model(old, PRICE_SPEC, **PRICE_FOREST)
    versions.publish(saved, folder, spark)
    retrained, _ = models.fit_model(new, PRICE_SPEC, **PRICE_FOREST)
    compared = keep_better(retrained, folder, held_out)
    rows = F.when(F.col("model") == "saved", F.lit(old.count())).otherwise(F.lit(new.count()))
    return compared.select("model", rows.cast("bigint").alias("train_rows"), "scored_rows", "rmse", "r2", "kept")


def held_out_rows_seen_in_training(spark: SparkSession, root: str) -> DataFrame:
    """Held-out listings that equal training rows in all features and the price.

    They make a held-out score look better than the model is. Training rows are
    grouped before the join, so a listing repeated many times is one row there.
    """
    train, held_out = models.split_rows(models.usable_rows(staged(spark, root), PRICE_SPEC), PRICE_SPEC)
    compared = [*PRICE_SPEC.features, PRICE_SPEC.target]
    copies = train.groupBy(*compared).agg(F.count(F.lit(1)).alias("training_copies"),
                                          F.min("id").alias("first_training_id"))
    return held_out.join(copies, compared).select("id", "training_copies", "first_training_id")


def score_complete_rows(model: PipelineModel, rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows with ``scored``, ``missing_fields`` and ``prediction``.

    A row with any missing feature is not scored. Every row goes through the
    model; missing inputs are filled for that and the prediction masked afterwards.
    """
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.features]),
                       lambda x: x.isNotNull())
    flagged = rows.withColumn("missing_fields", missing).withColumn("scored", F.size("missing_fields") == 0)
    filled = flagged.withColumns({
        c: (F.coalesce(F.col(c), F.lit("")) if c in spec.categorical else F.coalesce(F.col(c), F.lit(0.0)))
        for c in spec.features})
    return models.predict_by_ranges(model, filled, spec).withColumn("prediction", F.when(F.col("scored"), F.col("prediction")))


def price_csv_listings(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """A predicted price beside the asking price of every line of the listing exports.

    The model is fitted on the staged listings' training rows, saved with its
    encoders and loaded again for scoring.
    """
    train, _ = models.split_rows(models.usable_rows(staged(spark, root), PRICE_SPEC), PRICE_SPEC)
    model, _ = models.fit_model(train, PRICE_SPEC, **PRICE_FOREST)
    path = path or scratch_path(spark, "price-model")
    models.save_model(model, path)
    # Stored once, as scoring reads them twice and splitting lines takes long
    listings = materialize(read_listing_lines(table(spark, root, CSV_LINES)).select(
        "file_name", "line_no", PRICE_SPEC.target, *PRICE_SPEC.features), "listings")
    scored = score_complete_rows(models.load_model(path), listings, PRICE_SPEC)
    return scored.select("file_name", "line_no", "Price", "scored", "prediction")


def score_prospect_rows(model: PipelineModel, p: DataFrame, spec: ModelSpec = EDUCATION_SPEC) -> DataFrame:
    """Prospect rows with ``scored``, ``missing_fields`` and ``prediction``.

    Numeric text is parsed (whole numbers, '.0' allowed); categories are used
    as stored, unseen ones getting the unseen code.
    """
    models.check_inputs(p, spec)
    return score_complete_rows(model, prospect_features(p), spec)


def score_prospects(spark: SparkSession, root: str, set_aside: str | None = None) -> DataFrame:
    """Every prospect: scored or not, and the saved education model's prediction.

    Prospects that cannot be scored are written, with the fields they miss,
    to a set-aside folder.
    """
    tuned = tuned_model(spark, root, EDUCATION_SPEC)
    model = models.load_model(tuned.model_path)
    out = score_prospect_rows(model, prospects(spark, root))
    set_aside = set_aside or scratch_path(spark, "unscored-prospects")
    out.where(~F.col("scored")).select("prospect_id", "missing_fields").write.parquet(set_aside)
    return out.select("prospect_id", "scored", "prediction")


def score_csv(spark: SparkSession, model_path: str, csv_path: str, spec: ModelSpec = EDUCATION_SPEC) -> DataFrame:
    """Score the rows of CSV files with a saved education model.

    Fields are read as text and parsed as for the prospects file, so the same
    row scores the same from a CSV file or a table. Returns every input
    column with ``scored``, ``missing_fields`` and ``prediction``.
    """
    from tabflow.sources.csv_files import read_csv

    rows = read_csv(spark, csv_path, infer=False)
    scored = score_prospect_rows(models.load_model(model_path), rows, spec)
    return scored.select(*rows.columns, "scored", "missing_fields", "prediction")


# Reference SQL (DuckDB dialect) over the tables registered under their own
# names; tests compare each query above with its statement.

_TRAIN = "('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 < 60"
_SIDE = f"CASE WHEN {_TRAIN} THEN 'train' ELSE 'test' END"
_HOUSE_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in ["SquareFeet", "Bedrooms", "Bathrooms", "YearBuilt",
                                                            "Neighborhood"])

HOUSE_VECTOR_SQL = f"""
WITH d AS (SELECT Neighborhood, row_number() OVER (ORDER BY count(*) DESC, Neighborhood) - 1 AS code
           FROM staged_listings WHERE Neighborhood IS NOT NULL GROUP BY Neighborhood)
SELECT s.id, [CAST(s.SquareFeet AS DOUBLE), CAST(s.Bedrooms AS DOUBLE), CAST(s.Bathrooms AS DOUBLE),
              CAST(s.YearBuilt AS DOUBLE), CAST(d.code AS DOUBLE)] AS features
FROM staged_listings s JOIN d ON s.Neighborhood = d.Neighborhood
WHERE s.SquareFeet IS NOT NULL AND s.Bedrooms IS NOT NULL AND s.Bathrooms IS NOT NULL AND s.YearBuilt IS NOT NULL
"""

SEEN_IN_TRAINING_SQL = f"""
WITH b AS (SELECT *, {_SIDE} AS split FROM staged_listings
           WHERE {_HOUSE_COMPLETE} AND Price IS NOT NULL AND NOT isnan(Price))
SELECT h.id, count(*) AS training_copies, min(t.id) AS first_training_id
FROM b h JOIN b t USING (SquareFeet, Bedrooms, Bathrooms, YearBuilt, Neighborhood, Price)
WHERE h.split = 'test' AND t.split = 'train' GROUP BY h.id
"""

PRICE_FEATURES_SQL = f"""
WITH b AS (SELECT *, {_SIDE} AS split FROM staged_listings
           WHERE {_HOUSE_COMPLETE} AND Price IS NOT NULL AND NOT isnan(Price)),
d AS (SELECT Neighborhood, row_number() OVER (ORDER BY count(*) DESC, Neighborhood) - 1 AS code
      FROM b WHERE split = 'train' GROUP BY Neighborhood)
SELECT b.id, b.split,
       [CAST(b.SquareFeet AS DOUBLE), CAST(b.Bedrooms AS DOUBLE), CAST(b.Bathrooms AS DOUBLE),
        CAST(b.YearBuilt AS DOUBLE), CAST(coalesce(d.code, (SELECT count(*) FROM d)) AS DOUBLE)] AS features,
       b.Price AS label
FROM b LEFT JOIN d ON b.Neighborhood = d.Neighborhood
"""


def _bank_features_sql() -> str:
    spec = EDUCATION_SPEC
    complete = " AND ".join(f"{c} IS NOT NULL" for c in [*spec.features, spec.target])
    ctes = [f"b AS (SELECT *, {_SIDE} AS split FROM bank_marketing WHERE {complete})"]
    for c in [*spec.categorical, spec.target]:
        ctes.append(f"d_{c} AS (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS code "
                    f"FROM b WHERE split = 'train' GROUP BY {c})")
    parts = []
    for c in spec.features:
        if c in spec.categorical:
            parts.append(f"CAST(coalesce(d_{c}.code, (SELECT count(*) FROM d_{c})) AS DOUBLE)")
        else:
            parts.append(f"CAST(b.{c} AS DOUBLE)")
    joins = " ".join(f"LEFT JOIN d_{c} ON b.{c} = d_{c}.v" for c in [*spec.categorical, spec.target])
    return (f"WITH {', '.join(ctes)} SELECT b.id, b.split, [{', '.join(parts)}] AS features, "
            f"CAST(d_{spec.target}.code AS DOUBLE) AS label FROM b {joins}")


BANK_FEATURES_SQL = _bank_features_sql()
