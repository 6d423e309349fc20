"""What the forest models tell about rows already stored.

Listings priced by models that never saw them, unknown education filled in, and the
features the education model relies on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators import models
from tabflow.operators.compare import row_digest
from tabflow.operators.features import with_fold
from tabflow.operators.models import EDUCATION_SPEC, PRICE_SPEC, ModelSpec
from tabflow.operators.ordering import with_row_index
from tabflow.plans.bank import bank
from tabflow.plans.listings import staged
from tabflow.plans.training import PRICE_FOREST, default_fit, score_complete_rows
from tabflow.reporting import report
from tabflow.session import fresh_database, materialize
from tabflow.sources.catalog import overwrite_table, read_table

# Forest that fills in education: deep enough for all 13 features
FILLING_FOREST = {"numTrees": 50, "maxDepth": 10}


def predict_unseen(df: DataFrame, spec: ModelSpec = PRICE_SPEC, folds: int = 5, **params) -> DataFrame:
    """The key, target and ``prediction`` of each usable row, by a model fitted without it.

    Rows that are equal in all features and the target share a fold, and each fold is
    scored by a model, encoders included, that learned from the other folds. So copies of a row
    never help to predict it, and they get equal predictions. Needs rows in two folds.
    """
    usable = models.usable_rows(df, spec)
    keyed = usable.withColumn("_row", row_digest(usable, [*spec.features, spec.target]))
    rows = materialize(with_fold(keyed, "_row", folds=folds).drop("_row"), "folds")
    scored = []
    for fold in range(folds):
        model, _ = models.fit_model(rows.where(F.col("fold") != fold), spec, **params)
        scored.append(models.predict(model, rows.where(F.col("fold") == fold)).select(spec.key, spec.target, "prediction"))
    return reduce(DataFrame.unionByName, scored)


def mark_outliers(scored: DataFrame, target: str, times: float = 3.0, name: str = "mispriced") -> DataFrame:
    """Add ``name``: the prediction is off by more than ``times`` the root mean squared error."""
    error = F.col(target) - F.col("prediction")
    rmse = scored.agg(F.sqrt(F.avg(error * error))).first()[0]
    return scored.withColumn(name, F.abs(error) > F.lit(rmse).cast("double") * times)


def find_mispriced_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing that can be priced, its price by a model that never saw it, and whether they are far apart."""
    priced = materialize(predict_unseen(staged(spark, root), PRICE_SPEC, **PRICE_FOREST), "priced")
    return mark_outliers(priced, "Price")


def fill_unknown(df: DataFrame, spec: ModelSpec = EDUCATION_SPEC, unknown: str = "unknown", **params) -> DataFrame:
    """Predict a class where it is null or ``unknown``, from the rows where it is known.

    The model learns from the training side of the known rows. Returns for each row the key,
    the target as stored, ``prediction`` (null if a feature is null), the target with gaps
    filled as ``<target>_filled``, and ``filled``, whether that value is the model's.
    """
    stored = F.col(spec.target)
    known = stored.isNotNull() & (stored != unknown)
    train, _ = models.split_rows(models.usable_rows(df.where(known), spec), spec)
    model, _ = models.fit_model(train, spec, **params)
    filled = ~F.coalesce(known, F.lit(False)) & F.col("prediction").isNotNull()
    return score_complete_rows(model, df, spec).select(
        spec.key, spec.target, "prediction",
        F.when(filled, F.col("prediction")).otherwise(stored).alias(f"{spec.target}_filled"), filled.alias("filled"))


def fill_unknown_education(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """All bank contacts with their education, stored and filled in, written to a table."""
    name = name or f"{fresh_database(spark, 'bank')}.contact_education"
    overwrite_table(fill_unknown(bank(spark, root), **FILLING_FOREST), name)
    out = read_table(spark, name)
    report("fill_unknown_education", table=name, filled=out.where("filled").count())
    return out


def feature_importance(model, rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """How much a classifier's accuracy on ``rows`` falls when one feature is shuffled.

    Each row is paired with another one at random and takes over one of its features at a
    time. Two random orders make the pairs, so every value is used exactly once. All features
    are scored in one pass. Returns ``feature``, ``rows``, ``accuracy``,
    ``shuffled_accuracy`` and ``loss``; no rows for an empty input.
    """
    right = (F.col("prediction") == F.col(spec.target)).cast("int")
    columns = [spec.key, spec.target, *spec.features]
    scored = models.predict(model, rows.select(*columns)).select(*columns, right.alias("right"))
    scored = materialize(scored, "scored")
    donors = with_row_index(scored.select(F.struct(*spec.features).alias("other")), [F.xxhash64(F.lit(1), "other")])
    receivers = with_row_index(scored, [F.xxhash64(F.lit(2), *columns)])
    paired = receivers.join(donors, "position").withColumn("feature", F.explode(F.array(*map(F.lit, spec.features))))
    shuffled = paired.select(spec.target, "right", "feature", *[
        F.when(F.col("feature") == c, F.col(f"other.{c}")).otherwise(F.col(c)).alias(c) for c in spec.features])
    found = models.predict(model, shuffled).groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("right").alias("accuracy"), F.avg(right).alias("shuffled_accuracy"))
    return found.withColumn("loss", F.col("accuracy") - F.col("shuffled_accuracy"))


def education_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The bank features by how much the held-out accuracy of the education model needs them."""
    fit = default_fit(bank(spark, root), EDUCATION_SPEC)
    held_out = fit.rows.where((F.col("split") == "test") & F.col("education").isin(fit.encoders.classes))
    return feature_importance(fit.model, held_out, EDUCATION_SPEC)
