"""Forests grown where their rows are: splits, groups of rows, tuning, saving."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.operators import models
from tabflow.plans import training
from tests.conftest import dataset

SPEC = models.ModelSpec(("a", "b", "c"), ("c",), "y", "classification")


def made_up_rows(spark, rows: int):
    """Made-up rows whose class follows from two numbers and a category."""
    kind = F.when(F.col("c") == "k1", F.col("a") > 11).otherwise(F.col("b") > 5)
    return spark.range(rows).select("id", (F.xxhash64("id") % 20 + 20).alias("a"), (F.col("id") % 11).alias("b"),
                                    F.concat(F.lit("k"), F.col("id") % 3).alias("c")).withColumn(
        "y", F.when(kind, "yes").otherwise(F.when(F.col("a") > 25, "no").otherwise("never")))


def gini_rows(counts: np.ndarray) -> float:
    return (counts ** 2).sum() / max(counts.sum(), 1)


def test_tuned_classes_need_no_pass_over_all_rows_for_each_group_of_nodes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "fit_forest", lambda *_: pytest.fail("grown by passes over all rows"))
    rows = made_up_rows(spark, 3000)
    tuned = training.tune_and_save(rows, SPEC, str(tmp_path / "m"), depths=(1, 8), tree_counts=(2, 5), folds=2)
    assert [(r.max_depth, r.best) for r in tuned.scores.where("best").collect()] == [(8, True)]
    again = models.predict(models.load_model(tuned.model_path), rows.drop("y"))
    both = again.select("id", F.col("prediction").alias("again")).join(tuned.predictions, "id")
    assert both.where("again != prediction").isEmpty() and both.where("y = prediction").count() > 0.95 * both.count()


def test_a_single_class_is_predicted_everywhere(spark, tmp_path):
    rows = made_up_rows(spark, 300).withColumn("y", F.lit("only"))
    tuned = training.tune_and_save(rows, SPEC, str(tmp_path / "m"), depths=(2,), tree_counts=(2,), folds=2)
    assert tuned.predictions.where("prediction = 'only'").count() == tuned.predictions.count() > 0


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    contacts = spark.read.parquet(f"{dataset('sf0.001')}/bank_marketing.parquet")
    path = str(tmp_path_factory.mktemp("tuned") / "m")
    return training.tune_and_save(contacts, models.EDUCATION_SPEC, path, depths=(6,), tree_counts=(5,), folds=2).model_path


def test_saved_forest_scores_every_complete_prospect(spark, saved):
    prospects = spark.read.parquet(f"{dataset('sf0.001')}/bank_prospects.parquet")
    scored = training.score_prospect_rows(models.load_model(saved), prospects)
    assert scored.count() == prospects.count() and scored.where("scored").count() > 0
    assert scored.where("scored != (prediction is not null)").isEmpty()
