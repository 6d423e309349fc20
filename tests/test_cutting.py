"""Forests cut to fewer and shallower trees predict like forests grown that way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow.operators import models


def test_each_tree_of_the_grid_is_grown_once(spark, monkeypatch):
    spec = models.ModelSpec(("a",), (), "y", "regression")
    fits = []
    monkeypatch.setattr(models, "fit_forest", lambda estimator, rows, fit=models.fit_forest: (
        fits.append((estimator.getMaxDepth(), estimator.getNumTrees())), fit(estimator, rows))[1])
    rows = spark.range(200).select(F.struct(F.lit(0)).alias("_"), (F.col("id") % 20).cast("double").alias("a"),
                                   (F.col("id") % 20 * 3.0).alias("label"), (F.col("id") % 2).alias("fold"),
                                   F.lit(1.0).alias("weight"), F.lit(0.0).alias("spread"))
    encoded = models.assembler(["a"]).transform(rows).select("features", "label", "fold", "weight", "spread")
    _, scores = models.cross_validate(encoded, spec, models.forest(spec), (1, 4), (2, 3), folds=2)
    assert fits[:2] == [(4, 3)] * 2 and len(fits) == 3
    assert len(scores) == 4 and [s[0] for s in scores if s[3]] == [4]
