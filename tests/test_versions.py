"""Model versions: which model is current, and when a new one replaces it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow.operators import models, versions
from tabflow.plans import training
from tests.conftest import dataset


@pytest.fixture(scope="module")
def listings(spark):
    rows = models.usable_rows(spark.read.parquet(f"{dataset('sf0.001')}/staged_listings.parquet"), models.PRICE_SPEC)
    return rows.persist()


def fitted(rows, **params):
    return models.fit_model(rows, models.PRICE_SPEC, **{"numTrees": 5, **params})[0]


def predictions(model, rows):
    return models.predict(model, rows).select("id", "prediction").orderBy("id", "prediction").collect()


def test_better_worse_and_equal_models(spark, listings, tmp_path):
    folder = str(tmp_path / "models")
    train, held_out = models.split_rows(listings, models.PRICE_SPEC)
    with pytest.raises(FileNotFoundError):
        versions.load_current(spark, folder)
    weak, strong = fitted(train, maxDepth=1), fitted(train, maxDepth=6)

    first = training.keep_better(weak, folder, held_out).collect()
    assert [(r.model, r.kept) for r in first] == [("retrained", True)]

    better = {r.model: r for r in training.keep_better(strong, folder, held_out).collect()}
    assert better["retrained"].kept and not better["saved"].kept
    assert better["retrained"].rmse < better["saved"].rmse == first[0].rmse
    kept = versions.current_version(spark, folder)
    assert predictions(versions.load_current(spark, folder), held_out) == predictions(strong, held_out)

    for other in (weak, strong):  # a worse model, then an equal one
        result = {r.model: r.kept for r in training.keep_better(other, folder, held_out).collect()}
        assert result == {"saved": True, "retrained": False}
        assert versions.current_version(spark, folder) == kept


def test_a_stop_midway_leaves_the_former_model(spark, listings, tmp_path, monkeypatch):
    folder = str(tmp_path / "models")
    model = fitted(listings, maxDepth=2)
    first = versions.publish(model, folder, spark)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions, "make_current", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.publish(model, folder, spark)
    assert versions.current_version(spark, folder) == first
    with pytest.raises(Exception):
        versions.make_current(spark, folder, "missing")
    second = versions.publish(model, folder, spark)
    versions.make_current(spark, folder, first)
    assert [r.version for r in versions.history(spark, folder).orderBy("number").collect()] == [first, second, first]
    assert predictions(versions.load_current(spark, folder), listings) == predictions(model, listings)


def test_registered_query_keeps_the_better_model(spark, tmp_path):
    root, folder = dataset("sf0.01"), str(tmp_path / "models")
    rows = {r.model: r for r in training.keep_better_price_model(spark, root, folder).collect()}
    assert set(rows) == {"saved", "retrained"} and all(r.r2 >= 0.65 for r in rows.values())
    best = min(rows.values(), key=lambda r: (r.rmse, r.model != "saved"))
    assert [r.model for r in rows.values() if r.kept] == [best.model]
    assert len({r.scored_rows for r in rows.values()}) == 1
    assert versions.history(spark, folder).count() == 1 + rows["retrained"].kept


@pytest.mark.parametrize("spec, name", [(models.PRICE_SPEC, "staged_listings"), (models.EDUCATION_SPEC, "bank_marketing")])
def test_forests_predict_together_like_one(spark, spec, name):
    rows = models.usable_rows(spark.read.parquet(f"{dataset('sf0.001')}/{name}.parquet"), spec)
    encoders = models.fit_encoders(rows, spec)
    encoded = models.in_fixed_partitions(encoders.encode_train(rows), spec).persist()
    forest = models.forest(spec, encoders.max_bins, numTrees=7).fit(encoded)
    other = models.forest(spec, encoders.max_bins, numTrees=2, seed=5).fit(encoded)
    alone = [r.prediction for r in forest.transform(encoded).collect()]
    assert [r.prediction for r in models.predict_together([forest], encoded, spec).collect()] == pytest.approx(alone)
    both = models.predict_together([forest, other], encoded, spec)
    if spec.task == "regression":
        want = [(7 * a + 2 * b.prediction) / 9 for a, b in zip(alone, other.transform(encoded).collect())]
        assert [r.prediction for r in both.collect()] == pytest.approx(want)
    else:
        assert both.where(~F.col("prediction").isin(*range(forest.numClasses))).isEmpty()
