"""Forest models: held-out quality, reproducibility, save and reload, scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow.operators import models
from tabflow.plans import training
from tests.conftest import dataset


@pytest.fixture(scope="module")
def root():
    return dataset("sf0.01")


def test_classifier_quality_and_probabilities(spark, root):
    out = training.fit_forest_classifier(spark, root)
    rows = out.collect()
    assert sum(r.prediction == r.education for r in rows) >= 0.65 * len(rows)
    for r in rows[:200]:
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-9)
        assert all(0.0 <= p <= 1.0 for p in r.probability)


def test_prediction_is_most_probable_class(spark, root):
    rows = training.predict_with_model(spark, root).collect()
    for r in rows:
        best = max(range(len(r.probability)), key=lambda i: (r.probability[i], -i))
        assert r.prediction_code == best


def test_saved_model_predicts_the_same(spark, root, tmp_path):
    out = training.save_and_reload_model(spark, root, path=str(tmp_path / "model"))
    assert out.where(F.col("prediction_saved") != F.col("prediction_loaded")).count() == 0
    assert out.count() > 0


def test_refit_is_reproducible(spark, root):
    a = training.fit_forest_regressor(spark, root).orderBy("id").collect()
    b = training.fit_forest_regressor(spark, root).orderBy("id").collect()
    assert a == b


def test_prospect_scoring_laws(spark, root):
    model = training.default_fit(spark.read.parquet(f"{root}/bank_marketing.parquet"), models.EDUCATION_SPEC).model
    # made-up prospects: two with equal features, one missing a number, one with an unseen job
    cols = "prospect_id long, name string, age string, job string, marital string, housing string, loan string, " \
           "contact string, balance string, day string, month string, duration string, campaign string, " \
           "pdays string, previous string"
    base = ["41", "management", "married", "yes", "no", "cellular", "1200", "5", "may", "300", "2", "-1", "0"]
    rows = [(1, "A", *base), (2, "B", *[" 41 "] + base[1:]), (3, "C", *["NA"] + base[1:]),
            (4, "D", base[0], "gig-worker", *base[2:]), (5, "E", "41.0", *base[1:])]
    p = spark.createDataFrame(rows, cols)
    got = {r.prospect_id: r for r in training.score_prospect_rows(model, p).collect()}
    assert got[1].prediction == got[2].prediction == got[5].prediction is not None
    assert not got[3].scored and got[3].prediction is None and got[3].missing_fields == ["age"]
    assert got[4].scored and got[4].prediction is not None


def test_missing_column_is_named(spark, root):
    p = spark.read.parquet(f"{root}/bank_prospects.parquet").drop("month", "pdays")
    with pytest.raises(ValueError, match=r"\['month', 'pdays'\]"):
        training.score_prospect_rows(None, p)


def test_save_refuses_existing_folder_unless_overwrite(spark, root, tmp_path):
    fit = training.default_fit(spark.read.parquet(f"{root}/staged_listings.parquet"), models.PRICE_SPEC)
    path = str(tmp_path / "m")
    models.save_model(fit.model, path)
    with pytest.raises(Exception):
        models.save_model(fit.model, path)
    models.save_model(fit.model, path, overwrite=True)


def test_csv_file_scores_like_the_table(spark, root, tmp_path):
    from tabflow.sources.csv_files import write_csv

    bank = spark.read.parquet(f"{root}/bank_marketing.parquet")
    model = training.default_fit(bank, models.EDUCATION_SPEC).model
    path = str(tmp_path / "model")
    models.save_model(model, path)
    prospects = spark.read.parquet(f"{dataset('sf0.001')}/bank_prospects.parquet")
    write_csv(prospects, str(tmp_path / "csv"))
    from_csv = training.score_csv(spark, path, str(tmp_path / "csv"))
    from_table = training.score_prospect_rows(models.load_model(path), prospects)
    key = ["prospect_id", "scored", "prediction"]
    got = sorted(tuple(r) for r in from_csv.select(F.col("prospect_id").cast("bigint"), *key[1:]).collect())
    assert got == sorted(tuple(r) for r in from_table.select(*key).collect())


def test_first_of_equal_scores_wins():
    assert models.first_best([0.7, 0.9, 0.9], larger_is_better=True) == 1
    assert models.first_best([3.0, 2.0, 2.0], larger_is_better=False) == 1


def test_forest_does_not_depend_on_partitions_and_scores_unseen_labels(spark, root):
    rows = spark.read.parquet(f"{dataset('sf0.001')}/bank_marketing.parquet")
    train = models.usable_rows(rows, models.EDUCATION_SPEC)
    forests = [models.fit_model(train.repartition(n), models.EDUCATION_SPEC, numTrees=5)[0] for n in (2, 11)]
    assert forests[0].stages[-2].toDebugString.split("\n")[1:] == forests[1].stages[-2].toDebugString.split("\n")[1:]
    unseen = train.limit(5).withColumn("education", F.lit("made-up label"))
    assert all(r.prediction for r in models.predict(forests[0], unseen).collect())


def test_drift_report_shows_shifted_prices(spark, root):
    report = {r.row_set: r for r in training.model_drift_report(spark, root).collect()}
    assert set(report) == {"held_out", "new"} and report["held_out"].r2 >= 0.65
    assert report["held_out"].rmse_ratio == 1.0
    staged = models.usable_rows(spark.read.parquet(f"{root}/staged_listings.parquet"), models.PRICE_SPEC)
    model = models.fit_model(staged, models.PRICE_SPEC)[0]
    shifted = staged.withColumn("Price", F.col("Price") * 2)  # made-up prices: the market doubled
    drift = {r.row_set: r for r in training.compare_scores(model, staged, shifted).collect()}
    assert drift["new"].rmse_ratio > 2 and drift["new"].r2 < drift["held_out"].r2
    empty = {r.row_set: r for r in training.compare_scores(model, staged, staged.limit(0)).collect()}
    assert tuple(empty["new"]) == ("new", 0, None, None, None)


def test_ranges_keep_few_values_apart():
    assert models.range_borders([3.0, 1.0, 2.0, 2.0]) == [2.0, 3.0]
    assert models.range_borders([5.0]) == [5.0] and models.range_borders([]) == [0.0]
    assert len(models.range_borders(list(range(1000)))) == models.RANGES - 1


def test_rows_in_the_same_ranges_are_predicted_once(spark, root, monkeypatch):
    staged = models.usable_rows(spark.read.parquet(f"{root}/staged_listings.parquet"), models.PRICE_SPEC)
    model, _ = models.fit_model(staged, models.PRICE_SPEC)
    expected = models.predict(model, staged).select("id", "Price", "prediction")
    stored = []
    monkeypatch.setattr(models, "materialize", lambda df, label, keep=models.materialize: (
        stored.append(keep(df, label)), stored[-1])[1])
    copies = staged.unionByName(staged)
    found = models.predict_by_ranges(model, copies, models.PRICE_SPEC)
    assert found.columns == [*staged.columns, "prediction"]
    assert found.select("id", "Price", "prediction").exceptAll(expected.unionByName(expected)).isEmpty()
    assert found.count() == copies.count() and stored[0].count() < staged.count()
