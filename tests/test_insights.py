"""Predictions for rows a model never saw, filled gaps and feature importance."""

from __future__ import annotations

from tabflow.operators.models import ModelSpec, fit_model
from tabflow.plans import insights

PRICE = ModelSpec(features=("size", "area"), categorical=("area",), target="price", task="regression")
KIND = ModelSpec(features=("size", "area"), categorical=("area",), target="kind", task="classification")
SMALL = {"numTrees": 5, "maxDepth": 4}


def test_copies_do_not_help_to_price_a_row(spark):
    # Made-up prices: twice the size, but for one listing that is stored ten times.
    rows = [(i, i % 40, "ab"[i % 2], 2.0 * (i % 40)) for i in range(200)]
    rows += [(1000 + i, 20, "a", 9000.0) for i in range(10)] + [(2000, None, "a", 1.0), (2001, 1, "a", None)]
    df = spark.createDataFrame(rows, "id long, size long, area string, price double")
    scored = insights.mark_outliers(insights.predict_unseen(df, PRICE, folds=3, **SMALL), "price").collect()
    assert sorted(r.id for r in scored) == sorted(i for i, *_ in rows if i < 2000)
    odd = [r for r in scored if r.id >= 1000]
    assert len({r.prediction for r in odd}) == 1 and odd[0].prediction < 200
    assert all(r.mispriced for r in odd)
    # Listings like the odd one are priced by models that saw it; the others aren't affected.
    assert not any(r.mispriced for r in scored if r.id < 1000 and abs(r.price / 2 - 20) > 8)


def test_only_unknown_classes_are_filled(spark):
    rows = [(i, i % 40, "ab"[i % 2], "small" if i % 40 < 20 else "large") for i in range(200)]
    rows += [(300, 1, "a", "unknown"), (301, 39, "b", None), (302, None, "a", None), (303, 2, "new", "unknown"),
             (304, 1, None, "large")]
    df = spark.createDataFrame(rows, "id long, size long, area string, kind string")
    got = {r.id: (r.kind, r.kind_filled, r.filled) for r in insights.fill_unknown(df, KIND, **SMALL).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (kind, kind, False) for i, _, _, kind in rows[:200])
    assert got[300] == ("unknown", "small", True) and got[301] == (None, "large", True)
    assert got[302] == (None, None, False) and got[303] == ("unknown", "small", True)
    assert got[304] == ("large", "large", False)


def test_importance_names_the_feature_that_decides(spark):
    rows = [(i, i % 40, "ab"[i // 3 % 2], "small" if i % 40 < 20 else "large") for i in range(400)]
    df = spark.createDataFrame(rows, "id long, size long, area string, kind string")
    model, _ = fit_model(df, KIND, **SMALL)
    got = {r.feature: r for r in insights.feature_importance(model, df, KIND).collect()}
    assert set(got) == {"size", "area"} and all(r.rows == 400 and r.accuracy > 0.95 for r in got.values())
    assert got["size"].loss > 0.3 and abs(got["area"].loss) < 0.1
    assert insights.feature_importance(model, df.limit(0), KIND).count() == 0
