"""JSON records parse back to the rows they were made from."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from tabflow.plans import bank, export
from tests.conftest import dataset


def _same(value, original) -> bool:
    if isinstance(original, float) and math.isnan(original):
        return value in (None, "NaN")
    if isinstance(original, dt.datetime):
        parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        return parsed == original.replace(tzinfo=dt.timezone.utc)
    return value == original


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_as_json_round_trip(spark, folder, tmp_path):
    root = dataset(folder)
    rows = spark.read.parquet(f"{root}/bank_marketing.parquet").collect()
    got = bank.rows_as_json(spark, root, path=str(tmp_path / "json")).collect()
    assert len(got) == len(rows)
    expected = sorted(json.dumps(r.asDict(), sort_keys=True) for r in rows)
    assert sorted(json.dumps(json.loads(g.json), sort_keys=True) for g in got) == expected
    assert all(json.loads(g.json)["id"] == g.id for g in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_holdout_export_round_trip(spark, folder, tmp_path):
    root = dataset(folder)
    staged = sorted(spark.read.parquet(f"{root}/staged_listings.parquet").collect(), key=lambda r: r.id)
    lo = len(staged) * 80 // 100
    got = {g.id: json.loads(g.record) for g in export.holdout_json_export(spark, root, path=str(tmp_path / "j")).collect()}
    assert sorted(got) == [r.id for r in staged[lo:]]
    for r in staged[lo:]:
        record = got[r.id]
        assert set(record) == set(r.asDict())
        assert all(_same(record[k], v) for k, v in r.asDict().items()), r.id
