"""Comparison of Spark results with expected rows, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, expected_rows, expected_columns=None):
    got = df.collect()
    if expected_columns is not None:
        assert [c.lower() for c in df.columns] == [c.lower() for c in expected_columns]
    a, b = as_multiset(got), as_multiset(expected_rows)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    assert a == b
