"""Corrections of a loaded table, on small rows with nulls and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow.plans import corrections, loads
from tabflow.session import fresh_database
from tabflow.sources.catalog import overwrite_table, read_table

NAN = float("nan")


def _stored(df, label):
    name = f"{fresh_database(df.sparkSession, label)}.held"
    overwrite_table(df, name)
    return name


def _rows(spark, name):
    return sorted(map(tuple, read_table(spark, name).collect()), key=repr)


def _load(source, name, batches):
    """Plain successive loads: a batch brings the rows whose value the table lacks."""
    held = [(None, 5.0, None)]
    for batch in batches:
        seen = {repr(k) for _, k, _ in held}
        held += [(i, k, b) for i, k, b in source if b == batch and repr(k) not in seen]
    return sorted(held, key=repr)


@pytest.mark.parametrize("faulty", [1, 2, 4])
def test_withdrawn_load_leaves_what_the_others_would_have_loaded(spark, faulty):
    values = [1.0, 1.0, None, 5.0, 2.0, None, NAN, 3.0, 2.0, 1.0, NAN, None, NAN, 3.0, 4.0, 2.0]
    source = spark.createDataFrame([(i, k) for i, k in enumerate(values)], "id long, k double")
    tagged = loads.in_batches(source, 4)
    plain = [tuple(r) for r in tagged.collect()]
    name = _stored(spark.createDataFrame([(None, 5.0, None)], "id long, k double, load int"), "withdraw")
    loads.replay_batches(source, name, 4, keys=["k"], load_column="load")
    assert repr(_rows(spark, name)) == repr(_load(plain, name, [1, 2, 3, 4]))
    done = corrections.withdraw_load(tagged, name, faulty, keys=["k"])
    left = _load(plain, name, [b for b in (1, 2, 3, 4) if b != faulty])
    assert repr(_rows(spark, name)) == repr(left)
    assert done.restored.where(F.col("load") <= faulty).count() == 0
    again = corrections.withdraw_load(tagged, name, faulty, keys=["k"])
    assert (again.removed, again.restored.count()) == (0, 0)
    assert repr(_rows(spark, name)) == repr(left)


def test_withdrawal_restores_no_row_that_the_table_still_has(spark):
    held = [(1, None, 1), (2, 0.0, 1), (3, NAN, 1), (4, 4.0, 1), (8, None, None), (8, None, None), (9, -0.0, None), (9, NAN, 2)]
    name = _stored(spark.createDataFrame(held, "id long, k double, load int"), "still_held")
    later = spark.createDataFrame([(5, None, 2), (6, 0.0, 2), (7, NAN, 3), (10, 4.0, 3), (10, 4.0, 3), (11, 4.0, 4)],
                                  "id long, k double, load int")
    done = corrections.withdraw_load(later, name, 1, keys=["k"])
    assert (done.removed, sorted(map(tuple, done.restored.collect()))) == (4, [(10, 4.0, 3), (10, 4.0, 3)])
    assert repr(_rows(spark, name)) == repr(sorted([*held[4:], (10, 4.0, 3), (10, 4.0, 3)], key=repr))


def test_added_columns_keep_rows_and_values(spark):
    held = [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    name = _stored(spark.createDataFrame(held, "id long, v string"), "widen")
    source = spark.createDataFrame([(1, "other", 7.0, "x"), (2, "b", None, "y"), (None, "n", 1.0, "n"), (4, "e", 2.0, "z")],
                                   "id long, v string, p double, q string")
    assert corrections.add_columns(name, source, ["p", "q"]) == ["p", "q"]
    want = [(1, "a", 7.0, "x"), (1, "a", 7.0, "x"), (2, None, None, "y"), (3, "c", None, None), (None, "d", None, None)]
    assert _rows(spark, name) == sorted(want, key=repr)
    assert corrections.add_columns(name, source, ["p", "q"]) == []
    assert _rows(spark, name) == sorted(want, key=repr)
