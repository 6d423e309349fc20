"""Warehouse load jobs: laws that hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabflow.operators import compare
from tabflow.operators.compare import LISTING_DATA_COLUMNS, new_rows
from tabflow.plans import loads
from tabflow.session import fresh_database
from tabflow.sources import catalog
from tabflow.sources.catalog import overwrite_table, read_table
from tests.conftest import dataset


def _tables(spark, folder="sf0.001"):
    root = dataset(folder)
    return (spark.read.parquet(f"{root}/staged_listings.parquet"),
            spark.read.parquet(f"{root}/warehouse_listings.parquet"))


def _copy(spark, df, label):
    name = f"{fresh_database(spark, label)}.warehouse_listings"
    overwrite_table(df, name)
    return name


def test_absent_table_is_created_and_loaded(spark):
    staged, _ = _tables(spark)
    name = f"{fresh_database(spark, 'absent')}.warehouse_listings"
    result = loads.incremental_load(staged, name, percent=80)
    assert read_table(spark, name).count() == result.appended == result.rows.count()
    assert loads.incremental_load(staged, name, percent=80).appended == 0


def test_whole_row_load_law(spark):
    staged, wh = _tables(spark, "odd")
    name = _copy(spark, wh, "law")
    result = loads.incremental_load(staged, name, percent=80)
    assert read_table(spark, name).count() == wh.count() + result.appended
    again = loads.load_twice(staged, name, percent=80)
    assert [a for _, a, _ in again] == [0, 0]


def test_high_water_mark_resumes(spark):
    staged, wh = _tables(spark, "odd")
    name = _copy(spark, wh.where("id < 500"), "mark")
    first = loads.incremental_load_after_mark(staged, name)
    assert {r.id for r in first.rows.collect()} == {r.id for r in staged.where("id >= 500").collect()}
    assert loads.incremental_load_after_mark(staged, name).appended == 0


def test_upsert_is_idempotent(spark):
    staged, wh = _tables(spark, "odd")
    name = _copy(spark, wh, "upsert")
    merged = loads.upsert_by_key(staged, name).rows
    ids = {r.id for r in staged.select("id").union(wh.select("id")).collect()}
    assert merged.count() == merged.select("id").distinct().count() == len(ids)
    snapshot = sorted(map(repr, read_table(spark, name).collect()))
    loads.upsert_by_key(staged, name)
    assert sorted(map(repr, read_table(spark, name).collect())) == snapshot


def test_replay_equals_ten_sequential_loads(spark):
    staged, wh = _tables(spark, "odd")
    name = _copy(spark, wh, "replay")
    reports = loads.replay_batches(staged, name, batches=10)
    # brute force: ten loads one after another against a growing copy
    rows = sorted(staged.collect(), key=lambda r: r.id)
    n = len(rows)
    current = wh
    expected = []
    for b in range(1, 11):
        ids = [r.id for r in rows[(b - 1) * n // 10: b * n // 10]]
        batch = staged.where(F.col("id").isin(ids))
        fresh = spark.createDataFrame(new_rows(batch, current, LISTING_DATA_COLUMNS).collect(), staged.schema)
        current = current.unionByName(fresh)
        expected.append((b, fresh.count(), current.count()))
    assert [(r.batch, r.appended, r.table_rows) for r in reports] == expected


def test_full_load_replaces_rows_and_schema(spark):
    staged, _ = _tables(spark)
    name = f"{fresh_database(spark, 'full')}.warehouse_listings"
    overwrite_table(spark.createDataFrame([(1, "x")], "other int, columns string"), name)
    first = loads.full_load(staged, name, percent=60)
    assert first.columns == staged.columns
    n = staged.count() * 60 // 100
    ids = sorted(r.id for r in staged.select("id").collect())[:n]
    first_rows = sorted(map(repr, first.collect()))
    assert sorted(r.id for r in first.collect()) == ids
    again = loads.full_load(staged, name, percent=60)
    assert sorted(map(repr, again.collect())) == first_rows


def test_strict_load_appends_null_rows_on_every_run(spark):
    staged, wh = _tables(spark, "odd")
    name = _copy(spark, wh, "strict")
    six = LISTING_DATA_COLUMNS
    with_null = staged.where(" OR ".join(f"{c} IS NULL" for c in six))
    first = loads.incremental_load(staged, name, null_safe=False, percent=None)
    second = loads.incremental_load(staged, name, null_safe=False, percent=None)
    assert second.appended == with_null.count() > 0
    assert first.appended >= second.appended


def test_failed_overwrite_leaves_the_old_table(spark):
    name = f"{fresh_database(spark, 'swap')}.t"
    overwrite_table(spark.range(3), name)
    with pytest.raises(Exception):
        overwrite_table(spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), name)
    assert read_table(spark, name).count() == 3
    overwrite_table(read_table(spark, name).where("id > 0"), name)
    assert sorted(r.id for r in read_table(spark, name).collect()) == [1, 2]


def test_bucketed_load_appends_what_the_plain_load_does(spark):
    rows = [(1, 2.0, None), (2, float("nan"), "a"), (3, -0.0, "a"), (4, None, None)] + [(9, 7.0, "hot")] * 50
    later = [(1, 2.0, None), (5, float("nan"), "a"), (6, 0.0, "a"), (7, None, None), (8, None, "b"), (8, None, "b"), (9, 7.0, "c")]
    schema = "id int, price double, area string"
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(later, schema)
    db = fresh_database(spark, "buckets")
    for batch, appended in ((first, len(rows)), (second, 3), (second, 0)):
        plain = loads.incremental_load(batch, f"{db}.plain", ["price", "area"], percent=None)
        bucketed = loads.bucketed_load(batch, f"{db}.bucketed", ["price", "area"])
        assert bucketed.appended == plain.appended == appended
        assert bucketed.rows.count() == appended
    tables = [spark.read.table(f"{db}.{name}").select("id", "price", "area") for name in ("plain", "bucketed")]
    assert tables[0].exceptAll(tables[1]).isEmpty() and tables[1].exceptAll(tables[0]).isEmpty()


def test_a_load_into_buckets_shuffles_the_source_only(spark):
    db = fresh_database(spark, "buckets")
    loads.bucketed_load(spark.range(3000), f"{db}.ids", ["id"])
    source = spark.range(2000, 4000)
    keyed = source.withColumn(loads.ROW_KEY, compare.row_digest(source, ["id"]))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        delta = loads.rows_not_in_buckets(keyed, spark.read.table(f"{db}.ids"))
        assert delta.count() == 1000
        plan = delta._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


@pytest.mark.parametrize("renames", [0, 1])
def test_a_replacement_that_stops_leaves_the_old_table(spark, monkeypatch, renames):
    name = f"{fresh_database(spark, 'swap')}.listings"
    overwrite_table(spark.range(3), name)
    done, rename = [], catalog._rename

    def stop_after(session, old, new):
        if len(done) == renames:
            raise KeyboardInterrupt
        done.append(old)
        rename(session, old, new)

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "_rename", stop_after)
        with pytest.raises(KeyboardInterrupt):
            overwrite_table(spark.range(10), name)
    assert spark.catalog.tableExists(name) == (renames == 0)
    assert read_table(spark, name).count() == 3
    overwrite_table(read_table(spark, name).where("id > 0"), name)
    assert read_table(spark, name).count() == 2
    assert not catalog.recover_table(spark, name)


def test_first_batches_are_found_without_shuffling_the_rows(spark):
    nan = float("nan")
    rows = [(1, None, 1), (1, None, 1), (2, None, 2), (3, 0.0, 2), (4, -0.0, 3), (5, nan, 3), (6, nan, 1), (7, 7.0, None),
            (None, 8.0, 3)]
    found = loads.rows_of_first_batch(spark.createDataFrame(rows, "id long, k double, batch int"), ["k"], "batch")
    assert found.columns == ["id", "k", "batch"]
    assert sorted((r.id or 0, r.batch) for r in found.collect()) == [(0, 3), (1, 1), (1, 1), (3, 2), (6, 1)]
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_replay_reads_each_batch_from_its_own_folder(spark, monkeypatch):
    source = spark.createDataFrame([(i, i % 7) for i in range(20)], "id long, k long")
    name = f"{fresh_database(spark, 'own_folder')}.held"
    catalog.overwrite_table(source.limit(0), name)
    folders = []

    def append(rows, table, by):
        folders.append({r[0].rsplit("/", 2)[1] for r in rows.select(F.input_file_name()).collect()})
        return catalog.append_table(rows, table, by=by)

    monkeypatch.setattr(loads, "append_table", append)
    assert [r.appended for r in loads.replay_batches(source, name, 4, keys=["k"])] == [5, 2, 0, 0]
    assert folders == [{"_batch=1"}, {"_batch=2"}, set(), set()]
