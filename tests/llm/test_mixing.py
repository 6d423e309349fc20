"""Source targets against resharing step by step, and sums of what is taken."""

import random
from collections import defaultdict

import pytest

from tabflow.llm.mixing import WEIGHTS, mix_sources, training_order


def reshared(sizes):
    """Clip what is above twice the size and share it among the rest, until nothing is."""
    names = sorted((x for x in sizes if x is not None), key=str.encode) + [None] * (None in sizes)
    weight = {name: WEIGHTS[i % 3] for i, name in enumerate(names)}
    left, full, demand = set(names), {}, 1.5 * sum(sizes.values())
    while left:
        level = (demand - sum(full.values())) / sum(weight[x] for x in left)
        over = {x for x in left if level * weight[x] > 2 * sizes[x]}
        if not over:
            break
        full |= {x: 2.0 * sizes[x] for x in over}
        left -= over
    return full | {x: level * weight[x] for x in left}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    sources = ["hot"] * 10 + ["a", "b", "ü", None, "Z", "empty"]
    rows = []
    for i in range(3000):
        source = rng.choice(sources)
        words = 0 if source == "empty" else rng.choice([0, 1, 20, 300])
        rows.append((i, "w\t" * words if words or i % 2 else None, source, 5))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def test_targets_and_taken_words(docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mix_sources(docs).collect()
    assert len(rows) == 3000
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        name = source[r.doc_id]
        sizes[name] += r.size
        taken[name] += r.taken
        target[name] = r.target
        assert 0 <= r.taken <= 2 * r.size
        assert (r.position is None) == (r.taken == 0) and 0 <= (r.position or 0) <= 1
    assert target == pytest.approx(reshared(sizes))
    assert all(abs(taken[x] - target[x]) <= 0.5 for x in sizes)
    again = mix_sources(docs.repartition(7, "text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_training_order_holds_each_pass(docs):
    rows = training_order(docs).collect()
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    assert sum(r.taken for r in rows) == sum(r.taken for r in mix_sources(docs).collect())
    assert all(r.text for r in rows)


def test_no_rows_and_no_words(spark, docs):
    assert mix_sources(docs.limit(0)).count() == 0
    silent = spark.createDataFrame([(1, None, None), (1, None, None)], "doc_id long, text string, source string")
    assert [(r.taken, r.position) for r in mix_sources(silent).collect()] == [(0, None)] * 2
