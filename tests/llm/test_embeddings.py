"""Embedding links against all cosines."""

import numpy as np
import pytest

from tabflow.llm import embeddings
from tabflow.llm.embeddings import learn_rotations, near_duplicate_vectors, plan_tables, table_keys


def made_up_vectors():
    rng = np.random.default_rng(2)
    rows = [rng.normal(size=16) for _ in range(200)]
    for spread, copies in ((0.05, 80), (0.12, 40)):
        center = rng.normal(size=16)
        rows += [center + spread * rng.normal(size=16) for _ in range(copies)]
    rows += [rows[-1]] * 30
    return [[float(np.float32(x)) for x in row] for row in rows]


@pytest.mark.parametrize("block_rows", [2048, 20])
def test_links_match_all_cosines(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "_BLOCK_ROWS", block_rows)
    rows = made_up_vectors()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0]]
    data = [(5 * i + 2, v, "x") for i, v in enumerate(rows + odd)]
    got = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<float>, id string")).collect()}
    matrix = np.array(rows)
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    linked = matrix @ matrix.T >= 0.9
    reach = linked.copy()
    while (more := reach.astype(int) @ reach > 0).sum() > reach.sum():
        reach = more
    want = {5 * i + 2: (int(linked[i].sum()) - 1, 5 * int(reach[i].argmax()) + 2) for i in range(len(rows))}
    right = sum((got[i].n_links, got[i].component_id) == want[i] for i in want)
    assert right >= 0.97 * len(want)
    assert sum(got[i].n_links for i in want) <= sum(n for n, _ in want.values())
    for i in range(len(rows), len(data)):
        assert (got[5 * i + 2].n_links, got[5 * i + 2].kept) == (0, True)
    assert len(got) == len(data)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_tables_find_pairs_at_the_threshold():
    rng = np.random.default_rng(4)
    a = rng.normal(size=(3000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    across = rng.normal(size=a.shape)
    across -= (across * a).sum(1)[:, None] * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * across / np.linalg.norm(across, axis=1)[:, None]
    for count in (3000, 200_000):
        bits, tables = plan_tables(count, 0.9)
        rotations = learn_rotations(np.vstack([a, b]), bits * tables)
        assert (table_keys(a, bits, rotations) == table_keys(b, bits, rotations)).any(axis=1).mean() >= 0.9


def test_vectors_meet_few_others_however_many_there_are():
    for count in (20_000, 200_000):
        vectors = np.random.default_rng(5).normal(size=(count, 64))
        bits, tables = plan_tables(count, 0.9)
        keys = table_keys(vectors, bits, learn_rotations(vectors[:5000], bits * 4, steps=5))
        met = sum(np.square(np.unique(column, return_counts=True)[1]).sum() for column in keys.T) / len(vectors) - 4
        assert met / 4 * tables < 15


def test_each_length_is_compared_on_its_own(spark):
    rng = np.random.default_rng(3)
    long, short = rng.normal(size=(22, 16)), rng.normal(size=8)
    rows = [*long.tolist(), short.tolist(), (short * 2).tolist(), (short + 0.01).tolist(), [3.0], [1.0] * 5, long[4].tolist()]
    data = [(i, v) for i, v in enumerate(rows)]
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert [got[i] for i in (22, 23, 24)] == [(2, 22)] * 3
    assert got[4] == got[27] == (1, 4)
    assert all(got[i] == (0, i) for i in range(27) if i not in (4, 22, 23, 24))
