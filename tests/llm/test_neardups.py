"""Near-duplicate components against all pairs of shingle sets."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import neardups, textarrays
from tabflow.llm.groups import connected_components
from tabflow.llm.neardups import least_matches, near_duplicates


def shingles(text, n):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_components_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neardups, "_BLOCK_ROWS", block_rows)
    rng = random.Random(9)
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c", "A b\tc"]
    for size in (20, 60, 200):
        base = [f"w{rng.randrange(5000)}" for _ in range(size)]
        for _ in range(45):
            copy = list(base)
            for _ in range(rng.randint(0, size // 12)):
                copy[rng.randrange(size)] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 60 + [" ".join(map(str, range(200_000)))] * 2
    rows = [(3 * i + 1, text, "x") for i, text in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    for n, percent in ((3, 85), (5, 80)):
        sets = {i: shingles(text, n) for i, text, _ in rows}
        links = [(a, b) for a in sets for b in sets if a < b and sets[a]
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = smallest_reachable(sets, links)
        got = near_duplicates(docs, n, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
            i: (len(sets[i]), want[i], want[i] == i) for i in sets
        }
        assert len(got) == len(rows)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (90, 80), (80, 90)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 560)}, 80: 80, 90: 80}


def test_pairs_at_the_threshold_are_hardly_dropped():
    assert least_matches(32, 85) < 20 < least_matches(32, 85, miss=0.05)
    assert least_matches(192, 85) < 0.85 * 192


def test_documents_of_one_template_are_not_grouped(spark):
    rng = random.Random(4)
    template = " ".join(f"t{i}" for i in range(60))
    rows = [(i, template + " " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))) for i in range(600)]
    rows.append((600, rows[0][1] + " end"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signatures = neardups._signatures(docs, 3, neardups.band_hashes(85), "doc_id", "text")
    groups = neardups.likely_groups(signatures, 85).collect()
    assert sorted((r.id, r.group) for r in groups) == [(0, 0), (600, 0)]


def test_long_texts_give_the_same_sets_in_pieces(monkeypatch):
    rng = random.Random(5)
    texts = pa.array(["x" * 90, None, "a bb " * 40, " " * 70, "one " + "y" * 80, "",
                      *[" ".join("w" * rng.randrange(1, 30) + str(rng.randrange(9)) for _ in range(rng.randrange(60)))
                        for _ in range(200)]])
    for n in (3, 5):
        whole = list(neardups._shingle_sets(texts, n))
        with monkeypatch.context() as patch:
            patch.setattr(textarrays, "BLOCK_BYTES", 37)
            pieces = list(neardups._shingle_sets(texts, n))
        assert len(whole) == len(pieces) == len(texts)
        assert all(np.array_equal(a, b) for a, b in zip(whole, pieces))
