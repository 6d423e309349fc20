"""Hits of benchmark windows against a comparison of all windows."""

import random
import re

from pyspark.sql import functions as F

from tabflow.llm.contamination import WINDOW, find_contamination, is_contaminated


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def expected(text, items):
    words, hit, which = words_of(text), set(), set()
    for item, other in items:
        other = words_of(other)
        size = min(WINDOW, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                which.add(str(item))
    return len(words), len(hit), sorted(which)


def test_hits_match_all_windows(spark):
    rng = random.Random(1)
    vocabulary = ["a", "b", "Cé", "d1", "e"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(n)) for i, n in enumerate([13, 14, 20, 40, 60, 12, 7, 9, 5, 3, 0])] + [(11, None), (12, "a b a b " * 10)]
    docs = [None, "", "?!", "a", "a b " * 30]
    for _ in range(150):
        parts = [text(rng.randint(0, 9)), text(rng.randint(0, 30))]
        item = words_of(rng.choice(items)[1])
        start = rng.randint(0, max(0, len(item) - 1))
        parts.insert(1, " ".join(item[start : start + rng.choice([8, 12, 13, 14, 30])]))
        docs.append(" - ".join(parts).upper())
    docs.append(" ".join(f"w{i}" for i in range(300_000)) + " " + items[3][1])
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(rows, bench).collect()}
    for i, doc in enumerate(docs):
        assert got[i] == expected(doc, items), doc and doc[:300]
    assert len(got) == len(docs)
    assert find_contamination(rows.limit(0), bench).count() == 0
    clean = find_contamination(rows, bench.limit(0))
    assert clean.where("n_hit > 0").count() == 0 and clean.count() == len(docs)


def test_contamination_rule(spark):
    rows = spark.createDataFrame([(0, 0), (100, 4), (100, 5), (13, 13)], "n_words long, n_hit long")
    assert [r[0] for r in rows.select(is_contaminated()).collect()] == [False, False, True, True]
    assert rows.where(F.col("n_hit") < 0).select(is_contaminated()).count() == 0
