"""Removed bytes against a search for every 100-byte string."""

import hashlib
import random

import numpy as np
import pytest

from tabflow.llm import repeats
from tabflow.llm.repeats import remove_repeats
from tabflow.llm.suffixes import LENGTH, has_earlier_copy


def expected(docs):
    seen, out = set(), {}
    for key, text in sorted(docs, key=lambda row: row[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            string = data[i : i + LENGTH]
            if string in seen:
                removed[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        spans = sum(1 for i, gone in enumerate(removed) if gone and (i == 0 or not removed[i - 1]))
        out[key] = (len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowded", [100_000, 3])
def test_removed_bytes_match_a_full_search(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefghé ", k=n))
    shared = [text(n) for n in (70, 99, 100, 101, 150, 400)]
    docs = [None, "", "short", "x" * 99, "x" * 100, "x" * 350, "abc" * 200, "abc" * 90]
    for _ in range(120):
        docs.append("".join(rng.choice([text(rng.randint(0, 80)), rng.choice(shared)]) for _ in range(rng.randint(1, 7))))
    docs += [docs[-1]] * 20 + [docs[-2][5:], docs[-2] + "!"]
    rows = [(7 * i, t) for i, t in enumerate(docs)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    got = remove_repeats(frame).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected(rows)
    assert len(got) == len(rows)
    whole = {i: t or "" for i, t in rows}
    assert all(r["kept"] == whole[r.doc_id] for r in got if not r.n_removed)
    assert all(0 <= r.n_bytes - r.n_removed - len(r["kept"].encode()) <= 2 * r.n_spans for r in got)


@pytest.mark.parametrize("copies", [1, 3])
@pytest.mark.parametrize("text", ["x" * 350, "x" * 101, "buy now " * 40, "0123456789" * 6 + "-" * 140 + "end", ("ab" * 20 + "c" * 29) * 4])
def test_periodic_text_without_other_texts_alike(spark, text, copies):
    rows = [(i, text) for i in range(copies)] + [(9, "nothing alike")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected(rows)
    assert all(r.n_removed > 0 for r in got if r.doc_id < 9)


def test_no_task_sorts_every_text_with_a_common_passage(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefghij", k=n))
    passage = text(180)
    rows = [(i, text(120) + passage + text(120)) for i in range(40)]
    sort_buckets = repeats._sort_buckets

    def sort_small_buckets(batches):
        def checked():
            for batch in batches:
                assert max(np.unique(batch["bucket"].to_numpy(), return_counts=True)[1], default=0) <= 10
                yield batch

        return sort_buckets(checked())

    monkeypatch.setattr(repeats, "CROWDED", 10)
    monkeypatch.setattr(repeats, "_sort_buckets", sort_small_buckets)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == expected(rows)


def test_no_texts(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_difference_cover_finds_equal_strings():
    rng = np.random.default_rng(6)
    for letters in (1, 2, 40):
        part = rng.integers(0, letters, 260).astype(np.uint8)
        text = np.concatenate([part, rng.integers(0, letters, 41).astype(np.uint8), part, part[3:]])
        at = np.arange(len(text) - LENGTH + 1)
        order = rng.permutation(len(at))
        first = {}
        for i in np.argsort(order):
            first.setdefault(text[i : i + LENGTH].tobytes(), i)
        want = [first[text[i : i + LENGTH].tobytes()] != i for i in at]
        assert has_earlier_copy(text, at, order).tolist() == want
