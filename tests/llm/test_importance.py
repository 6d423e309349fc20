"""Importance resampling against plain counting, with Python's checksums and logarithms."""

import hashlib
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np

from tabflow.llm.crc import joined_checksums, word_checksums
from tabflow.llm.importance import BUCKETS, gain_planes, resample, sliced_sums

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lowered = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())
    words = WORD.findall(lowered)
    return words, Counter(zlib.crc32(x) % BUCKETS for x in words + [a + b" " + b for a, b in zip(words, words[1:])])


def made_up_texts():
    rng = np.random.default_rng(8)
    names = ["river", "Stone", "écho", "中文", "x" * 90, "a1", "of", "the", "..", "THE", "\n"]
    texts = [" ".join(rng.choice(names, rng.integers(1, 60))) for _ in range(60)]
    return [*texts, None, "", "...", "word", "the of " * 3000, texts[0], "y" * 300]


def test_draws_equal_plain_counting(spark):
    texts = made_up_texts()
    target = ["the river of stone " * 20, None, "écho écho"]
    found = [features(t) for t in texts]
    corpus, wanted = sum((c for _, c in found), Counter()), sum((features(t)[1] for t in target), Counter())
    whole, aim = corpus.total() + BUCKETS, wanted.total() + BUCKETS
    want = {}
    for i, (words, counts) in enumerate(found):
        gain = sum(n * floor(1000 * log((wanted[b] + 1) * whole / ((corpus[b] + 1) * aim))) for b, n in counts.items())
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = gain // max(counts.total(), 1)
        want[i] = [len(words), counts.total(), weight, weight + floor(-1000 * log(-log((h + 0.5) / 2**32))), None]
    drawable = sorted((i for i, x in want.items() if x[0] >= 20), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(drawable[: len(drawable) * 25 // 100], 1):
        want[i][4] = rank
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int")
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r[0]: list(r[1:]) for r in resample(docs, benchmark).collect()}
    assert got == want


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)], "doc_id long, text string")
    rows = resample(docs, docs.limit(0), percent=50).collect()
    assert sorted((r.doc_id or 0, r.score is None, r["rank"] or 0) for r in rows) == [(0, True, 0), (1, False, 0), (1, False, 1)]
    assert resample(docs.limit(0), docs.limit(0)).count() == 0


def test_sliced_sums_equal_products():
    rng = np.random.default_rng(3)
    values = rng.integers(-9000, 9000, BUCKETS)
    rows, buckets = rng.integers(0, 700, 50_000), rng.integers(0, 200, 50_000) * 7
    want = np.zeros(700, np.int64)
    np.add.at(want, rows, values[buckets])
    assert (sliced_sums(rows, buckets, 700, gain_planes(values)) == want).all()


def test_checksums_of_joined_words():
    words = [b"a", b"bc" * 40, b"def", b"g" * 64, b"h" * 65, b"i"]
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = np.append(0, ends[:-1])
    single = word_checksums(data, starts, ends)
    assert single.tolist() == [zlib.crc32(w) for w in words]
    assert joined_checksums(data, starts, ends, single).tolist() == [
        zlib.crc32(a + b" " + b) for a, b in zip(words, words[1:])
    ]
