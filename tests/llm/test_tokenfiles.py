"""Token files against the encoder itself, and documents looked up by id."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabflow.llm import perfecthash, wordencoder
from tabflow.llm.tokenfiles import find_tokens, read_token_files, write_token_files
from tabflow.session import scratch_path

#: Made up to hold every kind of place where a split could go wrong.
PIECES = ["a", "B", "é", "中", "，", "'", "s", "'s", " ", " ", "  ", "\n", "\t", "3", "½", ".", ",", "_", "<|endoftext|>",
          "<|", "|>", "́", "hello", "\x1c", "\x85", "　", "🙂", "​", "\xa0", "--"]


def made_up_texts(count=3000):
    rng = np.random.default_rng(6)
    return ["".join(rng.choice(PIECES, rng.integers(0, 30))) for _ in range(count)]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("block_bytes", [1 << 19, 7, 40])
def test_encoder_equals_library(monkeypatch, block_bytes):
    monkeypatch.setattr(wordencoder, "BLOCK_BYTES", block_bytes)
    library = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = wordencoder.WordEncoder(file.read())
    texts = made_up_texts()
    got = [[] for _ in texts]
    for first, ids, offsets in encoder.encode(pa.array(texts)):
        for i, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:]), first):
            got[i] += ids[start:stop].tolist()
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("shard_bytes", [1 << 22, 500])
def test_round_trip(spark, shard_bytes):
    encoder = Tokenizer.from_file(tokenizer_file())
    texts = [None, "", "word " * 5000, "é" * 9000, *made_up_texts()]
    ids = [7 * i - 50 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(reversed(ids), reversed(texts), ids)), "doc_id long, text string, start long")
    path = scratch_path(spark, "tokens")
    write_token_files(docs.repartition(5), tokenizer_file(), path, end_id=2, shard_bytes=shard_bytes)
    got = read_token_files(spark, path).orderBy("start").collect()
    assert [r.id for r in got] == ids
    want = [[*encoder.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in got] == want
    assert [r.n_tokens for r in got] == [len(x) for x in want]
    assert [r.start for r in got] == np.append(0, np.cumsum([len(x) for x in want])[:-1]).tolist()

    by_id = {r.id: r for r in got}
    some = [ids[3], ids[1000], ids[-1]]
    found = find_tokens(spark, path, [*some, 1_000_003, ids[5] + 1]).collect()
    assert sorted(found) == sorted(by_id[i] for i in some)
    assert find_tokens(spark, path, []).count() == 0


def test_null_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "b c"), (4, "d"), (4, "d"), (4, None), (5, "e")]
    path = scratch_path(spark, "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id int, text string"), tokenizer_file(), path, shard_bytes=3)
    got = read_token_files(spark, path).collect()
    assert sorted((r.id or 0, r.n_tokens) for r in got) == [(0, 1), (0, 2), (4, 0), (4, 1), (4, 1), (5, 1)]
    assert find_tokens(spark, path, [4]).count() == 3


def test_no_rows(spark):
    path = scratch_path(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(), path)
    assert read_token_files(spark, path).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 20_000))
    tables = perfecthash.build(keys)
    assert sorted(perfecthash.numbers(tables, keys)) == list(range(len(keys)))
    assert sum(x.nbytes for x in tables) * 8 < 6 * len(keys)
