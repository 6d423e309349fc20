"""Token counts against whole texts encoded in one piece."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabflow.llm import wordencoder
from tabflow.llm.tokens import count_tokens

TEXTS = [None, "", "Hello world", "a  b\n\n c's 12 ½ x", "<|endoftext|> and <|endoftext|>",
         "word " * 40_000 + "<|endoftext|>", "é" * 70_000, "中文，文。" * 60_000, " ".join(f"w{i}, Ünd {i}" for i in range(30_000))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_whole_encoding(spark, name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(file)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(rows, file).collect()}
    assert got == {
        i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(TEXTS)
    }
    assert count_tokens(rows.limit(0), file).count() == 0


def test_long_texts_are_cut_but_for_single_words(monkeypatch):
    monkeypatch.setattr(wordencoder, "BLOCK_BYTES", 1000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = wordencoder.WordEncoder(file.read())
    for text, parts in (("word " * 4000, 20), ("中文，文。" * 1500, 20), ("é" * 9000, 1)):
        blocks = list(encoder.encode(pa.array([text])))
        assert len(blocks) >= parts and (parts > 1 or len(blocks) == 1)
        assert sum(len(ids) for _, ids, _ in blocks) == len(encoder._tokenizer.encode(text, add_special_tokens=False).ids)
