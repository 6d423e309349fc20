"""Words and hashes of byte arrays against Python's regular expressions."""

import re

import numpy as np
import pyarrow as pa

from tabflow.llm.textarrays import (
    ALPHANUMERIC, BETWEEN_SPACES, blocks, lower_ascii, ngram_hashes, sliding_minimum, word_blocks, words,
)

TEXTS = ["", None, "One two  TWO\n", "é-x 7_b", "\x0b", "a", "Straße K2 a-a a", "x" * 300]


def found(texts, is_word, limit):
    out = []
    for block in blocks(pa.array(texts), limit):
        data = lower_ascii(block.data)
        found = words(block, is_word, data)
        spans = [data[a:b].tobytes() for a, b in zip(found.starts, found.ends)]
        out += [spans[a:b] for a, b in zip(found.offsets[:-1], found.offsets[1:])]
    return out


def test_words_match_regular_expressions():
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), x or "").encode() for x in TEXTS]
    for limit in (1, 20, 1 << 20):
        assert found(TEXTS, BETWEEN_SPACES, limit) == [re.findall(rb"[^\x20\x09-\x0D]+", x) for x in lowered]
        assert found(TEXTS, ALPHANUMERIC, limit) == [
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", x) for x in lowered
        ]


def test_long_texts_come_in_pieces_that_share_words():
    texts = ["", "One two three four", "x" * 300 + " y z", None, "a b c d e f g h i j " * 9, "-- " * 50, "K2"]
    for is_word in (BETWEEN_SPACES, ALPHANUMERIC):
        whole = found(texts, is_word, 1 << 20)
        for limit in (1, 7, 40):
            for overlap in (0, 1, 3):
                got = [[] for _ in texts]
                for block, repeated in word_blocks(pa.array(texts), is_word, overlap, limit):
                    data = lower_ascii(block.data)
                    spans = words(block, is_word, data)
                    parts = [data[a:b].tobytes() for a, b in zip(spans.starts, spans.ends)]
                    assert parts[:repeated] == got[block.first_row][len(got[block.first_row]) - repeated :]
                    assert repeated == min(overlap, len(got[block.first_row]))
                    for i, (a, b) in enumerate(zip(spans.offsets[:-1], spans.offsets[1:]), block.first_row):
                        got[i] += parts[a + repeated : b]
                assert got == whole


def test_equal_words_have_equal_hashes_wherever_they_stand():
    block = next(blocks(pa.array(["ab cd ab", "xx ab cd", "ba"])))
    got = words(block, BETWEEN_SPACES)
    texts = ["ab", "cd", "ab", "xx", "ab", "cd", "ba"]
    assert [[a == b for b in got.hashes] for a in got.hashes] == [[a == b for b in texts] for a in texts]
    pairs = ngram_hashes(got.hashes, 2)
    assert pairs[0] == pairs[4] and len(set(pairs)) == 5


def test_sliding_minimum():
    values = np.array([5, 3, 8, 1, 9, 9, 2], np.uint64)
    for width in range(1, 9):
        assert list(sliding_minimum(values, width)) == [min(values[i : i + width]) for i in range(8 - width)]
