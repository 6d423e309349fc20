"""Token ids of texts, with the ids of words remembered.

A byte-level tokenizer first splits a text into words and encodes each on its own. Most
words of a corpus are repeated, so only new ones are encoded, in batches; the others' ids
come out of a table of fixed size.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tabflow.llm.textarrays import Block, blocks, prefix_sums, span_hashes

BLOCK_BYTES = 1 << 19

#: A letter or digit before a sign: encoding starts anew at the sign. Special tokens hold
#: no such signs.
_BEFORE_SIGN = re.compile(r"[^\W_](?=[^\w\s\x00-\x7f])")

#: Words that are remembered, and how many ids each may have.
_SLOTS = 1 << 22
_IDS = 6

#: Kinds of bytes. All bytes of other characters are ``_OTHER``, which may be anything.
_OTHER, _SPACE, _BREAK, _LETTER, _SIGN, _MARK = range(6)


class WordEncoder:
    """Encodes texts as the ``tokenizers`` library does by default, without begin or end tokens."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._kinds = byte_kinds(json.loads(definition))
        self._known = np.zeros(_SLOTS, np.uint64)
        self._counts = np.zeros(_SLOTS, np.uint8)
        self._ids = np.zeros((_SLOTS, _IDS), self.type)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Blocks of texts: first row, ids, and the first id of every text, with the end.

        A long text comes in several blocks of one row.
        """
        for block in blocks(texts, BLOCK_BYTES):
            start, limit = 0, BLOCK_BYTES
            while len(block) == 1 and len(block.data) - start > limit:
                cuts = self._cuts(Block(block.first_row, block.data[start : start + limit + 1], np.array([0, limit + 1])))
                stop = int(cuts[cuts < limit][-1])  # the last byte is only there to be looked at
                stop = stop or self._cut_at_sign(block.data[start : start + limit])
                if not stop:
                    limit *= 2
                    continue
                part = block.data[start : start + stop]
                yield self._encode(Block(block.first_row, part, np.array([0, len(part)])))
                start, limit = start + stop, BLOCK_BYTES
            rest = block.offsets if len(block) > 1 else np.array([0, len(block.data) - start])
            yield self._encode(Block(block.first_row, block.data[start:], rest))

    def _cuts(self, block: Block) -> np.ndarray:
        """Places where encoding starts anew, the starts of texts among them."""
        new = np.zeros(len(block.data) + 1, bool)
        if self._kinds is not None and len(block.data) > 2:
            kinds = self._kinds[block.data]
            before, here, after = kinds[:-2], kinds[1:-1], kinds[2:]
            apart = (before != _SPACE) & (before != _BREAK) & (after >= _LETTER)
            lone = apart & ((here == _SPACE) | (here == _BREAK))
            lone |= (before >= _LETTER) & (here == _SPACE) & (after == _OTHER)
            new[1:-2] = lone | ((before == _LETTER) & (here == _SIGN))
            new[2:-1] |= apart & (here == _BREAK)
        new[block.offsets] = True
        return np.flatnonzero(new[:-1])

    def _cut_at_sign(self, data: np.ndarray) -> int:
        """Last place where encoding starts anew in a script without spaces, or 0."""
        text = data.tobytes().decode(errors="ignore")
        end = max((x.end() for x in _BEFORE_SIGN.finditer(text)), default=0) if self._kinds is not None else 0
        return len(text[:end].encode())

    def _encode(self, block: Block) -> tuple[int, np.ndarray, np.ndarray]:
        starts = self._cuts(block)
        ends = np.append(starts[1:], len(block.data))
        words = span_hashes(prefix_sums(block.data), starts, ends)
        slots = (words & np.uint64(_SLOTS - 1)).astype(np.int64)
        new = np.flatnonzero(self._known[slots] != words)
        _, first, which = np.unique(words[new], return_index=True, return_inverse=True)
        first = new[first]
        data = block.data.tobytes()
        encoded = self._tokenizer.encode_batch_fast(
            [data[a:b].decode() for a, b in zip(starts[first], ends[first])], add_special_tokens=False
        )
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        fresh = np.fromiter(chain.from_iterable(x.ids for x in encoded), self.type, int(sizes.sum()))
        columns = np.arange(_IDS)
        short = np.zeros((len(encoded), _IDS), self.type)
        short[columns < np.where(sizes <= _IDS, sizes, 0)[:, None]] = fresh[np.repeat(sizes <= _IDS, sizes)]

        counts = self._counts[slots].astype(np.int64)
        counts[new] = sizes[which]
        stops = np.cumsum(counts)
        table = self._ids[slots]
        table[new] = short[which]
        few = counts <= _IDS
        ids = np.empty(int(stops[-1]) if len(stops) else 0, self.type)
        ids[np.repeat(few, counts)] = table[columns < np.where(few, counts, 0)[:, None]]
        begin = np.cumsum(sizes) - sizes
        for i in np.flatnonzero(~few):
            word = which[np.searchsorted(new, i)]
            ids[stops[i] - counts[i] : stops[i]] = fresh[begin[word] : begin[word] + counts[i]]

        kept = sizes <= _IDS
        place = slots[first[kept]]
        self._known[place], self._counts[place], self._ids[place] = words[first[kept]], sizes[kept], short[kept]
        return block.first_row, ids, np.append(0, stops)[np.searchsorted(starts, block.offsets)]


def byte_kinds(definition: dict) -> np.ndarray | None:
    """Kind of every byte, or None if the tokenizer doesn't split texts the byte-level way.

    Signs are only those that no special token has, so that none is cut.
    """
    split = definition.get("pre_tokenizer") or {}
    special = definition.get("added_tokens") or []
    if (
        definition.get("normalizer") is not None or split.get("type") != "ByteLevel"
        or not split.get("use_regex", True) or split.get("add_prefix_space")
        or any(x["lstrip"] or x["rstrip"] or x["single_word"] or re.search(r"\s|[^\x00-\x7f]", x["content"]) for x in special)
    ):
        return None
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[ord(" ")] = _SPACE
    kinds[list(b"\t\n\v\f\r")] = _BREAK
    kinds[list(string.ascii_letters.encode())] = _LETTER
    kinds[list((string.digits + string.punctuation).encode())] = _MARK
    kinds[list(set(string.punctuation.encode()) - set("".join(x["content"] for x in special).encode()))] = _SIGN
    return kinds


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer in JSON form, kept between the tasks of a process."""
    return WordEncoder(definition)
