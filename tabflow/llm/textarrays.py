"""Texts of an Arrow batch as byte arrays, with words and rolling hashes by numpy.

Tasks receive thousands of texts per Arrow batch. These helpers cut a batch into
blocks of bounded size and find words, word hashes and word n-grams of a whole
block at once, so no Python code runs per word.

Hashes are polynomials modulo 2^64 over a random value per byte, followed by a
mixing step. They are the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 1 << 63, 256, dtype=np.uint64
)


@dataclass
class Block:
    """Consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks of about ``limit`` bytes; a null is an empty text.

    A text longer than the limit gets a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def byte_blocks(texts: pa.Array, overlap: int, limit: int = 0) -> Iterator[tuple[Block, int]]:
    """Like ``blocks``, but a text longer than the limit comes in pieces that share ``overlap`` bytes.

    With each block comes the number of bytes of its first text that stand before it. How
    a text is cut depends on its length only.
    """
    limit = limit or BLOCK_BYTES
    for block in blocks(texts, limit):
        size = len(block.data)
        if size <= limit:
            yield block, 0
            continue
        for start in range(0, max(size - overlap, 1), limit):
            data = block.data[start : start + limit + overlap]
            yield Block(block.first_row, data, np.array([0, len(data)])), start


def word_blocks(texts: pa.Array, is_word: np.ndarray, overlap: int, limit: int = 0) -> Iterator[tuple[Block, int]]:
    """Like ``blocks``, but a text longer than the limit comes in pieces, cut between words.

    With each block comes the number of its first words that the piece before also held:
    ``overlap`` of them, or all if there were fewer, so that n-grams across a cut are
    seen; 0 for whole texts and first pieces. A single word is never cut. ``is_word``
    flags bytes after A-Z were lower-cased.
    """
    limit = limit or BLOCK_BYTES
    is_word = is_word[_LOWER]
    for block in blocks(texts, limit):
        data, start, stop, repeated = block.data, 0, 0, 0
        if len(data) <= limit:
            yield block, 0
            continue
        while stop < len(data):
            stop = _word_end(data, stop + limit, is_word)
            yield Block(block.first_row, data[start:stop], np.array([0, stop - start])), repeated
            start, repeated = _last_words(data, start, stop, is_word, overlap)


def _word_end(data: np.ndarray, at: int, is_word: np.ndarray) -> int:
    """First place from ``at`` on that is not inside a word, or the end."""
    while at < len(data):
        outside = ~is_word[data[at : at + 4096]]
        if outside.any():
            return at + int(outside.argmax())
        at += 4096
    return len(data)


def _last_words(data: np.ndarray, start: int, stop: int, is_word: np.ndarray, count: int) -> tuple[int, int]:
    """Where the last ``count`` words before ``stop`` begin, and how many there are from ``start`` on."""
    reach = 64 * max(count, 1)
    while count:
        begin = max(start, stop - reach)
        inside = is_word[data[begin:stop]]
        first = np.flatnonzero(inside[1:] & ~inside[:-1]) + begin + 1
        if begin == start and len(inside) and inside[0]:
            first = np.concatenate([[begin], first])
        if len(first) >= count or begin == start:
            first = first[-count:]
            return (int(first[0]) if len(first) else stop), len(first)
        reach *= 4
    return stop, 0


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Polynomial sums of all prefixes; ``span_hashes`` takes spans out of them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``, equal for equal bytes."""
    inverse = _powers(len(sums) - 1)[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of the ``width`` bytes at every position, equal for equal bytes."""
    count = max(0, len(sums) - width)
    values = sums[width : width + count] - sums[:count]
    values *= _powers(len(sums) - 1)[1][:count]
    values ^= values >> np.uint64(32)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(29)
    return values


@dataclass
class Words:
    """Words of a block: byte spans, hashes, and the first word of every text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def word_spans(block: Block, is_word: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word of every text.

    Words are maximal runs of bytes that ``is_word`` (256 flags) marks, within each text.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, block.offsets)


def words(block: Block, is_word: np.ndarray, data: np.ndarray | None = None) -> Words:
    """Words of a block with their hashes."""
    data = block.data if data is None else data
    starts, ends, offsets = word_spans(block, is_word, data)
    return Words(starts, ends, span_hashes(prefix_sums(data), starts, ends), offsets)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` consecutive words at every word that has ``n - 1`` successors."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total *= np.uint64(_BASE)
        total += hashes[i : i + count]
    return mix(total + np.uint64(n))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@lru_cache(maxsize=1)
def _powers_of_two_size(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``length + 1`` places."""
    return _powers_of_two_size(max(BLOCK_BYTES * 2, 1 << (length + 1).bit_length()))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words between white space: everything but space and 0x09 to 0x0D.
BETWEEN_SPACES = np.ones(256, bool)
BETWEEN_SPACES[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of letters and digits, after lower-casing: 0-9, a-z, non-ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True
