"""Minimal perfect hashing: distinct keys numbered from 0 without gaps, in a few bits each.

Keys are hashed into a bit table twice their number. A key that has a place to itself sets
its bit; the others go on to the next, smaller table. A key's number is the count of bits
set before its own, so the keys themselves needn't be stored.
"""

from __future__ import annotations

import numpy as np

from tabflow.llm.textarrays import mix

_SALT = 0xD6E8FEB86659FD93


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bit tables for distinct 64-bit keys."""
    tables = []
    left = keys.view(np.uint64)
    while len(left):
        words = -(-2 * len(left) // 64)
        places = _places(left, len(tables), words)
        alone = np.bincount(places, minlength=64 * words) == 1
        tables.append(np.packbits(alone, bitorder="little").view(np.uint64))
        left = left[~alone[places]]
    return tables


def numbers(tables: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key, or -1 for some that aren't in the set.

    Another key can get the number of one in the set, so compare a fingerprint.
    """
    keys = keys.view(np.uint64)
    found = np.full(len(keys), -1)
    left = np.arange(len(keys))
    before = 0
    for level, table in enumerate(tables):
        places = _places(keys[left], level, len(table))
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        held = table[word] >> bit & np.uint64(1) > 0
        ranks = np.cumsum(np.bitwise_count(table), dtype=np.int64)
        below = np.bitwise_count(table[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        rank = before + ranks[word] - np.bitwise_count(table[word]) + below
        found[left[held]] = rank[held]
        left = left[~held]
        before += int(ranks[-1])
    return found


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that its places in the tables don't depend on."""
    return (mix(keys.view(np.uint64) ^ np.uint64(_SALT)) >> np.uint64(32)).astype(np.uint32)


def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    salt = np.uint64(_SALT * (level + 1) % (1 << 64))
    return (mix(keys + salt) % np.uint64(64 * words)).astype(np.int64)
