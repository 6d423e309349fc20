"""Equal substrings of one length, found by suffix ranks on a difference cover.

Sorting all suffixes of a text needs much memory if long ones are alike. A
difference cover samples positions so that from any two positions the same short
step leads to sampled ones. With the sample ranked beforehand, two suffixes compare by
the few bytes before the sampled positions and two ranks, however long they agree.
"""

from __future__ import annotations

import numpy as np

LENGTH = 100

#: Residues modulo 3 that are sampled. For residues ``a`` and ``b``, ``_STEP[a][b]``
#: leads from both to sampled ones.
_COVER = (0, 1)
_STEP = ((0, 0, 1), (0, 0, 2), (1, 2, 1))

#: Bytes that ranks of sampled positions cover; the rest of ``LENGTH`` is compared as bytes.
_RANKED = 96


def has_earlier_copy(text: np.ndarray, at: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether the ``LENGTH`` bytes at each position also stand at one of lower ``order``.

    ``text`` is a byte array and ``at`` holds positions at least ``LENGTH`` before its end.
    Orders are distinct and not negative.
    """
    residue = at % 3
    wanted = np.zeros(len(text), bool)
    for step in range(3):
        places = at + step
        wanted[places[places % 3 <= _COVER[-1]]] = True
    wanted[len(text) - _RANKED + 1 :] = False
    ranks = _cover_ranks(text, wanted)
    found = np.zeros(len(at), bool)
    for a, b in ((0, 1), (0, 2), (1, 2)):  # each also compares a residue with itself
        step = _STEP[a][b]
        some = np.flatnonzero((residue == a) | (residue == b))
        if not len(some):
            continue
        start = at[some]
        # Steps that fit both residues fit each of them with itself.
        key = ranks[start + step].astype(np.uint64)
        beside = [*range(step), *range(step + _RANKED, LENGTH)]
        for offset in beside:
            key = key << np.uint64(8) | text[start + offset]
        by_key = np.argsort(key)
        key, some = key[by_key], some[by_key]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        groups = np.flatnonzero(new)
        least = np.repeat(np.minimum.reduceat(order[some], groups), np.diff(np.append(groups, len(key))))
        found[some[order[some] > least]] = True
    return found


def _cover_ranks(text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """By position, ranks of the ``_RANKED`` bytes at the wanted sampled positions.

    The sample is closed under steps of 3, so ranks of 6 bytes give those of 12, 24, 48
    and 96. Each length is ranked only where the next one needs it.
    """
    levels, length = [wanted], _RANKED
    while length > 6:
        length //= 2
        below = levels[-1].copy()
        below[length:] |= levels[-1][:-length]
        levels.append(below)
    ranks = np.zeros(len(text), np.uint32)
    places = np.flatnonzero(levels.pop())
    key = np.zeros(len(places), np.uint64)
    for offset in range(6):
        key = key << np.uint64(8) | text[places + offset]
    ranks[places] = _dense_ranks(key)
    while levels:
        places = np.flatnonzero(levels.pop())
        ranks[places] = _dense_ranks(ranks[places].astype(np.uint64) << np.uint64(32) | ranks[places + length])
        length *= 2
    return ranks


def _dense_ranks(key: np.ndarray) -> np.ndarray:
    by_key = np.argsort(key)
    new = np.zeros(len(key), np.uint32)
    new[1:] = key[by_key[1:]] != key[by_key[:-1]]
    ranks = np.empty(len(key), np.uint32)
    ranks[by_key] = np.cumsum(new, dtype=np.uint32)
    return ranks
