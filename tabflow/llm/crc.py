"""CRC-32 of many words at once, and of neighbouring words joined by a space.

The checksum of a joined text follows from those of its parts: the first one is moved
on by as many zero bytes as the second part has, which is a table lookup per byte.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Words longer than this are left to ``zlib``, one by one.
_LONGEST = 64


def _move(value: np.ndarray) -> np.ndarray:
    """Checksums moved on by one zero byte."""
    return _BYTE[value & np.uint32(0xFF)] ^ (value >> np.uint32(8))


_BYTE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _BYTE = np.where(_BYTE & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0)) ^ (_BYTE >> np.uint32(1))

#: ``_MOVED[n, i, b]``: byte ``b`` at place ``i`` of a checksum, moved on by ``n`` zero bytes.
_MOVED = [np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]]
for _ in range(_LONGEST + 1):
    _MOVED.append(_move(_MOVED[-1]))
_MOVED = np.array(_MOVED)

#: Checksum of a space, moved on by ``n`` zero bytes.
_SPACE = [np.array([zlib.crc32(b" ")], np.uint32)]
for _ in range(_LONGEST):
    _SPACE.append(_move(_SPACE[-1]))
_SPACE = np.concatenate(_SPACE)


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte span ``[start, end)``."""
    lengths = ends - starts
    found = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero((lengths > 0) & (lengths <= _LONGEST))
    for step in range(_LONGEST):
        if not len(left):
            break
        found[left] = _move(found[left] ^ data[starts[left] + step])
        left = left[lengths[left] > step + 1]
    found = ~found
    for i in np.flatnonzero(lengths > _LONGEST):
        found[i] = zlib.crc32(data[starts[i] : ends[i]])
    return found


def joined_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """CRC-32 of each span but the last, a space and the next span."""
    first, second, lengths = checksums[:-1], checksums[1:], (ends - starts)[1:]
    short = np.minimum(lengths, _LONGEST)
    found = second ^ _SPACE[short]
    for i in range(4):
        found ^= _MOVED[short + 1, i, first >> np.uint32(8 * i) & np.uint32(0xFF)]
    for i in np.flatnonzero(lengths > _LONGEST):
        found[i] = zlib.crc32(data[starts[i + 1] : ends[i + 1]], zlib.crc32(b" ", int(first[i])))
    return found
