"""A bit table of fixed size that tells which 64-bit keys a set may hold.

It lets a scan drop rows that can't match before they are shuffled. Its size doesn't
grow with the set: a fuller table only lets more rows through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a key from here on pick the bit inside a word. The top bits won't do: keys that
#: are minima of many hashes mostly start with zeros.
_BIT_SHIFT = 32


def bit_table(keys: DataFrame, column: str, slots: int) -> np.ndarray:
    """Table of ``slots`` words (a power of two) with a bit set for every key."""
    bits = keys.groupBy(F.col(column).bitwiseAND(slots - 1).alias("slot")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {_BIT_SHIFT}) & 63 as int))")).alias("bits")
    ).toArrow()  # at most a row per slot
    table = np.zeros(slots, np.uint64)
    table[bits["slot"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that are not in the set."""
    bit = keys >> np.uint64(_BIT_SHIFT) & np.uint64(63)
    return table[keys & np.uint64(len(table) - 1)] >> bit & np.uint64(1) > 0
