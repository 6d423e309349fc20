"""The bit table keeps every key of its set and drops most others."""

from __future__ import annotations

import numpy as np

from tabflow.llm.bitfilter import bit_table, may_hold


def test_bit_table_tells_apart_minima_of_hashes(spark):
    hashes = np.random.default_rng(5).integers(0, 1 << 63, (40_000, 64), np.uint64).min(axis=1)
    inside, outside = hashes[:20_000], hashes[20_000:]
    keys = spark.createDataFrame([(int(x),) for x in inside], "key long")
    table = bit_table(keys, "key", 1 << 14)
    assert may_hold(table, inside).all()
    assert may_hold(table, outside).mean() < 0.03
