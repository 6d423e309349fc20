"""Groups of rows of any size, compared block by block; and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import materialize

PAIR = ("group", "first", "second")


def block_pairs(
    members: DataFrame, sizes: DataFrame, block_rows: int, carried: DataFrame | None = None
) -> DataFrame:
    """Deal the rows of each group out to pairs of blocks, so that any two rows meet once.

    ``members`` has ``group`` and ``id``, ``sizes`` has ``group`` and ``rows``. Groups
    are split by a hash of the id into blocks of about ``block_rows``. A row goes to
    each pair (``first``, ``second``) that its ``block`` is in. Rows of one pair come
    out side by side, in the order of ``id``, in one partition. ``carried`` has further
    columns for each id, which join the rows of groups in ``sizes`` only.
    """
    count = F.ceil(F.col("rows") / F.lit(block_rows)).cast("int")
    dealt = (
        members.join(sizes.select("group", count.alias("blocks")), "group")
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit(23)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    if carried is not None:
        dealt = dealt.join(carried, "id")
    return dealt.repartition(*PAIR).sortWithinPartitions(*PAIR, "id")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete block pairs, with the row at which each pair starts, and the end."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([*held, batch])
        starts = _starts(table)
        if len(starts) > 2:
            yield table.slice(0, starts[-2]), starts[:-1]
            table = table.slice(starts[-2])
        held = table.to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _starts(table)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has a link: ``id`` and ``component``.

    ``links`` has two id columns, ``a`` and ``b``. Every round ties each id's larger
    neighbours to its smallest one, then its smaller ones to each other's smallest,
    until all hang directly on the smallest id of their component. Rounds grow with
    the logarithm of the longest chain. Links are written between rounds, not collected.
    """
    stars = materialize(_downward(links.select("a", "b")), "links")
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _downward(
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a")
        stars = materialize(
            _downward(
                small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                .unionByName(lowest.select("a", F.col("least").alias("b")))
            ),
            "links",
        )
        before, state = state, _state(stars)
        if before == state:
            break
    tied = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return tied.unionByName(stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def forest(size: int, pairs: np.ndarray) -> np.ndarray:
    """Smallest member of each member's component, for index pairs among ``size`` members."""
    root = np.arange(size)
    while len(pairs):
        low, high = np.minimum(*root[pairs.T]), np.maximum(*root[pairs.T])
        apart = low != high
        if not apart.any():
            break
        pairs = pairs[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (jumped := root[root] != root).any():
            root = np.where(jumped, root[root], root)
    return root


def _starts(table: pa.Table) -> np.ndarray:
    keys = [table[name].to_numpy() for name in PAIR]
    new = np.ones(len(table), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.append(np.flatnonzero(new), len(table))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger id to the smaller one."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
