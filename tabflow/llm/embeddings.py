"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Learned rotations turn vectors into balanced binary codes. Codes are cut into
chunks, one table per chunk; vectors that agree in a chunk are compared as vectors.
The links found make up components, and inside a component all vectors are compared
once more, so that links the tables missed there count, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.groups import block_pairs, connected_components, forest, whole_groups
from tabflow.session import materialize

SAMPLE_ROWS = 10_000

#: Bits of one rotation's code, and the fewest and most bits of a table's key.
CODE_BITS = 64
KEY_BITS = range(16, 33)

#: Pairs at the threshold that may share no table, and unlike vectors that one meets in all of them.
MISSED = 0.06
MET_BY_CHANCE = 10
_BLOCK_ROWS = 2048

#: Groups up to this size are compared all at once, row by shifted row.
_SMALL = 16


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Links between vectors whose cosine is at least ``threshold``, in double precision.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable by links) and ``kept`` (the vector is that one). Vectors that
    are null, zero, or hold null or non-finite components link with nothing. Vectors of
    different lengths are never linked; each length has its own tables, so there should be
    as few as there are embedding models. Ids must be unique.

    The rotations are learned from ``SAMPLE_ROWS`` vectors of each length; every vector is
    indexed. A pair at the threshold shares a table with a chance of about 94%, which rises
    quickly above it. With more vectors, keys get longer and tables more, so that a vector
    meets as few unlike ones as before. Equal vectors are one row with a count until the
    end, and large groups are compared in pairs of blocks; pairs are never written out.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    length = F.aggregate("v", F.lit(0.0).cast("double"), lambda total, x: total + x * x)
    usable = rows.where(length.isNotNull() & (length > 0) & (length < float("inf")))
    classes = materialize(
        usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    codes = {}
    for width, count in classes.groupBy(F.size("v")).count().where("count > 1").collect():
        sample = classes.where(F.size("v") == width).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
        bits, tables = plan_tables(count, threshold)
        codes[width] = bits, learn_rotations(np.stack(sample.select("v").toPandas()["v"]), bits * tables)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch.column(1).offsets.to_numpy())
            for width in set(widths.tolist()) & set(codes):
                part = batch.filter(pa.array(widths == width))
                keys = table_keys(_matrix(part.column(1)), *codes[width]) | width << 44
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column(0).to_numpy(), keys.shape[1])), pa.array(keys.ravel())],
                    names=["id", "group"],
                )

    keys = classes.select("id", "v").mapInArrow(index, "id long, group long")
    shared = keys.groupBy("group").agg(F.count("*").alias("rows")).where("rows > 1")
    links = block_pairs(keys.join(classes, "id"), shared, _BLOCK_ROWS).select(
        "group", "first", "second", "id", "block", "copies", "v"
    ).mapInArrow(_compare(threshold, links=True), "a long, b long")
    components = materialize(connected_components(links), "components")

    members = components.select("id", F.col("component").alias("group"))
    sizes = members.groupBy("group").agg(F.count("*").alias("rows"))
    counts = (
        block_pairs(members.join(classes, "id"), sizes, _BLOCK_ROWS)
        .select("group", "first", "second", "id", "block", "copies", "v")
        .mapInArrow(_compare(threshold, links=False), "id long, linked long")
        .groupBy("id").agg(F.sum("linked").alias("linked"))
    )
    linked = (
        classes.join(components, "id", "left").join(counts, "id", "left")
        .select("v", F.coalesce("component", "id").alias("component"),
                (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    component = F.coalesce("component", "id")
    return rows.join(linked, "v", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )


def plan_tables(count: int, threshold: float) -> tuple[int, int]:
    """Bits of a key and number of tables for so many vectors.

    Each bit of two vectors at the threshold is the same with the chance that a random
    plane doesn't part them.
    """
    same = 1 - acos(threshold) / pi
    for bits in KEY_BITS:
        tables = ceil(log(MISSED) / log(1 - same**bits))
        if count * tables <= MET_BY_CHANCE << bits:
            break
    return bits, tables


def learn_rotations(sample: np.ndarray, bits: int, steps: int = 30) -> np.ndarray:
    """Projections (dimensions x bits) whose signs are balanced codes of the vectors.

    From one random start after another, the main directions of the sample are
    rotated until the projected vectors lie as close to their signs as possible.
    """
    rng = np.random.Generator(np.random.PCG64(77))
    width = sample.shape[1]
    sample = sample / np.linalg.norm(sample, axis=1)[:, None]
    _, main = np.linalg.eigh(sample.T @ sample)
    main = main[:, ::-1][:, : min(CODE_BITS, width)]
    projected = sample @ main
    found = []
    for _ in range(-(-bits // main.shape[1])):
        rotation = np.linalg.qr(rng.standard_normal((main.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
            rotation = left @ right
        found.append(main @ rotation)
    return np.hstack(found)[:, :bits]


def table_keys(vectors: np.ndarray, bits: int, rotations: np.ndarray) -> np.ndarray:
    """For each vector, its key in every table: the table's number and a chunk of the code."""
    signs = (vectors @ rotations > 0).reshape(len(vectors), -1, bits)
    chunks = signs @ (1 << np.arange(bits, dtype=np.int64))
    return chunks | np.arange(signs.shape[1], dtype=np.int64) << 32


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros, which no product sees."""
    widths = np.diff(column.offsets.to_numpy())
    if len(set(widths.tolist())) == 1:
        return column.flatten().to_numpy().reshape(len(column), -1)
    rows = np.zeros((len(column), widths.max(initial=1)))
    rows[np.arange(rows.shape[1]) < widths[:, None]] = column.flatten().to_numpy()
    return rows


def _compare(threshold: float, links: bool):
    """Task over pairs of blocks: links that connect, or how many vectors each is linked to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches):
            vectors = _matrix(table["v"].combine_chunks())
            vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
            ids, copies, block, first, second = (
                table[name].to_numpy() for name in ("id", "copies", "block", "first", "second")
            )
            sizes = np.diff(starts)
            group = np.repeat(np.arange(len(sizes)), sizes)
            linked = np.zeros(len(ids), np.int64)
            pairs = []

            def take(a: np.ndarray, b: np.ndarray) -> None:
                meet = (first[a] == second[a]) | (block[a] != block[b])
                a, b = a[meet], b[meet]
                np.add.at(linked, a, copies[b])
                np.add.at(linked, b, copies[a])
                pairs.append(np.column_stack([a, b]))

            small = sizes[group] <= _SMALL
            for shift in range(1, min(_SMALL, len(ids))):
                a = np.flatnonzero(small[:-shift] & (group[shift:] == group[:-shift]))
                close = np.einsum("ij,ij->i", vectors[a], vectors[a + shift]) >= threshold
                take(a[close], a[close] + shift)
            for start, stop in zip(starts[:-1][sizes > _SMALL], starts[1:][sizes > _SMALL]):
                for row in range(start, stop, 256):
                    a, b = np.nonzero(vectors[row : min(row + 256, stop)] @ vectors[start:stop].T >= threshold)
                    after = a + row < b + start
                    take(a[after] + row, b[after] + start)
                    pairs[-1] = _connecting(pairs[-1], len(ids))
            if links:
                root = forest(len(ids), np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64))
                tied = root != np.arange(len(ids))
                yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], names=["a", "b"])
            else:
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked)], names=["id", "linked"])

    return compare


def _connecting(pairs: np.ndarray, size: int) -> np.ndarray:
    """Fewer pairs with the same components."""
    root = forest(size, pairs)
    tied = np.flatnonzero(root != np.arange(size))
    return np.column_stack([root[tied], tied])
