"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that is only ever multiplied: a pass over
the data forms X v and then the transpose of X times that. Each pass adds a row to a small
bidiagonal matrix. Its singular vectors give the main directions, its singular
values the deviations along them.

A left vector has an entry per row of the data and is never stored. It is X times a short
vector, so the driver keeps that and can still make each left vector orthogonal to all
before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.session import materialize

#: Entries become whole numbers: ``floor(SCALE * entry) + SHIFT``.
SCALE = 1024
SHIFT = 100_000

#: What a direction may still be off by, as a share of the largest deviation.
_SETTLED = 1e-14

_BLOCK_ROWS = 4096


@dataclass
class Whitening:
    """Main directions of a set of vectors: what ``whiten`` needs to know of it."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def means(self) -> np.ndarray:
        return self.sums / self.rows


def whiten_vectors(
    vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Coordinates of every vector along the main directions, scaled to variance 1.

    Vectors that are null or hold null or non-finite entries are left out. Entries become
    whole numbers first, so that sums are exact; they must be below 2^40 in size. A vector
    shorter than the longest one counts as filled up with zeros.

    Returns a row for each remaining vector and component: the id, ``component`` (from 1,
    by falling variance), ``n`` (remaining vectors), ``deviation`` (squared distance from
    the mean, times n squared, exact), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (largest difference between the covariance
    of ``whitened`` and the identity matrix). There are fewer components if the vectors vary
    in fewer directions, and no rows if all are equal. Of directions with exactly equal
    variances, any turn within their plane is right.
    """
    values = F.col(vector_column).cast("array<double>")
    known = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), values.alias("v")).where(F.col("v").isNotNull() & known)
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    id_type = vectors.schema[id_column].dataType.simpleString()
    blocks = materialize(rows.mapInArrow(_pack(width), f"ids array<{id_type}>, x binary"), "matrix")
    fit = fit_whitening(blocks, width, components)
    return _whiten(blocks, fit, _identity_error(blocks, fit), id_type).withColumnRenamed("id", id_column)


def fit_whitening(blocks: DataFrame, width: int, components: int) -> Whitening:
    """The main directions of packed vectors, in at most ``width`` passes.

    Passes end once the wanted components have settled to double precision.
    """
    if not width:
        return Whitening(0, np.zeros(0, np.int64), np.empty((0, 0)), np.empty(0), 0.0)
    sums = _total(blocks, width, width + 1, lambda x: np.append(x.sum(axis=0), len(x)), whole=True)
    sums, rows = sums[:-1], int(sums[-1])
    means = sums / rows
    rng = np.random.Generator(np.random.PCG64(5))

    def multiply(short: np.ndarray) -> tuple[np.ndarray, float]:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - means
            left = centred @ short
            return np.append(left @ centred, left @ left)

        found = _total(blocks, width, width + 1, part)
        return found[:-1], float(np.sqrt(found[-1]))

    total = float(_total(blocks, width, 1, lambda x: np.array([np.square(x - means).sum()]))[0])
    right = [_orthogonal(rng.standard_normal(width), [])]
    left: list[np.ndarray] = []  # short vectors: X times them are the left vectors
    back: list[np.ndarray] = []  # the transpose of X times each left vector
    diagonal: list[float] = []
    beside: list[float] = []
    none = 1e-12 * np.sqrt(total)
    while total:
        short = right[-1]
        for _ in range(2):  # orthogonal to all left vectors, twice against rounding
            for other, image in zip(left, back):
                short = short - (image @ short) * other
        image, size = multiply(short)
        if size <= none:  # X adds nothing in this direction
            diagonal.append(0.0)
            left.append(np.zeros(width))
            back.append(np.zeros(width))
        else:
            diagonal.append(size)
            left.append(short / size)
            back.append(image / size)
        rest = _reduce(back[-1], right)
        size = float(np.linalg.norm(rest))
        if len(right) == width:
            break
        if size <= none:  # these directions are complete; go on with another one
            beside.append(0.0)
            right.append(_orthogonal(rng.standard_normal(width), right))
            continue
        if len(right) >= components:
            turned, deviations, _ = np.linalg.svd(_bidiagonal(diagonal, beside))
            if (size * np.abs(turned[-1, :components]) <= _SETTLED * deviations[0]).all():
                break
        beside.append(size)
        right.append(_orthogonal(rest, right))
    if not total:
        return Whitening(rows, sums, np.empty((width, 0)), np.empty(0), 0.0)
    _, deviations, turned = np.linalg.svd(_bidiagonal(diagonal, beside))
    kept = min(components, int((deviations > none).sum()))
    directions = np.column_stack(right) @ turned[:kept].T
    return Whitening(rows, sums, directions, np.square(deviations[:kept]) / rows, total / rows)


def _bidiagonal(diagonal: list[float], beside: list[float]) -> np.ndarray:
    return np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1)


def _reduce(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """What is left of a vector beside the others, which are orthonormal."""
    for _ in range(2):
        for other in others:
            vector = vector - (other @ vector) * other
    return vector


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    vector = _reduce(vector / np.linalg.norm(vector), others)
    return vector / np.linalg.norm(vector)


def _pack(width: int):
    """Task that turns vectors into blocks of whole numbers, which later passes read without copying."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), _BLOCK_ROWS):
                batch = whole.slice(start, _BLOCK_ROWS)
                entries = batch.column(1).flatten().to_numpy()
                lengths = np.diff(batch.column(1).offsets.to_numpy())
                x = np.full((len(batch), width), SHIFT, np.int64)
                x[np.arange(width) < lengths[:, None]] = np.floor(SCALE * entries).astype(np.int64) + SHIFT
                ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes()], pa.binary())], names=["ids", "x"])

    return pack


def _total(
    blocks: DataFrame, width: int, size: int, part: Callable[[np.ndarray], np.ndarray], whole: bool = False
) -> np.ndarray:
    """Sum over all blocks of ``part(block)``, an array of ``size`` numbers."""
    number = np.int64 if whole else np.float64

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, number)
        for batch in batches:
            for block in batch.column(0):
                found += part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(found)], names=["place", "part"])

    sums = blocks.select("x").mapInArrow(add, f"place int, part {'long' if whole else 'double'}")
    rows = sums.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    total = np.zeros(size, number)
    total[rows["place"].to_numpy()] = rows["total"].to_numpy()
    return total


def _scaled_directions(fit: Whitening) -> np.ndarray:
    return fit.directions / np.sqrt(fit.variances)


def _identity_error(blocks: DataFrame, fit: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity matrix."""
    count = len(fit.variances)
    if not count:
        return 0.0
    means, directions = fit.means, _scaled_directions(fit)

    def part(x: np.ndarray) -> np.ndarray:
        whitened = (x - means) @ directions
        return np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).ravel()])

    sums = _total(blocks, len(fit.sums), count + count * count, part) / fit.rows
    covariance = sums[count:].reshape(count, count) - np.outer(sums[:count], sums[:count])
    return float(np.abs(covariance - np.eye(count)).max())


def _whiten(blocks: DataFrame, fit: Whitening, identity_error: float, id_type: str) -> DataFrame:
    """A row for each vector and component."""
    count, rows, width = len(fit.variances), fit.rows, len(fit.sums)
    near = fit.sums // max(rows, 1)  # whole numbers next to the means keep the sums below small
    rest = fit.sums - near * rows
    square = sum(int(r) ** 2 for r in rest)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not count:
            return
        means, directions, explained = fit.means, _scaled_directions(fit), fit.variances / fit.total_variance
        for batch in batches:
            for ids, block in zip(*batch.columns):
                x = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)
                off = x - near
                squares, mixed = (off * off).sum(axis=1).tolist(), (off @ rest).tolist()
                deviation = [rows * (rows * a - 2 * b) + square for a, b in zip(squares, mixed)]
                each = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), rows)), pa.array(deviation, pa.decimal128(38)).take(pa.array(each)),
                     pa.array(((x - means) @ directions).ravel()), pa.array(np.tile(explained, len(x))),
                     pa.array(np.full(len(each), identity_error))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return blocks.mapInArrow(
        whiten,
        f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double",
    )
