"""Document quality from labelled lines.

A linear-chain conditional random field labels every line of a text good or bad.
A line is described by its own shape and that of the lines beside it; transitions
let a line follow its neighbours where its own features are unclear. The
probability that a line is good, weighted by its length, gives the quality of the
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.sampling import sample_ids
from tabflow.llm.textarrays import BETWEEN_SPACES, Block, blocks, mix, words

#: What is measured of a line, in the order of the columns of ``line_features``.
FEATURES = (
    "length", "upper case", "digits", "punctuation", "spaces", "punctuated words",
    "word follows itself", "repeated words", "line repeated above",
)

_NOT_NEWLINE = np.ones(256, bool)
_NOT_NEWLINE[[10, 13]] = False
_UPPER, _DIGIT, _SIGN, _SPACE = (np.zeros(256, bool) for _ in range(4))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_SIGN[33:48] = _SIGN[58:65] = _SIGN[91:97] = _SIGN[123:127] = True
_SPACE[[9, 11, 12, 32]] = True


@dataclass
class QualityModel:
    """Weights that favour "good" per line, and for each pair (before, after) of labels."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label: str = "quality",
    rows_per_label: int = 2000,
    max_lines: int = 400,
) -> QualityModel:
    """Learn from at most ``rows_per_label`` documents of each label (1 good, 0 bad).

    Every line of a training document takes the document's label. Documents of more
    than ``max_lines`` lines are left out of the sample. Rows whose label is null
    teach nothing; without any usable row, every document scores 0.5.
    """
    chosen = sample_ids(labels.where(F.col(label).isin(0, 1)), id_column, label, rows_per_label)
    sample = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                features, _, offsets = line_features(block)
                part = batch.slice(block.first_row, len(block))
                rows = [features[a:b].astype(np.float32).tobytes() if b - a <= max_lines else None
                        for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(rows, pa.binary())],
                    names=["id", "label", "features"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    table = sample.select(id_column, text_column, F.col(label).cast("int").alias(label)).mapInArrow(
        describe, f"id {id_type}, label int, features binary"
    ).toPandas().dropna(subset=["features"]).sort_values("id")
    texts = [np.frombuffer(x, np.float32).reshape(-1, 3 * len(FEATURES)).astype(float) for x in table["features"]]
    return _fit(texts, table["label"].to_numpy(float))


def score_quality(
    docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Quality of every text: the id and ``score``, from 0 (bad) to 1 (good).

    The whole text counts. Blank lines are skipped; a null or blank text is scored
    as a single empty line.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(text_scores(model, batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=[id_column, "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {id_type}, score double")


def keep_good(
    docs: DataFrame, model: QualityModel, least_score: float, text_column: str = "text"
) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``least_score``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(model, batch.column(text_column)) >= least_score))

    return docs.mapInArrow(keep, docs.schema)


def text_scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Length-weighted share of good lines of each text."""
    scores = [np.empty(0)]
    for block in blocks(texts):
        features, lengths, offsets = line_features(block)
        good = good_lines(model, features, offsets)
        total = np.add.reduceat(good * lengths, offsets[:-1]) / np.add.reduceat(lengths, offsets[:-1])
        scores.append(np.clip(total, 0, 1))
    return np.concatenate(scores)


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of a block, their lengths, and each text's first line.

    A row holds the line's own features, those of the line before and those of the
    line after it (zeros beyond the text's ends).
    """
    lines = words(block, _NOT_NEWLINE)
    starts, ends, hashes, offsets = lines.starts, lines.ends, lines.hashes, lines.offsets
    empty = np.flatnonzero(np.diff(offsets) == 0)
    if len(empty):  # a text without lines gets an empty one
        at = offsets[empty]
        starts, ends = (np.insert(x, at, block.offsets[empty]) for x in (starts, ends))
        hashes = np.insert(hashes, at, np.uint64(0))
        offsets = offsets + np.searchsorted(empty, np.arange(len(offsets)))
    lengths = ends - starts
    text_of = np.repeat(np.arange(len(block)), np.diff(offsets))

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return (sums[ends] - sums[starts]) / np.maximum(lengths, 1)

    found = words(block, BETWEEN_SPACES)
    line_of = np.searchsorted(starts, found.starts, side="right") - 1
    per_line = np.maximum(np.bincount(line_of, minlength=len(starts)), 1)
    punctuated = _SIGN[block.data[found.ends - 1]] if len(found.ends) else np.zeros(0, bool)
    again = np.zeros(len(line_of), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (line_of[1:] == line_of[:-1])
    own = np.column_stack([
        np.log1p(lengths) / 10,
        *(share(flags[block.data]) for flags in (_UPPER, _DIGIT, _SIGN, _SPACE)),
        np.bincount(line_of, punctuated, len(starts)) / per_line,
        np.bincount(line_of, again, len(starts)) / per_line,
        np.bincount(line_of, _seen_before(found.hashes, line_of), len(starts)) / per_line,
        _seen_before(hashes, text_of),
    ])
    before, after = np.zeros_like(own), np.zeros_like(own)
    same = (text_of[1:] == text_of[:-1])[:, None]
    before[1:] = own[:-1] * same
    after[:-1] = own[1:] * same
    return np.hstack([own, before, after]), np.maximum(lengths, 1).astype(float), offsets


def good_lines(model: QualityModel, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Forward-backward probability that each line is good."""
    emissions = _emissions(model, features)
    forward, backward, _ = _forward_backward(emissions, offsets, model.transitions)
    joint = forward + backward
    return 1 / (1 + np.exp(np.clip(joint[:, 0] - joint[:, 1], -50, 50)))


def _seen_before(hashes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether an equal hash stands earlier in the same group."""
    keys = mix(hashes + mix(group.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    seen = np.zeros(len(keys), bool)
    seen[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return seen


def _emissions(model: QualityModel, features: np.ndarray) -> np.ndarray:
    scaled = (features - model.center) / model.scale
    good = scaled @ model.weights[:-1] + model.weights[-1]
    return np.column_stack([-good / 2, good / 2])


def _forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log messages in both directions for all texts at once, and each text's log total."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    forward, backward = emissions.copy(), np.zeros_like(emissions)
    first, last = offsets[:-1][order], offsets[1:][order] - 1
    for step in range(1, len(active)):
        here = first[: active[step]] + step
        before = forward[here - 1]
        forward[here] += np.logaddexp(before[:, :1] + transitions[0], before[:, 1:] + transitions[1])
        here = last[: active[step]] - step
        after = backward[here + 1] + emissions[here + 1]
        backward[here] = np.logaddexp(after[:, :1] + transitions[:, 0], after[:, 1:] + transitions[:, 1])
    ends = forward[offsets[1:] - 1]
    return forward, backward, np.logaddexp(ends[:, 0], ends[:, 1])


def _fit(texts: list[np.ndarray], labels: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> QualityModel:
    """Maximum likelihood by gradient steps with momentum and per-weight scaling (Adam)."""
    width = 3 * len(FEATURES)
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    if not texts:
        return model
    features = np.vstack(texts)
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in texts])])
    model.center, model.scale = features.mean(0), features.std(0) + 0.05
    scaled = np.hstack([(features - model.center) / model.scale, np.ones((len(features), 1))])
    truth = np.repeat(labels, np.diff(offsets))
    inner = np.ones(len(features), bool)
    inner[offsets[:-1]] = False
    steady = np.array([np.sum(inner & (truth == 0)), np.sum(inner & (truth == 1))], float)
    weights = np.zeros(width + 5)
    momentum, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        model.weights, model.transitions = weights[:-4], weights[-4:].reshape(2, 2)
        emissions = _emissions(model, features)
        forward, backward, totals = _forward_backward(emissions, offsets, model.transitions)
        total = np.repeat(totals, np.diff(offsets))
        good = np.exp(forward[:, 1] + backward[:, 1] - total)
        here = np.flatnonzero(inner)
        pairs = np.exp(
            forward[here - 1][:, :, None] + model.transitions
            + (emissions[here] + backward[here])[:, None, :] - total[here][:, None, None]
        ).sum(0) if len(here) else np.zeros((2, 2))
        gradient = np.concatenate([scaled.T @ (truth - good), (np.diag(steady) - pairs).ravel()])
        gradient = gradient / len(features) - penalty * weights
        momentum = 0.9 * momentum + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights = weights + 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model.weights, model.transitions = weights[:-4], weights[-4:].reshape(2, 2)
    return model
