"""Language identification with a string kernel.

Two texts are compared by the character n-grams of several lengths that occur in
both (a blended-spectrum presence kernel). A small set of landmark texts stands
for the whole kernel matrix (Nystroem), and kernel ridge regression learns one
scorer per language against the rest. Applying the model is two matrix products
per batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.sampling import sample_ids

UNDETERMINED = "und"

#: n-grams are hashed to so many slots, whatever their script.
SLOTS = 1 << 18
_ORDERS = (1, 2, 3)
_PIECE = 1 << 20
_ROWS_AT_ONCE = 256


@dataclass
class LanguageModel:
    """``slots``: n-grams of any landmark. ``landmarks``: a column per landmark text."""

    languages: list[str]
    slots: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def fit_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label: str = "lang",
    rows_per_language: int = 400,
    landmarks_per_language: int = 32,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Learn from at most ``rows_per_language`` texts of each language.

    Rows without a label or without a letter in their text teach nothing. With no
    usable row at all, the model knows no language and answers ``und``.
    """
    chosen = sample_ids(docs.where(F.col(text_column).isNotNull()), id_column, label, rows_per_language)
    sample = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(ngram_presence(text.as_py())).astype(np.int32) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([x.tobytes() for x in found], pa.binary())],
                names=["id", "label", "slots"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    table = sample.mapInArrow(present, f"id {id_type}, label string, slots binary").toPandas()
    table = table[table["slots"].str.len() > 0].sort_values(["label", "id"])
    return _fit(table["label"].to_numpy(), [np.frombuffer(x, np.int32) for x in table["slots"]],
                landmarks_per_language, ridge)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Language and score of every text: the id, ``lang_pred`` and ``score`` (0 to 1).

    All of a text is read, however long. A null text, and one without any letter,
    gets ``und`` with score 0. Equal texts get equal answers.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                names, scores = _predict(model, part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=[id_column, "lang_pred", "score"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(
        identify, f"`{id_column}` {id_type}, lang_pred string, score double"
    )


def ngram_presence(text: str | None) -> np.ndarray:
    """Which slots the n-grams of the text's words fall into; none without a letter.

    Letters count in lower case. Everything else is one separator, so digits,
    signs and line breaks don't tell languages apart.
    """
    present = np.zeros(SLOTS, bool)
    text = text or ""
    overlap = max(_ORDERS) - 1
    any_letter = False
    for start in range(0, max(len(text), 1), _PIECE):
        piece = text[start : start + _PIECE + overlap].lower()
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[points]
        any_letter |= bool(letter.any())
        points = np.where(letter, points, np.uint32(32))
        keep = np.ones(len(points), bool)
        keep[1:] = letter[1:] | letter[:-1]
        points = np.concatenate([[np.uint32(32)], points[keep], [np.uint32(32)]])
        code = np.zeros(len(points), np.uint32)
        for order in range(1, max(_ORDERS) + 1):
            code = code[: len(points) - order + 1] * np.uint32(0x01000193) + points[order - 1 :] + np.uint32(order)
            if order in _ORDERS:
                present[(code * np.uint32(0x9E3779B1)) >> np.uint32(14)] = True
    return present if any_letter else np.zeros(SLOTS, bool)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _fit(labels: np.ndarray, found: list[np.ndarray], per_language: int, ridge: float) -> LanguageModel:
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0), np.float32), np.empty((0, 0)))
    marks = [i for name in languages for i in np.flatnonzero(labels == name)[:per_language]]
    slots = np.unique(np.concatenate([found[i] for i in marks]))

    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), len(slots)), np.float32)
        for i, row in enumerate(rows):
            out[i, np.searchsorted(slots, row[np.isin(row, slots, assume_unique=True)])] = 1 / np.sqrt(len(row))
        return out

    landmarks = matrix([found[i] for i in marks]).T.copy()
    kernel = (matrix(found) @ landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[marks])
    keep = values > 1e-6 * values[-1]
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel @ whiten
    targets = np.where(labels[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    # Every language weighs the same, however many of its texts were sampled.
    weight = (1 / np.array([np.sum(labels == name) for name in labels]))[:, None]
    gram = features.T @ (features * weight) + ridge * np.eye(features.shape[1])
    return LanguageModel(languages, slots, landmarks, whiten @ np.linalg.solve(gram, features.T @ (targets * weight)))


def _predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    rows = np.zeros((len(texts), len(model.slots)), np.float32)
    sizes = np.zeros(len(texts))
    for i, text in enumerate(texts):
        present = ngram_presence(text.as_py())
        sizes[i] = np.count_nonzero(present)
        rows[i] = present[model.slots]
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    kernel = (rows @ model.landmarks) / np.sqrt(np.maximum(sizes, 1))[:, None]
    margins = kernel @ model.weights
    best = margins.argmax(axis=1)
    scores = np.clip((margins[np.arange(len(best)), best] + 1) / 2, 0, 1)
    known = sizes > 0
    return [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)], np.where(known, scores, 0.0)
