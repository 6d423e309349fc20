"""Importance resampling towards a target text collection, with bit-sliced sums.

Words and word pairs are hashed into buckets. How much more frequent a bucket is in the
target than in the corpus is its gain, a whole number. A document's weight is the mean
gain of its features. The sum behind it is exact: bucket counts and gains are cut
into planes of one bit per bucket, and each pair of planes adds the number of bits they
share, times a power of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.crc import joined_checksums, word_checksums
from tabflow.llm.textarrays import ALPHANUMERIC, lower_ascii, word_blocks, word_spans
from tabflow.operators.ordering import with_row_index
from tabflow.session import materialize

BUCKETS = 10_000

#: Buckets filled up to whole 64-bit words.
_WIDTH = -(-BUCKETS // 64) * 64
_ROWS = 256


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement, as if from the target.

    Returns a row for each document: the id, ``n_words``, ``n_features`` (words and
    pairs of neighbouring words, repeats counted), ``weight`` (the floored mean gain, in
    thousandths of a natural logarithm), ``score`` and ``rank``. The score adds Gumbel
    noise to the weight; it depends on the seed and the id only. The documents of at
    least ``least_words`` words with the highest scores are drawn and get ranks from 1,
    ties going to the smaller id; the others' rank is null.

    A null or wordless text has no features and weight 0. A null id has no score and is
    never drawn. Rows that repeat an id are drawn on their own. An empty target makes
    buckets that are rare in the corpus the likely ones.
    """
    corpus, wanted = bucket_counts(docs, text_column), bucket_counts(target, text_column)
    weighed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _weigh(gains(corpus, wanted)),
        f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, n_features long, weight long",
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000.0 * F.log(-F.log(chance)))
    scored = materialize(
        weighed.withColumn("score", F.col("weight") + noise)
        .withColumn("may_draw", (F.col("n_words") >= least_words) & F.col("score").isNotNull()),
        "scores",
    )
    drawn = scored.where("may_draw").count() * percent // 100
    ranked = with_row_index(scored, [F.desc("may_draw"), F.desc("score"), F.asc("id")])
    return ranked.select(
        F.col("id").alias(id_column), "n_words", "n_features", "weight", "score",
        F.when(F.col("position") <= drawn, F.col("position")).alias("rank"),
    )


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def bucket_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """Features of all texts in each bucket. Only these sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets, _ in _features(batch.column(0)):
                found += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(found)], names=["bucket", "n"])

    sums = texts.select(text_column).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = sums.toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def gain_planes(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Signed powers of two, each with the bit plane of buckets whose value holds it."""
    planes = []
    for sign in (1, -1):
        size = np.maximum(sign * values, 0)
        for bit in range(int(size.max(initial=0)).bit_length()):
            planes.append((sign << bit, _pack(np.flatnonzero(size >> bit & 1), 1)[0]))
    return planes


def sliced_sums(rows: np.ndarray, buckets: np.ndarray, count: int, planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` rows, the sum of the values of its buckets, repeats counted."""
    sums = np.zeros(count, np.int64)
    places, repeats = np.unique(rows * _WIDTH + buckets, return_counts=True)
    for bit in range(int(repeats.max(initial=0)).bit_length()):
        some = places[repeats >> bit & 1 > 0]
        present, row = np.unique(some // _WIDTH, return_inverse=True)
        for start in range(0, len(present), _ROWS):
            inside = (row >= start) & (row < start + _ROWS)
            part = present[start : start + _ROWS]
            held = _pack((row[inside] - start) * _WIDTH + some[inside] % _WIDTH, len(part))
            for power, plane in planes:
                sums[part] += (power << bit) * np.bitwise_count(held & plane).sum(axis=1, dtype=np.int64)
    return sums


def _pack(places: np.ndarray, rows: int) -> np.ndarray:
    """Rows of one bit per bucket, with the bits at the given places set."""
    flags = np.zeros(rows * _WIDTH, np.uint8)
    flags[places] = 1
    return np.packbits(flags, bitorder="little").view(np.uint64).reshape(rows, -1)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: new words of each text, the first text's row, and bucket and text of every feature."""
    for block, repeated in word_blocks(texts, ALPHANUMERIC, overlap=1):
        data = lower_ascii(block.data)
        starts, ends, offsets = word_spans(block, ALPHANUMERIC, data)
        text_of = np.repeat(np.arange(len(block)), np.diff(offsets))
        single = word_checksums(data, starts, ends)
        double = joined_checksums(data, starts, ends, single) if len(starts) else single
        together = text_of[1:] == text_of[:-1]
        buckets = np.concatenate([single[repeated:], double[together]]) % np.uint32(BUCKETS)
        words = np.diff(offsets)
        words[0] -= repeated
        yield words, block.first_row, buckets.astype(np.int64), np.concatenate([text_of[repeated:], text_of[1:][together]])


def _weigh(values: np.ndarray):
    """Task that averages the gains of each text's features."""
    planes = gain_planes(values)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, total = np.zeros((3, len(batch)), np.int64)
            for found, first, buckets, text_of in _features(batch.column(1)):
                rows = slice(first, first + len(found))
                words[rows] += found
                features[rows] += np.bincount(text_of, minlength=len(found))
                total[rows] += sliced_sums(text_of, buckets, len(found), planes)
            weight = total // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (words, features, weight))], names=["id", "n_words", "n_features", "weight"]
            )

    return weigh
