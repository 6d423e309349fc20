"""Near-duplicate documents by MinHash and sequential Bayesian verification.

Documents are sets of word shingles. Equal sets are one class from the start. Band
keys of MinHash signatures bring similar sets together. Documents with a common band are
compared by their signatures, a batch of hashes at a time, and a pair is dropped as soon
as a similarity at or above the threshold has become too unlikely. Only documents that
surviving pairs connect are then decided on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.bitfilter import bit_table, may_hold
from tabflow.llm.groups import block_pairs, connected_components, whole_groups
from tabflow.llm.textarrays import BETWEEN_SPACES, lower_ascii, mix, ngram_hashes, word_blocks, words
from tabflow.session import materialize

HASHES = 192
BANDS = 64

#: Chance that a pair at the threshold shares no band, if bands had no hashes in common.
_UNBANDED = 5e-7

#: Chance that a step of the comparison drops a pair at the threshold.
MISS = 1e-6
_STEP = 32
_BLOCK_ROWS = 2048
_FILTER_SLOTS = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(41)).integers(0, 1 << 32, (2, HASHES, 1), dtype=np.uint32)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Component of every document under "at least ``percent`` of all shingles shared".

    Words are what stands between white space, with A-Z in lower case. A text of fewer
    words than a shingle is one shingle as a whole; a text without words, or null, has
    none and is linked with nothing. Ids must be unique.

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links) and ``kept`` (the document is that one). A pair at the threshold is missed
    with a probability of about 50 in a million for 80 percent and 30 in a million for 85
    percent, mostly as it shares no band.

    Only one document of each class of equal sets is compared. Large groups are compared in
    pairs of blocks, which spread over the cluster, and pairs that are already
    connected are skipped; pairs of documents are never written out.
    """
    scanned = materialize(
        _signatures(docs, shingle_words, band_hashes(percent), id_column, text_column), "signatures"
    )
    same = ["n_shingles", "sum", "xor"]
    classes = materialize(
        scanned.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("holder")), "classes"
    )
    firsts = scanned.join(classes.select(F.col("holder").alias("id")), "id")
    nearby = materialize(likely_groups(firsts, percent), "groups")
    sizes = nearby.groupBy("group").agg(F.count("*").alias("rows"))
    members = bit_table(nearby.select(F.xxhash64("id").alias("key")), "key", _FILTER_SLOTS)
    sets = _sets(docs, members, shingle_words, id_column, text_column).join(nearby, "id")
    links = block_pairs(sets, sizes, _BLOCK_ROWS).select(
        "group", "first", "second", "id", "block", "shingles"
    ).mapInArrow(_linker(percent), "a long, b long")
    linked = connected_components(links)
    components = classes.join(linked.withColumnRenamed("id", "holder"), "holder", "left").select(
        *same, F.coalesce("component", "holder").alias("component")
    )
    component = F.coalesce("component", "id")
    return scanned.select("id", *same).join(components, same, "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def likely_groups(signatures: DataFrame, percent: int) -> DataFrame:
    """Documents that chains of probably similar pairs connect: ``id`` and ``group``.

    Documents are compared within the buckets of their bands, by signatures only. Near
    copies share many buckets; those with the same members are compared once.
    """
    keys = signatures.select("id", F.explode("bands").alias("group"))
    buckets = keys.groupBy("group").agg(
        F.count("*").alias("rows"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    sizes = materialize(
        buckets.where("rows > 1").groupBy("rows", "least", "members").agg(F.min("group").alias("group")), "buckets"
    )
    pairs = block_pairs(keys, sizes, _BLOCK_ROWS, signatures.select("id", "n_shingles", "signature")).select(
        "group", "first", "second", "id", "block", "n_shingles", "signature"
    )
    likely = connected_components(pairs.mapInArrow(_linker(percent, verify=False), "a long, b long"))
    return likely.select("id", F.col("component").alias("group"))


def band_hashes(percent: int) -> int:
    """Hashes in a band: as many as still let pairs at the threshold share one."""
    count = 1
    while (1 - (percent / 100) ** (count + 1)) ** BANDS <= _UNBANDED and count < HASHES:
        count += 1
    return count


def least_matches(hashes: int, percent: int, miss: float = MISS) -> int:
    """Matching hashes out of ``hashes`` below which a pair can be dropped.

    With a uniform prior, the similarity given ``m`` matches of ``n`` is at least ``t``
    with the probability that ``n + 1`` coins of chance ``t`` show at most ``m`` heads.
    """
    t, chance = percent / 100, 0.0
    for matches in range(hashes + 1):
        chance += comb(hashes + 1, matches) * t**matches * (1 - t) ** (hashes + 1 - matches)
        if chance >= miss:
            return matches
    return hashes


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; very long texts are read in pieces."""
    row, parts = -1, []
    short = none = np.empty(0, np.uint64)
    for block, _ in word_blocks(texts, BETWEEN_SPACES, overlap=shingle_words - 1):
        found = words(block, BETWEEN_SPACES, lower_ascii(block.data))
        shingles = ngram_hashes(found.hashes, shingle_words)
        for i, (start, stop) in enumerate(zip(found.offsets[:-1], found.offsets[1:]), block.first_row):
            if i != row:
                if row >= 0:
                    yield _union(parts, short)
                row, parts, short = i, [], none
            if stop - start >= shingle_words:
                parts.append(np.unique(shingles[start : stop - shingle_words + 1]))
            elif stop > start:  # all words so far, unless there was a whole shingle
                short = ngram_hashes(found.hashes[start:stop], stop - start)
    if row >= 0:
        yield _union(parts, short)


def _union(parts: list[np.ndarray], short: np.ndarray) -> np.ndarray:
    if not parts:
        return short
    return parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


def _signature(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1 << 14):
        part = (values[None, start : start + (1 << 14)] ^ _RANDOM[0]) * (_RANDOM[1] | np.uint32(1))
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _signatures(docs: DataFrame, shingle_words: int, width: int, id_column: str, text_column: str) -> DataFrame:
    """Set size, two checksums of the set, band keys and signature of every document.

    Bands draw ``width`` hashes each from all of the signature's. Of each hash, the signature
    keeps its lowest byte: unequal ones then match once in 256, which only spares pairs.
    """
    rng = np.random.Generator(np.random.PCG64(43))
    drawn = np.array([rng.choice(HASHES, width, replace=False) for _ in range(BANDS)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            sets = list(_shingle_sets(batch.column(1), shingle_words))
            signatures = np.array([_signature(x) for x in sets], np.uint32).reshape(-1, HASHES)
            bands = np.zeros((len(sets), BANDS), np.uint64) + salt
            for i in range(width):
                bands = mix(bands + signatures[:, drawn[:, i]])
            sums = np.array([x.sum(dtype=np.uint64) for x in sets], np.uint64)
            xors = np.array([np.bitwise_xor.reduce(mix(x)) for x in sets], np.uint64)
            ends = pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array(sums.view(np.int64)),
                 pa.array(xors.view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(bands.view(np.int64).ravel())),
                 pa.array([x.tobytes() for x in signatures.astype(np.uint8)], pa.binary())],
                names=["id", "n_shingles", "sum", "xor", "bands", "signature"],
            )

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        scan, "id long, n_shingles long, sum long, xor long, bands array<long>, signature binary"
    )


def _sets(
    docs: DataFrame, members: np.ndarray, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    """Shingle sets of the documents that the bit table of ids lets through."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(members, batch.column(2).to_numpy().view(np.uint64))))
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = [x.tobytes() for x in _shingle_sets(part.column(1), shingle_words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    key = F.col(id_column).cast("long").alias("id")
    return docs.select(key, F.col(text_column).alias("text")).select("id", "text", F.xxhash64("id")).mapInArrow(
        scan, "id long, shingles binary"
    )


def _linker(percent: int, verify: bool = True):
    """Task that finds links enough to connect what belongs together in each pair of blocks.

    Rows hold ``shingles``, on which links are verified, or else ``signature`` and ``n_shingles``.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches):
            ids, block, first, second = (table[name].to_numpy() for name in ("id", "block", "first", "second"))
            found = []
            for start, stop in zip(starts[:-1], starts[1:]):
                within = second[start] == first[start]
                side = np.zeros(stop - start, bool) if within else block[start:stop] != first[start]
                if verify:
                    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].slice(start, stop - start)]
                    signatures, sizes = np.array([_signature(x) for x in sets]), np.array([len(x) for x in sets])
                    similar = _verifier(sets, sizes, percent)
                else:
                    rows = table.slice(start, stop - start)
                    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
                    sizes, similar = rows["n_shingles"].to_numpy(), None
                links = _links(signatures, sizes, side, within, percent, similar)
                found += [(ids[start + i], ids[start + j]) for i, j in links]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return link


def _verifier(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which of some sets share enough with set ``i``."""

    def similar(i: int, some: np.ndarray) -> np.ndarray:
        values = np.concatenate([sets[j] for j in some])
        place = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
        shared = np.add.reduceat(sets[i][place] == values, np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
        return some[100 * shared >= percent * (sizes[i] + sizes[some] - shared)]

    return similar


def _links(
    signatures: np.ndarray, sizes: np.ndarray, side: np.ndarray, within: bool, percent: int,
    similar: Callable[[int, np.ndarray], np.ndarray] | None,
) -> Iterator[tuple[int, int]]:
    """Links that connect all rows which links between them (or between the sides) connect."""
    label = np.arange(len(sizes))
    for i in range(len(sizes)):
        apart = label[i + 1 :] != label[i]
        if not within:
            apart &= side[i + 1 :] != side[i]
        others = np.flatnonzero(apart) + i + 1
        smaller, larger = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * smaller >= percent * larger]
        matches = np.zeros(len(others), np.int64)
        for end in range(_STEP, HASHES + 1, _STEP):
            if not len(others):
                break
            matches += (signatures[others, end - _STEP : end] == signatures[i, end - _STEP : end]).sum(axis=1)
            likely = matches >= _least_matches(end, percent)
            others, matches = others[likely], matches[likely]
        for start in range(0, len(others), 256):
            some = others[start : start + 256]
            for j in some if similar is None else similar(i, some):
                if label[j] != label[i]:
                    label[label == label[j]] = label[i]
                    yield i, int(j)


@lru_cache(maxsize=None)
def _least_matches(hashes: int, percent: int) -> int:
    return least_matches(hashes, percent)
