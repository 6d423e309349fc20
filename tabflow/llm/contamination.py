"""Training texts that contain passages of benchmark items, found by winnowing.

Both sides are reduced to fingerprints: of every few neighbouring word n-grams, the
one with the smallest hash. Two texts that share a passage of window length choose
the same n-gram in it, so joining fingerprints finds every shared window. The match
is then extended word by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.bitfilter import bit_table, may_hold
from tabflow.llm.textarrays import (
    ALPHANUMERIC, blocks, lower_ascii, ngram_hashes, sliding_minimum, words,
)
from tabflow.session import materialize

#: Words of a passage that counts as taken from an item; a shorter item counts whole.
WINDOW = 13

#: Words of the n-grams. Of each ``WINDOW - GRAM + 1`` neighbours at least one is kept.
GRAM = 7

#: ``words`` of a fingerprint that stands for a window; others hold a whole short item.
IN_WINDOW = 0

_SIDE = WINDOW - GRAM
_FILTER_SLOTS = 1 << 18

_FINGERPRINT = "struct<gram:bigint,words:int,at:bigint,before:array<bigint>,after:array<bigint>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Words of every document that lie inside a passage of a benchmark item.

    Returns the id, ``n_words``, ``n_hit`` (words inside shared windows), ``n_items``
    and ``items`` (items with shared windows, sorted as strings). Words are runs of
    letters, digits and non-ASCII characters; case of A-Z doesn't count. Null and
    wordless texts have no words and match nothing. An id that stands in several rows
    gives as many rows, each with the hits of all of them.

    Fingerprints of documents that no item has are dropped in the scan by a bit
    table of fixed size, so the join moves little besides real matches. A benchmark
    too large for the table makes the join larger, not wrong.
    """
    items = materialize(_fingerprints(benchmark, item_column, text_column, None, None), "benchmark")
    items = items.select(F.col("id").alias("item"), F.inline("fingerprints"))
    short = [r.words for r in items.where(F.col("words") != IN_WINDOW).select("words").distinct().collect()]
    known = bit_table(items, "gram", _FILTER_SLOTS)
    scanned = materialize(_fingerprints(docs, id_column, text_column, known, short), "fingerprints")

    found = scanned.where(F.size("fingerprints") > 0).select("id", F.inline("fingerprints"))
    left, right = found.alias("d"), items.alias("i")
    before, after = _equal_words("before"), _equal_words("after")
    whole = F.col("d.words") != IN_WINDOW
    spans = (
        left.join(right, (F.col("d.gram") == F.col("i.gram")) & (F.col("d.words") == F.col("i.words")))
        .where(whole | (before + after >= _SIDE))
        .select("id", F.col("item").cast("string").alias("item"),
                F.when(whole, F.col("d.at")).otherwise(F.col("d.at") - before).alias("start"),
                F.when(whole, F.col("d.at") + F.col("d.words")).otherwise(F.col("d.at") + GRAM + after).alias("stop"))
        .distinct()
    )
    earlier = Window.partitionBy("id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("stop").over(earlier), F.lit(0))
    hits = (
        spans.withColumn("new", F.greatest(F.lit(0), F.col("stop") - F.greatest("start", reached)))
        .groupBy("id").agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    )
    return scanned.select("id", "n_words").join(hits, "id", "left").select(
        F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words, and at least one, are hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)


def _equal_words(side: str) -> Column:
    """How many words, counted from the n-gram, are the same on this side of it."""
    same = F.zip_with(f"d.{side}", f"i.{side}", lambda a, b: (a == b) & (a != 0))
    differs = F.array_position(same, False)
    return F.when(differs == 0, F.lit(_SIDE)).otherwise(differs - 1)


def _fingerprints(
    texts: DataFrame, id_column: str, text_column: str, known: np.ndarray | None, short: list[int] | None
) -> DataFrame:
    """A row per text: ``id``, ``n_words`` and its ``fingerprints``.

    With ``short`` None the texts are items: one of fewer words than the window is a
    single fingerprint. Else they are documents, searched for short items of the
    given lengths, and only fingerprints that ``known`` may contain are kept.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = words(block, ALPHANUMERIC, lower_ascii(block.data))
                at, lengths, grams = _choose(found.hashes, found.offsets, short)
                if known is not None:
                    hit = may_hold(known, grams)
                    at, lengths, grams = at[hit], lengths[hit], grams[hit]
                order = np.argsort(at, kind="stable")
                at, lengths, grams = at[order], lengths[order], grams[order]
                text_of = np.searchsorted(found.offsets, at, side="right") - 1
                first, stop = found.offsets[text_of], found.offsets[text_of + 1]
                steps = np.arange(_SIDE)
                sides = []
                for places in (at[:, None] - 1 - steps, at[:, None] + GRAM + steps):
                    inside = (places >= first[:, None]) & (places < stop[:, None])
                    sides.append(np.where(inside, found.hashes[np.where(inside, places, 0)], 0) if len(at)
                                 else np.zeros((0, _SIDE), np.uint64))
                ends = np.arange(len(at) + 1) * _SIDE
                columns = [pa.array(grams.view(np.int64)), pa.array(lengths.astype(np.int32)),
                           pa.array((at - first).astype(np.int64))]
                columns += [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.astype(np.uint64).view(np.int64).ravel()))
                            for x in sides]
                rows = pa.StructArray.from_arrays(columns, ["gram", "words", "at", "before", "after"])
                offsets = pa.array(np.searchsorted(at, found.offsets), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, len(block)), pa.array(np.diff(found.offsets), pa.int64()),
                     pa.ListArray.from_arrays(offsets, rows)],
                    names=["id", "n_words", "fingerprints"],
                )

    id_type = texts.schema[id_column].dataType.simpleString()
    return texts.select(id_column, text_column).mapInArrow(
        scan, f"id {id_type}, n_words long, fingerprints array<{_FINGERPRINT}>"
    )


def _choose(
    hashes: np.ndarray, offsets: np.ndarray, short: list[int] | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, lengths (0 for a window's n-gram) and hashes of the fingerprints of texts."""
    stop_of = np.repeat(offsets[1:], np.diff(offsets))
    sizes = np.repeat(np.diff(offsets), np.diff(offsets))
    grams = ngram_hashes(hashes, GRAM)
    least = sliding_minimum(grams, _SIDE + 1)
    # A gram is kept if it is the smallest of any window it lies in.
    padded = np.concatenate([np.zeros(_SIDE, np.uint64), least, np.zeros(_SIDE, np.uint64)])
    kept = ~sliding_minimum(~padded, _SIDE + 1)[: len(grams)] == grams if len(least) else np.zeros(len(grams), bool)
    at = np.flatnonzero(kept)
    at = at[(at + GRAM <= stop_of[at]) & (sizes[at] >= WINDOW)]
    chosen = [(at, np.zeros(len(at), np.int64), grams[at])]
    for length in range(1, WINDOW) if short is None else short:
        whole = ngram_hashes(hashes, length)
        places = np.arange(len(whole))
        if short is None:
            places = places[(sizes[: len(whole)] == length) & (places == stop_of[: len(whole)] - length)]
        else:
            places = places[places + length <= stop_of[: len(whole)]]
        chosen.append((places, np.full(len(places), length), whole[places]))
    return tuple(np.concatenate(x) for x in zip(*chosen))
