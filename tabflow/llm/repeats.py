"""Removal of passages that stand earlier in the corpus, byte by byte.

Every start of a 100-byte string goes to the bucket of the smallest n-gram hash inside
the string, so equal strings share a bucket wherever they stand. Neighbouring starts
mostly share it, too, and travel as one run. Strings that a run holds twice, as in a
line of dashes, are found where the text is read. Buckets that hold one text only are
otherwise settled by counting. The others are suffix buckets, each sorted in one place
with a difference cover. Buckets too large for that are settled string by string, with
a grouping that spreads over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabflow.llm.bitfilter import bit_table, may_hold
from tabflow.llm.suffixes import LENGTH, has_earlier_copy
from tabflow.llm.textarrays import Block, byte_blocks, prefix_sums, rolling_hashes, sliding_minimum, span_hashes
from tabflow.session import materialize

_GRAM = 32
_FILTER_SLOTS = 1 << 21
_ID_SLOTS = 1 << 20
_SORT_BYTES = 1 << 20
_SLOT_BITS = 20

#: Buckets of more different texts or bytes than this are not sorted in one place.
CROWDED = 100_000
CROWDED_BYTES = 1 << 24


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carried: Sequence[str] = ()
) -> DataFrame:
    """Remove each byte inside a 100-byte string that also starts earlier in the corpus.

    Earlier means a smaller id, or the same text and a smaller start. Strings are judged
    on the texts as given, may overlap, and never cross texts. Texts are UTF-8; a null
    text is empty, texts under 100 bytes stay whole. Ids must be unique integers.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` (of the remaining bytes) and ``kept`` (the remaining text, without
    characters that were cut in two). The columns named in ``carried`` come along in a
    struct ``row``, which saves joining them again.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    anchors = texts.mapInArrow(_scan(None), "anchor long")
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    repeated = bit_table(repeated, "anchor", _FILTER_SLOTS)
    runs = materialize(
        texts.mapInArrow(_scan(repeated), "anchor long, variant long, id long, start long, starts int"), "runs"
    )
    variants = materialize(
        runs.where("variant is not null").groupBy("variant").agg(
            F.min("anchor").alias("anchor"), F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"),
            F.max("starts").alias("starts"),
        ),
        "variants",
    )
    mixed = variants.groupBy("anchor").agg(
        F.count("*").alias("texts"), F.sum(F.col("starts") + LENGTH - 1).alias("bytes")
    ).where("texts > 1")
    unsettled = variants.join(mixed, "anchor").select(
        _mark("variant", "first.id", "first.start").alias("mark"), "anchor",
        ((F.col("texts") > CROWDED) | (F.col("bytes") > CROWDED_BYTES)).alias("crowded"),
    )
    unsettled = materialize(unsettled, "unsettled")
    marks = bit_table(unsettled, "mark", _FILTER_SLOTS)
    crowded = bit_table(unsettled.where("crowded").select("anchor").distinct(), "anchor", 1 << 12)
    buckets = texts.mapInArrow(
        _scan(repeated, marks, crowded), "bucket long, id long, start long, starts int, text binary"
    )
    sorted_out = buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _sort_buckets, "id long, start long, stop long"
    )
    if crowded.any():
        strings = texts.mapInArrow(
            _scan(repeated, marks, crowded, whole_strings=True), "anchor long, string long, id long, start long"
        )
        sorted_out = sorted_out.unionByName(_later_places(materialize(strings, "strings")))
    copies = (
        runs.join(variants.where("n > 1").select("variant", "first"), "variant")
        .where((F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start")))
        .select(runs.columns)
        .unionByName(runs.where("variant is null"))
        .select("id", "start", (F.col("start") + F.col("starts") + LENGTH - 1).alias("stop"))
    )
    spans = materialize(
        copies.unionByName(sorted_out).groupBy("id").agg(
            F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
        ),
        "spans",
    )
    spanned = bit_table(spans.select(F.xxhash64("id").alias("key")), "key", _ID_SLOTS)
    row = F.struct(*[F.col(f"`{c}`") for c in carried]) if carried else F.lit(True)
    whole = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), row.alias("row"))
    keyed = whole.withColumn("key", F.xxhash64("id"))
    to_cut = keyed.mapInArrow(_pick(spanned), whole.schema).join(spans, "id", "left")
    schema = StructType.fromDDL(
        "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    ).add(whole.schema["row"])
    result = to_cut.select("id", "text", "row", "starts", "stops").mapInArrow(_cut, schema).unionByName(
        keyed.mapInArrow(_keep_whole(spanned), schema)
    )
    return (result if carried else result.drop("row")).withColumnRenamed("id", id_column)


def _later_places(strings: DataFrame) -> DataFrame:
    """Spans of all places of a string but the first."""
    firsts = strings.groupBy("anchor", "string").agg(
        F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")
    ).where("n > 1").select("anchor", "string", "first")
    return strings.join(firsts, ["anchor", "string"]).where(
        (F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start"))
    ).select("id", "start", (F.col("start") + LENGTH).alias("stop"))


def _mark(variant: str, id_column: str, start: str) -> Column:
    """Key of one place of a variant, the same as in ``_scan``."""
    return F.col(variant).bitwiseXOR(F.col(id_column)).bitwiseXOR(F.shiftleft(F.col(start), 7))


def _runs(block: Block) -> tuple[np.ndarray, ...]:
    """Runs of starts that share a bucket: first start, number, bucket, text hash, text, may hold a string twice."""
    size = len(block.data)
    if size < LENGTH:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, np.int64, bool))
    sums = prefix_sums(block.data)
    grams = rolling_hashes(sums, _GRAM)
    smallest = sliding_minimum(grams, LENGTH - _GRAM + 1)
    valid = np.zeros(size + 1, np.int8)
    lengths = np.diff(block.offsets)
    long = lengths >= LENGTH
    np.add.at(valid, block.offsets[:-1][long], 1)
    np.add.at(valid, block.offsets[1:][long] - LENGTH + 1, -1)
    valid = np.cumsum(valid[: len(smallest)], dtype=np.int8) > 0
    new = np.ones(len(smallest), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (valid[1:] != valid[:-1])
    new[block.offsets[:-1][long]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(smallest)))
    # Between two places of a string, some start has the smallest n-gram right there and again in the next string.
    again = np.zeros(len(smallest), bool)
    again[:-1] = (grams[: len(smallest) - 1] == smallest[:-1]) & ~new[1:]
    again = np.logical_or.reduceat(again, starts)
    inside = valid[starts]
    starts, counts, again = starts[inside], counts[inside], again[inside]
    text_of = np.searchsorted(block.offsets, starts, side="right") - 1
    return starts, counts, smallest[starts], span_hashes(sums, starts, starts + counts + LENGTH - 1), text_of, again


def _each_start(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run and place of every start in the runs."""
    run = np.repeat(np.arange(len(starts)), counts)
    return run, starts[run] + np.arange(len(run)) - (np.cumsum(counts) - counts)[run]


def _held_before(block: Block, run: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the string at each place also stands earlier in its run."""
    strings = span_hashes(prefix_sums(block.data), at, at + LENGTH)
    order = np.lexsort((strings, run))
    held = np.zeros(len(at), bool)
    held[order[1:]] = (run[order[1:]] == run[order[:-1]]) & (strings[order[1:]] == strings[order[:-1]])
    return held


def _scan(
    repeated: np.ndarray | None,
    marks: np.ndarray | None = None,
    crowded: np.ndarray | None = None,
    whole_strings: bool = False,
):
    """Task over texts that lists buckets, then runs in repeated buckets, then unsettled runs with their text.

    With the runs come the starts of strings that stand earlier in their own run, without bucket and variant.
    Unsettled runs of crowded buckets are left out, or with ``whole_strings`` are the only ones, as hashes of
    their different strings.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, before in byte_blocks(batch.column(1), LENGTH - 1):
                starts, counts, anchors, variants, text_of, again = _runs(block)
                if repeated is None:
                    yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64))], names=["anchor"])
                    continue
                ids = batch.column(0).to_numpy()[block.first_row + text_of]
                own = starts - block.offsets[text_of] + before
                if marks is None and again.any():
                    run, at = _each_start(starts[again], counts[again])
                    held = _held_before(block, run, at)
                    run, at = run[held], at[held]
                    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                    none = pa.nulls(len(first), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [none, none, pa.array(ids[again][run[first]]),
                         pa.array(at[first] - block.offsets[text_of[again][run[first]]] + before),
                         pa.array(np.diff(np.append(first, len(at))).astype(np.int32))],
                        names=["anchor", "variant", "id", "start", "starts"],
                    )
                chosen = may_hold(repeated, anchors)
                if marks is not None:
                    place = ids.astype(np.uint64) ^ (own.astype(np.uint64) << np.uint64(7))
                    chosen &= may_hold(marks, variants ^ place) & (may_hold(crowded, anchors) == whole_strings)
                starts, counts, anchors, variants, ids, own = (
                    x[chosen] for x in (starts, counts, anchors, variants, ids, own)
                )
                if marks is None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors.view(np.int64)), pa.array(variants.view(np.int64)), pa.array(ids),
                         pa.array(own), pa.array(counts.astype(np.int32))],
                        names=["anchor", "variant", "id", "start", "starts"],
                    )
                    continue
                if whole_strings:
                    run, at = _each_start(starts, counts)
                    new = ~_held_before(block, run, at)
                    run, at = run[new], at[new]
                    strings = span_hashes(prefix_sums(block.data), at, at + LENGTH)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors[run].view(np.int64)), pa.array(strings.view(np.int64)), pa.array(ids[run]),
                         pa.array(own[run] + at - starts[run])],
                        names=["anchor", "string", "id", "start"],
                    )
                    continue
                data = block.data.tobytes()
                pieces = [data[a:b] for a, b in zip(starts, starts + counts + LENGTH - 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(ids), pa.array(own),
                     pa.array(counts.astype(np.int32)), pa.array(pieces, pa.binary())],
                    names=["bucket", "id", "start", "starts", "text"],
                )

    return scan


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of strings with an earlier copy in their bucket. Rows arrive in the order of buckets."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += batch.nbytes
        if size < _SORT_BYTES:
            continue
        table = pa.Table.from_batches(held)
        buckets = table["bucket"].to_numpy()
        complete = int(np.searchsorted(buckets, buckets[-1]))
        if complete:
            yield _earlier_spans(table.slice(0, complete))
            held = table.slice(complete).combine_chunks().to_batches()
            size = sum(x.nbytes for x in held)
    if held:
        yield _earlier_spans(pa.Table.from_batches(held))


def _earlier_spans(table: pa.Table) -> pa.RecordBatch:
    buckets = table["bucket"].to_numpy()
    shared = np.zeros(len(buckets), bool)
    shared[1:] = buckets[1:] == buckets[:-1]
    shared[:-1] |= shared[1:]
    table = table.filter(pa.array(shared))
    ids, start, counts = (table[name].to_numpy() for name in ("id", "start", "starts"))
    lengths = counts.astype(np.int64) + LENGTH - 1
    text = np.frombuffer(b"".join(x.as_py() for x in table["text"]), np.uint8)
    row = np.repeat(np.arange(len(ids)), counts)
    step = np.arange(len(row)) - np.repeat(np.cumsum(counts, dtype=np.int64) - counts, counts)
    at = (np.cumsum(lengths) - lengths)[row] + step
    place = start[row] + step
    if len(row):  # a string whose hash slot is its own has no copy; only the others are sorted
        slots = rolling_hashes(prefix_sums(text), LENGTH)[at] >> np.uint64(64 - _SLOT_BITS)
        alike = np.bincount(slots.view(np.int64), minlength=1 << _SLOT_BITS)[slots] > 1
        row, at, place = row[alike], at[alike], place[alike]
    by_place = np.lexsort((start, ids))
    earliest = np.empty(len(ids), np.int64)
    earliest[by_place] = np.cumsum(counts[by_place], dtype=np.int64) - counts[by_place]
    order = earliest[row] + place - start[row]
    copied = np.flatnonzero(has_earlier_copy(text, at, order)) if len(row) else np.empty(0, np.int64)
    first = np.ones(len(copied), bool)
    first[1:] = np.diff(at[copied]) != 1
    last = np.append(first[1:], True)[: len(copied)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row[copied[first]]]), pa.array(place[copied[first]]), pa.array(place[copied[last]] + LENGTH)],
        names=["id", "start", "stop"],
    )


def _pick(spanned: np.ndarray):
    """Task that passes on the texts that may have spans to cut; only they are shuffled."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(spanned, batch.column(3).to_numpy().view(np.uint64)))).select([0, 1, 2])

    return pick


def _keep_whole(spanned: np.ndarray):
    """Task that describes the other texts, which stay as they are, where they are read."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(~may_hold(spanned, batch.column(3).to_numpy().view(np.uint64))))
            none = pa.nulls(len(batch), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], none, none], names=["id", "text", "row", "starts", "stops"]
            )

    return lambda batches: _cut(whole(batches))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    for batch in batches:
        rows = []
        for key, text, starts, stops in zip(*(batch.column(i) for i in (0, 1, 3, 4))):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, end, spans = [], 0, 0
            if starts.is_valid:
                begin, close = (x.values.to_numpy() for x in (starts, stops))
                order = np.argsort(begin, kind="stable")
                begin, reach = begin[order], np.maximum.accumulate(close[order])
                apart = np.ones(len(begin), bool)
                apart[1:] = begin[1:] > reach[:-1]
                for a, b in zip(begin[apart], reach[np.append(apart[1:], True)]):
                    kept.append(data[end:a])
                    end = b
                    spans += 1
            kept = b"".join([*kept, data[end:]])
            rows.append((key.as_py(), len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        types = [pa.int64()] * 4 + [pa.string()] * 2
        columns = list(zip(*rows)) or [[]] * len(names)
        arrays = [pa.array(c, t) for c, t in zip(columns, types)]
        yield pa.RecordBatch.from_arrays([*arrays, batch.column(2)], names=[*names, "row"])
