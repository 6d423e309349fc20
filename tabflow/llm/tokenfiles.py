"""Token ids of a corpus in binary shards, with constant-time access by document id.

Documents are written in the order of their ids. A shard is a row of a Parquet table: the
ids of its tokens as one run of bytes, where each document ends, and an index. A minimal
perfect hash leads from a document's id to its place in the shard; a stored fingerprint
tells documents that aren't there. Readers skip shards whose range of ids can't match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.perfecthash import build, fingerprints, numbers
from tabflow.llm.wordencoder import word_encoder

#: Bytes of token ids after which a shard is closed by default.
SHARD_BYTES = 1 << 22

#: Stands for a null id, which sorts first.
_NULL = -(1 << 63)

_ENTRY = np.dtype([("fingerprint", "<u4"), ("row", "<u4"), ("rows", "<u4")])
_SHARD = (
    "task int, before long, first_id long, last_id long, n_tokens long, id_bytes int, "
    "doc_ids array<long>, hash array<binary>, entries binary, ends binary, tokens binary"
)
_DOCUMENT = "id long, start long, n_tokens long, tokens binary"


def write_token_files(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int | None = None,
    id_column: str = "doc_id", text_column: str = "text", shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode every text and write its token ids to the new folder ``path``.

    ``tokenizer_file`` is a tokenizer of the ``tokenizers`` library in JSON form. It is read
    here and sent to the tasks. No begin or end tokens are added but ``end_id``, which
    closes each document if given. A null text is empty. Ids must be whole numbers; rows
    that share an id, or have none, are stored side by side. Token ids take 2 bytes, or 4
    if the vocabulary needs them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        end = np.array([] if end_id is None else [end_id], encoder.type)
        task, before = TaskContext.get().partitionId(), 0
        keys: list[int] = []
        parts: list[list[np.ndarray]] = []
        size = 0

        def close() -> pa.RecordBatch:
            nonlocal before, size
            shard = _shard(np.array(keys, np.int64), parts, encoder.type)
            values = {"task": task, "before": before, **shard}
            before += shard["n_tokens"]
            keys.clear()
            parts.clear()
            size = 0
            return _row(values)

        for batch in batches:
            ids = batch.column(0).fill_null(_NULL).to_pylist()
            row = -1
            for first, tokens, offsets in encoder.encode(batch.column(1)):
                for i, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:]), first):
                    if i != row:
                        if row >= 0:
                            parts[-1].append(end)
                        if size >= shard_bytes:
                            yield close()
                        row = i
                        keys.append(ids[i])
                        parts.append([])
                    parts[-1].append(tokens[start:stop])
                    size += (stop - start + len(end)) * encoder.type.itemsize
            if row >= 0:
                parts[-1].append(end)
        if keys:
            yield close()

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).repartitionByRange(
        "id").sortWithinPartitions("id")
    # A reader takes in a row group at a time, so that holds few shards.
    ordered.mapInArrow(shards, _SHARD).write.option("parquet.block.size", 4 * shard_bytes).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents in the files: ``id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the tokens of all documents before this one. ``tokens`` are unsigned
    32-bit little-endian numbers. Each document is read through the index.
    """
    return _placed(spark, path).mapInArrow(_documents(None), _DOCUMENT)


def find_tokens(spark: SparkSession, path: str, ids: Sequence[int]) -> DataFrame:
    """The documents with the given ids, as ``read_token_files`` returns them.

    An id that isn't in the files gives no row, but for one in 4 billion per shard.
    """
    if not len(ids):
        return _placed(spark, path).limit(0).mapInArrow(_documents(None), _DOCUMENT)
    wanted = np.unique(np.array(ids, np.int64))
    near = (F.col("first_id") <= int(wanted[-1])) & (F.col("last_id") >= int(wanted[0]))
    return _placed(spark, path).where(near).mapInArrow(_documents(wanted), _DOCUMENT)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """Shards with the number of tokens before them; only a row per writing task is broadcast."""
    shards = spark.read.schema(_SHARD).parquet(path)
    sums = shards.groupBy("task").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return shards.join(F.broadcast(offsets), "task").select(
        (F.col("offset") + F.col("before")).alias("start"), "first_id", "last_id", "id_bytes", "doc_ids", "hash",
        "entries", "ends", "tokens",
    )


def _shard(keys: np.ndarray, parts: list[list[np.ndarray]], kind: np.dtype) -> dict:
    """Columns of a shard, given the sorted ids of its documents and their tokens in parts."""
    ends = np.cumsum([sum(map(len, x)) for x in parts])
    distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
    tables = build(distinct)
    entries = np.empty(len(distinct), _ENTRY)
    entries[numbers(tables, distinct)] = np.rec.fromarrays([fingerprints(distinct), first, rows], dtype=_ENTRY)
    return {
        "first_id": int(keys[0]), "last_id": int(keys[-1]), "n_tokens": int(ends[-1]), "id_bytes": kind.itemsize,
        "doc_ids": keys, "hash": [x.tobytes() for x in tables], "entries": entries.tobytes(),
        "ends": ends.astype("<u8").tobytes(), "tokens": b"".join(x for part in parts for x in part),
    }


def _row(values: dict) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
             "array<binary>": pa.list_(pa.binary())}
    columns = [column.split() for column in _SHARD.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([values[name]], types[kind]) for name, kind in columns], names=[name for name, _ in columns]
    )


def _documents(wanted: np.ndarray | None):
    """Task that looks documents up in shards: those of the given ids, or all."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, first, last, size, stored, tables, entries, ends, tokens in zip(*batch.columns):
                if wanted is None:
                    keys = np.unique(stored.values.to_numpy())
                else:
                    keys = wanted[(wanted >= first.as_py()) & (wanted <= last.as_py())]
                places = numbers([np.frombuffer(x.as_buffer(), np.uint64) for x in tables.values], keys)
                found = np.frombuffer(entries.as_buffer(), _ENTRY)[places]
                known = (places >= 0) & (found["fingerprint"] == fingerprints(keys))
                keys, found = keys[known], found[known]
                rows = found["rows"].astype(np.int64)
                each = np.repeat(found["row"].astype(np.int64) - np.cumsum(rows) + rows, rows) + np.arange(rows.sum())
                bounds = np.append(0, np.frombuffer(ends.as_buffer(), "<u8").astype(np.int64))
                ids = np.frombuffer(tokens.as_buffer(), f"<u{size.as_py()}")
                begin, stop = bounds[each], bounds[each + 1]
                keys = np.repeat(keys, rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == _NULL), pa.array(start.as_py() + begin), pa.array(stop - begin),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(begin, stop)], pa.binary())],
                    names=["id", "start", "n_tokens", "tokens"],
                )

    return read
