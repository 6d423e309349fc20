"""Web archives (WARC 1.1) written and read by Spark, one chunk of a record at a time.

Archives are written through Spark's text writer and read through its text reader,
so any file system Spark reaches will do. Each task writes one compressed archive. A
payload longer than a chunk becomes a segmented record, as the format provides for:
a first part and continuations, each a row with the record's id and a chunk number.
Reading passes such a record's chunks on in order and carries its digest along, so
no task holds a record as a whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes in one part of a segmented record.
CHUNK_BYTES = 1 << 20

#: Equal payloads from this size on are stored once.
SHARED_FROM_BYTES = 1000

_VERSION = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_NEXT_RECORD = _END + _VERSION
_ID = "urn:page:"
_PART = "id string, type string, refers_to string, chunk int, last boolean, size long, digest string, payload binary"
_RECORD = "id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write a record for each row of ``pages`` to gzipped archives in the folder ``path``.

    A null payload is empty, a null address is left out. Of the rows with equal
    payloads of at least ``SHARED_FROM_BYTES``, the one with the largest id is written
    as a response; the others refer to it and hold no payload. Ids must be unique.

    Payloads are compared by digest in a narrow table of ids; only then do the pages
    themselves move, once, by their id, so a payload that a third of all pages share
    burdens no single task.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    sized = pages.select(F.col(id_column).alias("id"), F.octet_length(payload).alias("size"), F.sha1(payload).alias("digest"))
    shared = (
        sized.where(F.col("size") >= SHARED_FROM_BYTES).groupBy("digest")
        .agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    )
    revisits = (
        sized.where(F.col("size") >= SHARED_FROM_BYTES).join(shared, "digest")
        .where("id <> holder").select(F.col("id").alias("revisit"), "holder")
    )
    records = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload")).join(
        revisits, F.col("id") == F.col("revisit"), "left"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (part,)
            for batch in batches
            for page, url, content, holder in zip(*batch.columns)
            for part in _record(page.as_py(), url.as_py(), memoryview(content.as_buffer()), holder.as_py(), chunk_bytes)
        )
        yield from _batched(parts, ["value"], "value binary")

    parts = records.select(F.col("id").cast("string"), "url", "payload", F.col("holder").cast("string"))
    parts.mapInArrow(write, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", _END.decode()
    ).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record in the archives that ``write_archives`` wrote to ``path``.

    Columns: ``id``, ``record_type`` (response or revisit), ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (SHA-1, lower-case hexadecimal), both of the full payload.
    For responses they are computed from the bytes read. An archive whose bytes don't
    match its headers raises an error.
    """
    lines = spark.read.option("lineSep", _NEXT_RECORD.decode()).text(path)
    parts = lines.select(F.col("value").cast("binary")).mapInArrow(_parse, _PART)
    # Records in one part are complete; only chunks of segmented ones have to meet.
    ordered = parts.repartition("id").sortWithinPartitions("id", "chunk")
    return ordered.mapInArrow(_digest, _RECORD)


def _record(page: str, url: str | None, payload: memoryview, holder: str | None, chunk_bytes: int) -> Iterator[bytes]:
    """The record of a page, in as many parts as its payload needs."""
    digest = hashlib.sha1(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Record-ID: <{_ID}{page}>", "WARC-Date: 1970-01-01T00:00:00Z",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if holder is not None:
        head += ["WARC-Type: revisit", f"WARC-Refers-To: <{_ID}{holder}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        yield _part(head, http)
        return
    cuts = _cuts(payload, chunk_bytes)
    if len(cuts) == 2:
        yield _part([*head, "WARC-Type: response"], http + bytes(payload))
        return
    for number, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:]), 1):
        own = [f"WARC-Segment-Number: {number}"]
        if number == 1:
            own += [*head, "WARC-Type: response"]
        else:
            own += [f"WARC-Record-ID: <{_ID}{page}#{number}>", f"WARC-Segment-Origin-ID: <{_ID}{page}>",
                    "WARC-Date: 1970-01-01T00:00:00Z", "WARC-Type: continuation"]
        if stop == len(payload):
            own.append(f"WARC-Segment-Total-Length: {len(http) + len(payload)}")
        yield _part(own, (http if number == 1 else b"") + bytes(payload[start:stop]))


def _part(head: list[str], block: bytes) -> bytes:
    return _VERSION + "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + _END + block


def _cuts(payload: memoryview, chunk_bytes: int) -> list[int]:
    """Where a payload is cut: after every chunk, and inside anything that looks like a new record.

    The reader takes the version line after an empty line for the start of a record, so
    no part may hold that line.
    """
    cuts = {0, len(payload), *range(chunk_bytes, len(payload), chunk_bytes)}
    cuts |= {found.start() + 2 for found in re.finditer(re.escape(_VERSION), payload)}
    return sorted(cuts) if len(payload) else [0, 0]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of records; a response in one part is digested here and drops its payload."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py().removeprefix(_VERSION)
                if not text.strip():
                    continue
                head, _, block = text.partition(_END)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                size = int(fields["Content-Length"])
                if block[size:] not in (b"", _END):
                    raise ValueError(f"record {fields['WARC-Record-ID']} doesn't have the length its header gives")
                block = block[:size]
                record = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])[1 + len(_ID) : -1]
                kind = fields["WARC-Type"]
                if kind == "continuation":
                    total = fields.get("WARC-Segment-Total-Length")
                    yield record, kind, None, int(fields["WARC-Segment-Number"]), total is not None, None, None, block
                    continue
                http, _, payload = block.partition(_END)
                length = int(http.rpartition(b"Content-Length: ")[2])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                refers_to = fields["WARC-Refers-To"][1 + len(_ID) : -1] if kind == "revisit" else None
                if kind == "response" and len(payload) == length:
                    if hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"record {record} doesn't have the digest its header gives")
                    payload = b""
                    whole = True
                else:
                    whole = kind == "revisit"
                yield record, kind, refers_to, 1, whole, length, digest, payload

    yield from _batched(rows(), ["id", "type", "refers_to", "chunk", "last", "size", "digest", "payload"], _PART)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record; parts arrive in order, and the digest moves on with each."""

    def rows() -> Iterator[tuple]:
        running = None
        for batch in batches:
            for part in zip(*batch.columns):
                record, kind, refers_to, chunk, last, length, declared = (x.as_py() for x in part[:7])
                if chunk == 1:
                    if running is not None:
                        raise ValueError(f"record {running[0]} lacks its last part")
                    if last:
                        yield record, kind, refers_to, length, declared
                        continue
                    running = [record, kind, length, declared, hashlib.sha1(), 0, 0]
                if running is None or running[0] != record or running[6] + 1 != chunk:
                    raise ValueError(f"record {record} lacks a part before part {chunk}")
                payload = part[7].as_buffer()
                running[4].update(payload)
                running[5] += len(payload)
                running[6] = chunk
                if last:
                    if (running[5], running[4].hexdigest()) != (running[2], running[3]):
                        raise ValueError(f"record {record} doesn't have the payload its header gives")
                    yield record, running[1], None, running[5], running[4].hexdigest()
                    running = None
        if running is not None:
            raise ValueError(f"record {running[0]} lacks its last part")

    yield from _batched(rows(), ["id", "record_type", "refers_to", "payload_bytes", "payload_digest"], _RECORD)


def _batched(rows: Iterator[tuple], names: list[str], schema: str, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to about ``limit`` bytes of payload."""
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    types = [kinds[column.split()[1]] for column in schema.split(", ")]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
