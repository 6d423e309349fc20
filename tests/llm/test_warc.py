"""Round trips through archives, with payloads that look like archives themselves."""

import gzip
import hashlib

import pytest

from tabflow.llm.warc import read_archives, write_archives

LOOKALIKE = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 3
PAYLOADS = [None, "", "short", "short", "é" * 700, "é" * 700, "é" * 700, LOOKALIKE, LOOKALIKE * 60, "\r\n\r\n",
            "\r\n\r\nWARC/1.1\r\n", "long " * 100_000, "long " * 100_000, "a" * 999, "a" * 999, "b" * 1000, "b" * 1000]


@pytest.mark.parametrize("chunk", [1 << 20, 7001])
def test_round_trip(spark, tmp_path, chunk):
    pages = spark.createDataFrame(
        [(i, None if i % 5 == 0 else f"http://x.example/{i}?a b\r\nc", p, "y") for i, p in enumerate(PAYLOADS)],
        "page_id long, url string, html string, id string",
    ).repartition(3)
    path = str(tmp_path / "archives")
    write_archives(pages, path, chunk_bytes=chunk)
    got = {int(r.id): r[1:] for r in read_archives(spark, path).collect()}
    assert len(got) == len(PAYLOADS)
    for i, text in enumerate(PAYLOADS):
        payload = (text or "").encode()
        holder = max(j for j, other in enumerate(PAYLOADS) if (other or "") == (text or ""))
        revisit = len(payload) >= 1000 and holder != i
        assert got[i] == ("revisit" if revisit else "response", str(holder) if revisit else None,
                          len(payload), hashlib.sha1(payload).hexdigest())


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(none, str(tmp_path / "archives"))
    assert read_archives(spark, str(tmp_path / "archives")).count() == 0


def test_damaged_archive_is_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "some payload")], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), str(tmp_path / "whole"))
    (file,) = (tmp_path / "whole").glob("part-*")
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.txt").write_bytes(gzip.decompress(file.read_bytes()).replace(b"some", b"same"))  # made up damage
    with pytest.raises(Exception, match="digest"):
        read_archives(spark, str(tmp_path / "damaged")).count()
