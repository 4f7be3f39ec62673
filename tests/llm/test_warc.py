"""WARC archives: exact round trips of small pages made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest

from audiora.llm import warc

PAGES = [
    (1, "http://a.example/", "<p>one</p>"),
    (2, "http://b.example/ü?x=1\n2", "<p>one</p>"),
    (3, None, "two\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"),
    (4, "", None),
    (9, "x", ""),
    (7, "x", "<p>one</p>"),
    (8, "long", "é" * 3_000_000),
    (None, "y", "<p>one</p>"),
]


def expected(pages):
    last = {}
    for page, _, html in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page is None else page)
    rows = []
    for page, _, html in pages:
        data = (html or "").encode()
        refers = last[html or ""] if page is not None and page != last[html or ""] else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        rows.append((page, "response" if refers is None else "revisit", refers, digest, len(data), None if refers else data))
    return sorted(rows, key=str)


def test_pages_come_back_from_their_archives(spark):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, refers_to int").repartition(3)
    streams = warc.write_archives(warc.with_revisits(pages, "page_id", "html"), "page_id", "url", "html")
    archives = warc.normalise_archives(streams)
    rows = warc.read_records(archives).collect()
    columns = ("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
    assert sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in (r[c] for c in columns)) for r in rows), key=str) == expected(PAGES)
    assert [r["payload_bytes"] for r in warc.read_records(archives, [8]).collect()] == [6_000_000]
    # Every member of a new archive is a whole record, and the old archive is a single stream of the same bytes.
    for old in streams.collect():
        data = gzip.decompress(open(old["archive"], "rb").read())
        assert len(list(warc.split_records(iter([data])))) == old["records"]
    for new in archives.collect():
        data = open(new["archive"], "rb").read()
        places = [line.split()[1:] for line in open(new["archive"] + ".index")]
        assert sum(int(n) for _, n in places) == len(data)
        assert all(gzip.decompress(data[int(a) : int(a) + int(n)]).startswith(b"WARC/1.1\r\n") for a, n in places)


def test_short_payloads_are_not_compared_on_request(spark):
    pages = spark.createDataFrame(PAGES[:5], "page_id long, url string, html string")
    rows = warc.with_revisits(pages, "page_id", "html", min_bytes=5).collect()
    assert {r["page_id"]: r["refers_to"] for r in rows} == {1: 2, 2: None, 3: None, 4: None, 9: None}


def test_no_pages_give_no_archives(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc.write_archives(warc.with_revisits(pages, "page_id", "html"), "page_id", "url", "html")
    assert warc.read_records(warc.normalise_archives(archives)).count() == 0


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_streams_of_one_or_many_members_are_split_alike(chunk):
    page = {"record_id": 5, "uri": None, "payload": "abc\r\n\r\n", "refers_to": None}
    record = warc.build_record(page, "2026-01-01T00:00:00Z")
    for data in (gzip.compress(record * 3), gzip.compress(record) * 3):
        assert list(warc.split_records(warc.inflated(io.BytesIO(data), chunk))) == [record] * 3
    with pytest.raises(ValueError):
        list(warc.split_records(iter([record[:-9]])))
