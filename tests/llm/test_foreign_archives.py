"""Archives of other writers. All records here are made up for the tests."""

import base64
import gzip
import hashlib

from millwright.llm import warc
from millwright.llm.common import stored
from millwright.session import ensure_folder, fresh_folder


def member(block: bytes, *lines: str) -> bytes:
    head = "\r\n".join(["WARC/1.0", *lines, f"content-length:{len(block)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_records_of_any_type_and_id(spark):
    page = b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n<p>\r\n\r\nsea</p>"
    members = [
        member(b"software: made up\r\n", "WARC-Type: warcinfo", "WARC-Record-ID: <urn:uuid:1>", "Content-Type: application/warc-fields"),
        member(b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "WARC-Type: request", "WARC-Record-ID:<urn:uuid:2>", "Content-Type: application/http; msgtype=request"),
        member(page, "warc-type:response", "Warc-Record-Id:   <urn:uuid:3>", "WARC-Target-URI: http://a.example/", "Content-Type: application/http;", "\tmsgtype=response"),
        member(b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:4>", "WARC-Refers-To: <urn:uuid:3>", "Content-Type: application/http", "WARC-Payload-Digest: sha1:ABC"),
        member(b"", "WARC-Type: metadata"),
    ]
    folder = fresh_folder(spark, "foreign")
    ensure_folder(spark, folder)
    with open(f"{folder}/a.warc.gz", "wb") as out:
        out.write(b"".join(members))
    files = spark.createDataFrame([(f"{folder}/a.warc.gz", sum(map(len, members)))], "file string, bytes long")
    rows = sorted(warc.read_archives(spark, files, split_bytes=100).collect(), key=lambda r: r.position)
    assert [r.record_type for r in rows] == ["warcinfo", "request", "response", "revisit", "metadata"]
    assert [r.record_id for r in rows] == ["urn:uuid:1", "urn:uuid:2", "urn:uuid:3", "urn:uuid:4", None]
    assert {r.page_id for r in rows} == {r.refers_to for r in rows} == {None}
    payload = b"<p>\r\n\r\nsea</p>"
    assert rows[2].payload == payload and rows[2].url == "http://a.example/"
    assert rows[2].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert (rows[3].refers_to_id, rows[3].payload, rows[3].payload_bytes, rows[3].payload_digest) == ("urn:uuid:3", None, None, "ABC")
    assert rows[0].payload == b"software: made up\r\n" and rows[4].payload == b""


def test_each_range_has_a_task(spark):
    pages = spark.createDataFrame([(i, None, str(i) * 3_000) for i in range(40)], "page_id long, url string, html string").coalesce(1)
    files = stored(warc.write_archives(pages, fresh_folder(spark, "archives")), "archive-list")
    size = files.first().bytes
    records = warc.read_archives(spark, files, split_bytes=size // 20 + 1)
    records.collect()
    assert records.rdd.getNumPartitions() == 20 and records.count() == 40


def test_no_pages_and_repeated_or_missing_ids(spark):
    schema = "page_id long, url string, html string, digest string, first_id int"
    rows = [(1, "u", "x", "own", 9), (1, "u", "x", "own", 9), (None, None, "x", "own", 9), (None, None, "alone", None, None), (-2, None, None, None, 0)]
    files = stored(warc.write_archives(spark.createDataFrame(rows, schema), fresh_folder(spark, "archives")), "archive-list")
    found = sorted(((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, files).collect()), key=str)
    assert found == sorted([(1, "response", None), (1, "response", None), (None, "revisit", 1), (None, "response", None), (-2, "response", None)], key=str)
    none = stored(warc.write_archives(spark.createDataFrame([], schema), fresh_folder(spark, "archives")), "archive-list")
    assert warc.read_archives(spark, none).isEmpty()
