"""Web pages as WARC archives, and a reader that splits the archives by byte range.

Every record is a gzip member of its own. A reading task gets a range of a file, looks
for the gzip magic in it, takes a place for a record if the bytes there unpack to a WARC
header, and reads the records that start inside its range to their ends.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.common import stored, text_or_empty
from millwright.session import ensure_folder

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
#: Bytes read at once while looking for members or unpacking one.
CHUNK = 1 << 20
#: Unpacked bytes that a header needs at most to be recognised.
PROBE = 64
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, record_id string, refers_to_id string, "
    "file string, position long"
)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: dict, date: str) -> bytes:
    """One page as a gzip member; a revisit holds the HTTP header only."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    name = "" if page["page_id"] is None else str(page["page_id"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = " ".join((page["url"] or "").split())
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{PAGE_URN}{page['refers_to']}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v).encode()
    packer = zlib.compressobj(wbits=31)
    return packer.compress(VERSION + head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of (page_id, url, html) under ``folder``.

    All executors must share the folder. The payload is the html in UTF-8, null
    as empty. Of rows with equal payloads of ``min_revisit_bytes`` or more, the
    one with the smallest page id is a response and the others are revisits that
    refer to it; shorter payloads are all responses. Rows that repeat the
    smallest id are responses too, and so are all rows of a payload without any
    id; other rows without an id are revisits. Other columns are ignored.

    Returns the files written: file, bytes, records. A task that runs again
    writes a new file, and only that of the run that succeeded is listed.
    """
    spark = pages.sparkSession
    ensure_folder(spark, folder)
    html = text_or_empty(pages["html"])
    rows = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html)).alias("digest"))
    repeated = stored(
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first_id"),
        "repeated-payloads",
    )
    refers_to = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    placed = rows.join(repeated, "digest", "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("payload"), refers_to.alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, out, written, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            if out is None:
                store, place = fs.FileSystem.from_uri(file)
                out = store.open_output_stream(place, compression=None)
            for page in batch.to_pylist():
                member = record(page, date)
                out.write(member)
                written, count = written + len(member), count + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [file], "bytes": [written], "records": [count]})

    return placed.mapInArrow(write, "file string, bytes long, records long")


class Archive:
    """A file opened for reading members at any place."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        self.size = self.file.size()

    def candidates(self, start: int, end: int) -> Iterator[int]:
        """Places from ``start`` to before ``end`` where the gzip magic stands."""
        at = start
        while at < end:
            data = self.file.read_at(min(CHUNK, end - at) + len(GZIP_MAGIC) - 1, at)
            found = data.find(GZIP_MAGIC)
            while found >= 0:
                yield at + found
                found = data.find(GZIP_MAGIC, found + 1)
            at += CHUNK

    def is_record(self, at: int) -> bool:
        """Whether a gzip member with a WARC header starts here."""
        try:
            return zlib.decompressobj(wbits=31).decompress(self.file.read_at(4096, at), PROBE).startswith(b"WARC/")
        except zlib.error:
            return False

    def member(self, at: int) -> tuple[bytes, int]:
        """The unpacked member that starts here, and the place behind it."""
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            data = self.file.read_at(CHUNK if parts else 1 << 14, at)
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(unpack.decompress(data))
            at += len(data)
        return b"".join(parts), at - len(unpack.unused_data)


def header_fields(lines: bytes) -> dict[str, str]:
    """Header lines as a dict with names in lower case; indented lines continue the one before."""
    fields, name = {}, None
    for line in lines.decode("utf-8", "replace").split("\n"):
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def page_number(uri: str | None) -> int | None:
    """The page id in a record id that ``record`` wrote; other writers' ids have none."""
    number = (uri or "").removeprefix(PAGE_URN)
    return int(number) if uri != number and number.removeprefix("-").isdecimal() else None


def parse(data: bytes) -> dict:
    """The fields of one record of any type and writer.

    The payload of an HTTP message is what follows its header, as it was transferred;
    of other records it is the whole block.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = header_fields(head.partition(b"\n")[2])
    payload, http = rest[: int(fields.get("content-length", len(rest)))], {}
    if fields.get("content-type", "").lower().startswith("application/http"):
        message, _, payload = payload.partition(b"\r\n\r\n")
        http = header_fields(message.partition(b"\n")[2])
    revisit = fields.get("warc-type") == "revisit"
    length = http.get("content-length", "")
    digest = fields.get("warc-payload-digest")
    if digest is None and not revisit:
        digest = payload_digest(payload)
    record_id, refers_to = (fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to"))
    return {
        "page_id": page_number(record_id),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": page_number(refers_to),
        "payload_bytes": len(payload) if not revisit else int(length) if length.isdecimal() else None,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload": None if revisit else payload,
        "record_id": record_id,
        "refers_to_id": refers_to,
    }


def read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """The records of a file that start from ``start`` to before ``end``."""
    archive, behind = Archive(path), start
    for at in archive.candidates(start, end):
        if at >= behind and archive.is_record(at):
            data, behind = archive.member(at)
            yield parse(data) | {"file": path, "position": at}


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = 16 << 20, payloads: bool = True) -> DataFrame:
    """Every record of ``files`` (file, bytes), read in ranges of ``split_bytes``, a task each.

    The archives may come from any writer that packs each record as a gzip member.
    ``record_id`` and ``refers_to_id`` are ids as written; ``page_id`` and ``refers_to``
    are the page ids in them, null for other writers' records. ``payload_bytes`` and
    ``payload_digest`` are those of the full payload, also for revisits, whose
    ``payload`` is null, as far as their headers state them. Without ``payloads`` that
    column is null everywhere. No files give no rows.
    """
    begins = F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes)))
    ranges = files.where("bytes > 0").select("file", begins.alias("start"))
    # From one partition the ranges are dealt evenly. The number keeps them from being merged again.
    splits = ranges.coalesce(1).repartition(max(ranges.count(), 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                rows, held = [], 0
                for row in read_range(split["file"], split["start"], split["start"] + split_bytes):
                    held += len(row["payload"] or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if held > 16 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in RECORD_SCHEMA.split(", "))])
    return splits.mapInArrow(read, RECORD_SCHEMA)
