"""Token ids as binary shards with Elias-Fano coded document boundaries.

A shard holds the documents of one id range in ascending order:

    magic "EFTOKENS", then nine little-endian unsigned 64-bit integers: documents,
    documents that have an id, token ids, bytes a token id (2 or 4), smallest document
    id, low bits of the boundaries and of the document ids, bytes of the two upper bit
    arrays; then the token ids, the low bits and upper bits of the boundaries, and those
    of the document ids. Documents without an id come last.

Elias-Fano splits each value of a rising sequence into ``low`` lowest bits, stored as
they are, and the rest, stored in unary: value i sets upper bit ``(value >> low) + i``.
The i-th set bit (a select) gives the value back, in about 2 + log2(range / n) bits.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.bpe import COUNTED_BYTES, encoder, read_tokenizer
from millwright.llm.common import text_or_empty
from millwright.session import ensure_folder

MAGIC = b"EFTOKENS"
HEADER_BYTES = len(MAGIC) + 72


class EliasFano:
    """A rising sequence of non-negative integers in near-minimal space.

    Beside the coded bits it keeps one count of set bits for every ``SPAN`` bytes, by
    which a select finds its place.
    """

    SPAN = 512
    #: Values packed at once; a multiple of 8, so that packs end at whole bytes.
    PACK = 1 << 16

    def __init__(self, low: int, lows: bytes, uppers: bytes, size: int):
        self.low, self.size = low, size
        self.lows, self.uppers = np.frombuffer(lows, np.uint8), np.frombuffer(uppers, np.uint8)
        counts = [int(np.bitwise_count(self.uppers[i : i + self.SPAN]).sum()) for i in range(0, len(self.uppers), self.SPAN)]
        #: Set bits before each span.
        self.ranks = np.cumsum([0, *counts])

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
        """(low bits, their bytes, bytes of the upper bits) of rising ``values``."""
        n = len(values)
        if not n:
            return 0, b"", b""
        values = values.astype(np.uint64)
        low = max(0, (int(values[-1]) // n).bit_length() - 1)
        shifts, lows = np.arange(low, dtype=np.uint64), []
        bits = np.zeros((int(values[-1]) >> low) + n, np.uint8)
        for start in range(0, n, EliasFano.PACK):
            part = values[start : start + EliasFano.PACK]
            lows.append(np.packbits((part[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little").tobytes())
            bits[(part >> np.uint64(low)).astype(np.int64) + np.arange(start, start + len(part))] = 1
        return low, b"".join(lows), np.packbits(bits, bitorder="little").tobytes()

    def values(self, start: int, stop: int) -> np.ndarray:
        """Values ``start`` to before ``stop``, by a select of the first and the last one."""
        if not 0 <= start <= stop <= self.size:
            raise IndexError((start, stop))
        if start == stop:
            return np.empty(0, np.int64)
        first, last = np.searchsorted(self.ranks, [start, stop - 1], "right") - 1
        span = self.uppers[first * self.SPAN : (last + 1) * self.SPAN]
        skipped = start - int(self.ranks[first])
        places = np.flatnonzero(np.unpackbits(span, bitorder="little"))[skipped : skipped + stop - start]
        highs = places + 8 * self.SPAN * int(first) - np.arange(start, stop)
        begin, end = start * self.low, stop * self.low
        bits = np.unpackbits(self.lows[begin // 8 : (end + 7) // 8], bitorder="little")[begin % 8 :][: end - begin]
        return (highs << self.low) + bits.reshape(stop - start, self.low) @ (1 << np.arange(self.low, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        return int(self.values(i, i + 1)[0])


class Shard:
    """A shard opened for reading; only the parts asked for are read."""

    def __init__(self, path: str):
        store, place = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(place)
        head = self.file.read_at(HEADER_BYTES, 0)
        if head[: len(MAGIC)] != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        fields = np.frombuffer(head[len(MAGIC) :], "<u8").tolist()
        self.documents, self.known, self.ids, self.width, self.first_id, low, id_low, upper, id_upper = fields
        self.first_id -= 1 << 63  # kept as an unsigned number
        at = HEADER_BYTES + self.ids * self.width
        parts = []
        for size in ((self.documents * low + 7) // 8, upper, (self.known * id_low + 7) // 8, id_upper):
            parts.append(self.file.read_at(size, at))
            at += size
        #: Where each document ends in the id array.
        self.ends = EliasFano(low, parts[0], parts[1], self.documents)
        self.ids_from_first = EliasFano(id_low, parts[2], parts[3], self.known)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the shard."""
        data = self.file.read_at((end - start) * self.width, HEADER_BYTES + start * self.width)
        return np.frombuffer(data, f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of the shard's i-th document."""
        return self.tokens(self.ends[i - 1] if i else 0, self.ends[i])


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    shards: int | None = None,
) -> DataFrame:
    """Encode whole texts into shards under ``folder``, a folder all executors share.

    Documents lie in ascending order of their integer id, each ended by ``end_id``;
    null and empty texts hold that id alone. Rows that repeat an id all stay, in the
    order of their texts. Rows without an id follow all others. ``shards`` defaults to the session's number of shuffle partitions;
    a shard must fit a task's disk, not its memory.

    Returns the written shards: path, first_id, documents, ids. An empty table
    gives none. A task that runs again writes a new file, and only the file of
    the run that succeeded is listed.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    ensure_folder(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_json)
        width = 2 if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        path, out = f"{folder}/{uuid.uuid4().hex}.tokens", None
        for batch in batches:
            if out is None:
                store, place = fs.FileSystem.from_uri(path)
                out = store.open_output_stream(place + ".ids")
            for encoded in own.encode_all(batch.column("text"), COUNTED_BYTES):
                sizes = pc.binary_length(encoded).to_numpy().astype(np.int64) // 4
                ends = np.cumsum(sizes)
                tokens = np.frombuffer(encoded.buffers()[2] or b"", "<u4", int(ends[-1]))
                out.write(np.insert(tokens.astype(f"<u{width}"), ends, end_id).tobytes())
                lengths.append(sizes + 1)
            ids.append(batch.column("id").drop_null().to_numpy())
        if out is None:
            return
        out.close()
        doc_ids, ends = np.concatenate(ids), np.cumsum(np.concatenate(lengths))
        low, lows, uppers = EliasFano.encode(ends)
        first_id = int(doc_ids[0]) if len(doc_ids) else None
        id_low, id_lows, id_uppers = EliasFano.encode((doc_ids - (first_id or 0)).astype(np.uint64))
        fields = [len(ends), len(doc_ids), int(ends[-1]), width, (first_id or 0) + (1 << 63), low, id_low, len(uppers), len(id_uppers)]
        with store.open_output_stream(place) as final, store.open_input_stream(place + ".ids") as array:
            final.write(MAGIC + np.array(fields, "<u8").tobytes())
            while chunk := array.read(1 << 22):
                final.write(chunk)
            for part in (lows, uppers, id_lows, id_uppers):
                final.write(part)
        store.delete_file(place + ".ids")
        yield pa.RecordBatch.from_pydict(
            {"path": [path], "first_id": pa.array([first_id], pa.int64()), "documents": [len(ends)], "ids": [int(ends[-1])]}
        )

    rows = docs.select(docs[id_column].cast("long").alias("id"), text_or_empty(docs[text_column]).alias("text"))
    # Rows without an id are told apart by their texts, so that many of them spread over shards.
    order = [F.col("id").isNull(), "id", F.when(F.col("id").isNull(), F.xxhash64("text"))]
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(count, *order).sortWithinPartitions(*order, "text")
    return ordered.mapInArrow(write, "path string, first_id long, documents long, ids long")


def read_tokens(spark: SparkSession, shards: DataFrame) -> DataFrame:
    """Every document of the written shards: doc_id (null if it has none), start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is over the
    document's ids as little-endian unsigned 32-bit integers. ``shards`` is what
    ``write_tokens`` returned, stored; it has one row per file.
    """
    listed = shards.orderBy(F.col("first_id").asc_nulls_last(), "path").collect()
    if not listed:
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    before = np.concatenate(([0], np.cumsum([s.ids for s in listed])))[:-1].tolist()
    places = [(s.path, b) for s, b in zip(listed, before, strict=True)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                yield from read_shard(place["path"], place["before"])

    files = spark.createDataFrame(places, "path string, before long").repartition(len(places))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_shard(path: str, before: int, at_once: int = 1 << 22, run: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """The documents of one shard, up to ``run`` documents or about ``at_once`` ids in memory at a time."""
    shard, i, start = Shard(path), 0, 0
    while i < shard.documents:
        ends = shard.ends.values(i, min(i + run, shard.documents))
        ends = ends[: max(1, int(np.searchsorted(ends, start + at_once, "right")))]
        j, starts = i + len(ends), np.append(start, ends[:-1])
        ids = shard.tokens(start, int(ends[-1])).astype("<u4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts - start, ends - start, strict=True)]
        doc_ids = shard.ids_from_first.values(min(i, shard.known), min(j, shard.known)) + shard.first_id
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array([*doc_ids.tolist(), *[None] * (len(ends) - len(doc_ids))], pa.int64()),
                "start": before + starts,
                "n_tokens": ends - starts,
                "ids_crc32": np.array(sums, np.int64),
            }
        )
        i, start = j, int(ends[-1])
