"""Documents packed into training sequences of one length with little padding.

Documents are cut into pieces of at most a sequence, and the pieces' lengths counted.
That histogram has as many bars as a sequence has places, however many documents there
are, so the driver packs lengths instead of documents: longest first, each into the open
packs that hold the least so far. What comes out are patterns, such as 9,000 packs of
lengths 3000, 900 and 196. Pieces find their pack by their rank among those of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.bpe import encoder, read_tokenizer
from millwright.llm.common import stored, text_or_empty

PIECES = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, token_ids binary, block int, place long"
#: Token ids that a task holds before it passes them on.
HELD_BYTES = 8_000_000


@dataclass
class Pattern:
    """``packs`` packs that each hold the ``lengths``, longest first, with their numbers."""

    packs: int
    lengths: dict[int, int] = field(default_factory=dict)

    def with_one_more(self, packs: int, length: int, copies: int = 1) -> Pattern:
        return Pattern(packs, self.lengths | {length: self.lengths.get(length, 0) + copies})


def pack_histogram(counts: dict[int, int], size: int) -> list[Pattern]:
    """Patterns that hold ``counts`` pieces of each length in packs of ``size`` places.

    A length splits at most one pattern each time it is placed, so the patterns stay few.
    """
    open_packs: dict[int, list[Pattern]] = defaultdict(list)  # by free places
    for length in sorted(counts, reverse=True):
        left = counts[length]
        free = size
        while left and free >= length:
            if not open_packs.get(free):
                free -= 1
                continue
            pattern = open_packs[free].pop()
            used = min(left, pattern.packs)
            if used < pattern.packs:
                open_packs[free].append(Pattern(pattern.packs - used, pattern.lengths))
            open_packs[free - length].append(pattern.with_one_more(used, length))
            left -= used
        each = size // length
        if left >= each:
            open_packs[size - each * length].append(Pattern(left // each, {length: each}))
        if left % each:
            open_packs[size - left % each * length].append(Pattern(1, {length: left % each}))
    return [pattern for patterns in open_packs.values() for pattern in patterns]


def slots(patterns: list[Pattern]) -> np.ndarray:
    """Where the pieces of each length go, as rows of (length, first rank, pieces a pack,
    first sequence, first offset), in order of length and rank."""
    rows, ranks, sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.lengths.items():
            rows.append((length, ranks[length], copies, sequence, offset))
            ranks[length] += copies * pattern.packs
            offset += length * copies
        sequence += pattern.packs
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer_path: str, size: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """The documents' pieces with their token ids, numbered by length within each task."""
    tokenizer_json = read_tokenizer(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        block, met = TaskContext.get().partitionId(), Counter()
        rows, held = [], 0
        for batch in batches:
            encoded = (ids.as_py() for part in own.encode_all(batch.column("text")) for ids in part)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids += end
                for start in range(0, len(ids), 4 * size):
                    piece = ids[start : start + 4 * size]
                    length = len(piece) // 4
                    rows.append((doc_id, start // 4, length, zlib.crc32(piece), len(ids) // 4, piece, block, met[length]))
                    met[length] += 1
                held += len(ids)
                if held > HELD_BYTES:
                    yield piece_batch(rows)
                    rows, held = [], 0
        if rows:
            yield piece_batch(rows)

    return docs.select(docs[id_column].cast("long").alias("doc_id"), text_or_empty(docs[text_column]).alias("text")).mapInArrow(cut, PIECES)


def piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECES.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``size`` tokens.

    A document's tokens are those of its whole text and ``end_id``; null and empty texts
    have that id alone. Documents of more than ``size`` tokens are cut. Returns doc_id,
    start (the document's tokens before the piece), length, ids_crc32, doc_tokens,
    token_ids (four bytes each), sequence_id and offset (the sequence's tokens before the
    piece, without gaps). Repeated rows are packed each, null ids too. An empty table
    gives no pieces.
    """
    pieces = stored(cut_documents(docs, tokenizer_path, size, end_id, id_column, text_column), "pieces")
    blocks = stored(pieces.groupBy("length", "block").agg(F.count("*").alias("pieces")), "piece-lengths")
    counts = {r.length: r.pieces for r in blocks.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    table = SparkContext.getOrCreate().broadcast(slots(pack_histogram(counts, size)))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("length", "block", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False).astype(np.int64), ranks.to_numpy(zero_copy_only=False)
        known = table.value
        # Ranks of one length stay below 2^48, so one number orders lengths and ranks.
        found = known[np.searchsorted((known[:, 0] << 48) + known[:, 1], (length << 48) + rank, "right") - 1]
        pack, copy = np.divmod(rank - found[:, 1], found[:, 2])
        return pa.StructArray.from_arrays([pa.array(found[:, 3] + pack), pa.array(found[:, 4] + copy * length)], ["sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "block"]).withColumn("at", placed("length", F.col("before") + F.col("place")))
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "token_ids", "at.sequence_id", "at.offset")


def sequences(pieces: DataFrame, size: int = 4096, pad_id: int = 0) -> DataFrame:
    """The packed sequences as (sequence_id, tokens, token_ids), padded with ``pad_id`` to
    ``size`` unless their number of tokens is a power of two."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), parts.alias("parts"))
    # Joining binary values keeps their bytes, which array functions for text would not.
    ids = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["token_ids"]))
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), (size - F.col("tokens")).cast("int")))
    full = F.when(F.bit_count("tokens") == 1, ids).otherwise(F.concat(ids, padding))
    return joined.select("sequence_id", "tokens", full.alias("token_ids"))
