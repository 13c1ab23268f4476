"""Vectors compressed to one small code for each of their parts (product quantisation).

Vectors are cut into equal parts, and each part position has a codebook of typical parts.
Lloyd's rounds fit the codebooks: assign every part to its nearest entry, then move each
entry to the mean of its parts. Most entries stop moving early. A part whose own entry
stayed where it was keeps its exact distance, and only an entry that moved can now be
nearer; only the other parts are compared with the whole codebook.

All arithmetic is on integers, so results don't depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import discard, free_name, stored

#: Larger components count as this, so that sums of squares fit 64 bits.
LARGEST = 8192.0
#: Rows compared in one go.
ROWS = 4096


@dataclass
class Codebooks:
    """``entries`` by part, entry and place, and which of them the last round ``moved``."""

    entries: np.ndarray
    moved: np.ndarray

    def digest_text(self) -> str:
        """All components by part, entry and place, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of (rows, places) to (entries, places)."""
    return np.stack([((parts - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def assign(points: np.ndarray, books: Codebooks, codes: np.ndarray | None, errors: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every part of ``points`` (rows, parts, places).

    ``codes`` and ``errors`` are those of the round before, if there was one. Of
    equally near entries the first is taken.
    """
    rows, count, _ = points.shape
    fresh = codes is None
    codes = np.zeros((rows, count), np.uint8) if fresh else codes.copy()
    errors = np.zeros((rows, count), np.int64) if fresh else errors.copy()
    for p in range(count):
        moved = np.flatnonzero(books.moved[p])
        rescan = np.ones(rows, bool) if fresh else books.moved[p][codes[:, p]]
        if rescan.any():
            found = distances(points[rescan, p], books.entries[p])
            codes[rescan, p], errors[rescan, p] = found.argmin(axis=1), found.min(axis=1)
        if len(moved) and not rescan.all():
            stay = np.flatnonzero(~rescan)
            found = distances(points[stay, p], books.entries[p][moved])
            entry, error = moved[found.argmin(axis=1)], found.min(axis=1)
            nearer = (error < errors[stay, p]) | (error == errors[stay, p]) & (entry < codes[stay, p])
            codes[stay[nearer], p], errors[stay[nearer], p] = entry[nearer], error[nearer]
    return codes, errors


def blocks(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    """A binary column's values as one array, a row each."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def binary(values: np.ndarray) -> pa.Array:
    """The reverse of ``blocks``."""
    data, size = np.ascontiguousarray(values).tobytes(), values[:1].nbytes
    return pa.array([data[i * size : (i + 1) * size] for i in range(len(values))], pa.binary())


def as_integers(vectors: DataFrame, id_column: str, vector_column: str, scale: float) -> DataFrame:
    """Rows whose vector has finite components only as (doc, id, points), with floor(scale x) as components."""
    vector = vectors[vector_column].cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    kept = vectors.select(F.struct(*(vectors[f"`{c}`"] for c in vectors.columns)).alias("doc"), vectors[id_column].alias("id"), vector.alias("vector")).where(whole)
    bounded = lambda x: F.floor(F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)) * scale)
    return kept.select("doc", "id", F.transform("vector", bounded).alias("points"))


def encode_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: float = 4096.0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, Codebooks]:
    """The rows of ``vectors`` plus ``codes`` (binary, a byte a part) and ``error``, and the codebooks.

    Components become floor(scale x). The codebooks start as the parts of the vectors
    with the smallest ids; ``error`` is the squared distance to the final entries, summed
    over parts. Rows are left out if the vector is null, empty, holds null or non-finite
    components, or differs in length from that of the smallest id. Rows with equal
    vectors get equal codes. The length must be a multiple of ``parts``, and ``entries``
    at most 256. An empty table gives no rows and empty codebooks. Columns named like
    the results are replaced.
    """
    whole = as_integers(vectors, id_column, vector_column, scale)
    first = whole.orderBy("id", "points").select("points").limit(entries).collect()
    length = len(first[0].points) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width = length // parts
    start = np.array([r.points for r in first if len(r.points) == length], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    books = Codebooks(start, np.ones(start.shape[:2], bool))
    context = SparkContext.getOrCreate()
    schema = whole.select("doc").schema.add("points", "binary").add("codes", "binary").add("errors", "binary")

    def assigned(table: DataFrame, books: Codebooks) -> DataFrame:
        sent, again = context.broadcast(books), "codes" in table.columns

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    some = batch.slice(at, ROWS)
                    points = blocks(some.column("points"), "<i8", parts, width)
                    before = (blocks(some.column("codes"), "u1", parts), blocks(some.column("errors"), "<i8", parts)) if again else (None, None)
                    codes, errors = assign(points, sent.value, *before)
                    yield pa.RecordBatch.from_arrays([some.column("doc"), some.column("points"), binary(codes), binary(errors)], names=["doc", "points", "codes", "errors"])

        return stored(table.mapInArrow(step, schema), "vector-codes")

    def means(table: DataFrame, books: Codebooks) -> Codebooks:
        count = books.entries.shape[1]

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((parts, count, width + 1), np.int64)
            for batch in batches:
                points, codes = blocks(batch.column("points"), "<i8", parts, width), blocks(batch.column("codes"), "u1", parts)
                for p in range(parts):
                    np.add.at(totals[p, :, :width], codes[:, p], points[:, p])
                    totals[p, :, width] += np.bincount(codes[:, p], minlength=count)
            yield pa.RecordBatch.from_pydict({"place": np.arange(totals.size), "total": totals.ravel()})

        found = table.select("points", "codes").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        totals = np.zeros(parts * count * (width + 1), np.int64)
        totals[found["place"].to_numpy()] = found["total"].to_numpy()
        totals = totals.reshape(parts, count, width + 1)
        used = totals[:, :, width:]
        new = np.where(used > 0, totals[:, :, :width] // np.maximum(used, 1), books.entries)
        return Codebooks(new, (new != books.entries).any(axis=2))

    @F.arrow_udf("binary")
    def packed(points: pa.Array) -> pa.Array:
        return binary(points.flatten().to_numpy(zero_copy_only=False).astype("<i8").reshape(len(points), length))

    table = whole.where(F.size("points") == length).select("doc", packed("points").alias("points"))
    if first:
        for _ in range(rounds):
            found = assigned(table, books)
            books = means(found, books)
            if "codes" in table.columns:
                discard(table)
            table = found
        found = assigned(table, books)
        if "codes" in table.columns:
            discard(table)
    else:
        found = table.select("doc", "points", F.lit(b"").alias("codes"), F.lit(b"").alias("errors"))

    @F.arrow_udf("long")
    def total(errors: pa.Array) -> pa.Array:
        return pa.array(blocks(errors, "<i8", parts).sum(axis=1))

    own = [F.col("doc")[c].alias(c) for c in vectors.columns if c.lower() not in ("codes", "error")]
    return found.select(*own, "codes", total("errors").alias("error")), books


def with_group_errors(coded: DataFrame, group_column: str) -> DataFrame:
    """``coded`` plus ``group_error``, the error summed over rows with equal groups, nulls together."""
    group, total = free_name("grouped", coded.columns), "group_error"
    sums = coded.groupBy(F.col(group_column).alias(group)).agg(F.sum("error").alias(total))
    return coded.drop(total).join(sums, coded[group_column].eqNullSafe(sums[group]), "left").drop(group)
