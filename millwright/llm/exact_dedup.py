"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of documents
is reduced to one row per digest, the digests that the index lacks are found by a
sort-merge anti-join that leaves the index where it lies, and those are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.common import stored, text_or_empty

RESULTS = ("keep_id", "group_size", "kept", "text_sha256")


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the text with every run of ASCII white space as one blank."""
    return F.unhex(F.sha2(F.regexp_replace(text_or_empty(text), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """The digests seen so far, kept under ``path`` for this and later sessions.

    ``buckets`` is fixed when the index is created: take enough for one bucket of
    the full index to fit a task.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, entries: DataFrame) -> None:
        """Append the entries whose digest the index does not hold yet.

        ``entries`` has one row per digest: (digest, keep_id).
        """
        known = self.rows().select("digest")
        new = entries.hint("merge").join(known, "digest", "left_anti")
        new = stored(new.select("digest", "keep_id"), "new-digests")  # the index is read before it is written
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def mark_copies(
    docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text", carry: bool = False
) -> DataFrame:
    """Say for every document which document of equal text stays.

    Returns the id column (with ``carry`` every column of ``docs``; those named
    like a result are replaced) and

    - ``keep_id``: the document that stays: the one already in the index, else
      the smallest id of the batch;
    - ``group_size``: how many documents of the batch have this text;
    - ``kept``: whether this row stays;
    - ``text_sha256``: the digest in lower-case hex.

    Null texts count as empty. Null ids come after all others. Of rows that
    repeat an id and a text, exactly one is kept. An empty batch gives no rows.
    """
    columns = [c for c in docs.columns if c.lower() not in RESULTS] if carry else [id_column]
    rows = stored(
        docs.select(
            F.struct(*(docs[f"`{c}`"] for c in columns)).alias("doc"),
            docs[id_column].alias("id"),
            text_digest(docs[text_column]).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    groups = stored(
        rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")), "digest-groups"
    )
    earlier = stored(
        groups.select("digest").hint("merge").join(index.rows(), "digest").select("digest", F.lit(True).alias("old")),
        "known-digests",
    )
    index.add(groups.select("digest", F.col("first.id").alias("keep_id")))
    entries = stored(
        groups.join(earlier, "digest", "left").hint("merge").join(index.rows(), "digest"), "digest-entries"
    )
    return rows.join(entries, "digest").select(
        "doc.*",
        "keep_id",
        "group_size",
        (F.col("old").isNull() & (F.col("row") == F.col("first.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
