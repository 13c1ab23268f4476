"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.session import fresh_folder

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


#: Bytes of text that a worker handles together before it passes the results on.
TEXT_BYTES = 2_000_000
#: What this worker process keeps for its next tasks; see ``kept_for_tasks``.
KEPT: dict[Hashable, Any] = {}


def kept_for_tasks(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept by the worker process for later tasks with the same ``key``.

    Spark uses worker processes again for other jobs. Only the latest thing is kept,
    so that a process never holds the memory of several jobs.
    """
    if key not in KEPT:
        KEPT.clear()
        pa.default_memory_pool().release_unused()
        KEPT[key] = make()
    return KEPT[key]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts the lineage, so a lost executor costs a re-read, not a recomputation,
    and lets later joins shuffle both sides, which is what adaptive execution
    needs to split a hot key.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``stored`` wrote, once nothing reads it any more."""
    spark = table.sparkSession
    for file in table.inputFiles()[:1]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file).getParent()
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def portions(texts: pa.Array, size: int = TEXT_BYTES) -> Iterator[pa.Array]:
    """Neighbouring texts of about ``size`` bytes together."""
    portion = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    edges = [*np.flatnonzero(np.diff(portion, prepend=-1)).tolist(), len(texts)]
    for start, end in pairwise(edges):
        yield texts.slice(start, end - start)


def text_or_empty(text: str | Column) -> Column:
    """The text, with null read as an empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def with_results(docs: DataFrame, results: dict[str, Column]) -> DataFrame:
    """``docs`` plus result columns; a column of the same name is replaced."""
    taken = {name.lower() for name in results}
    own = [docs[f"`{c}`"] for c in docs.columns if c.lower() not in taken]
    return docs.select(*own, *(column.alias(name) for name, column in results.items()))


def sampled(df: DataFrame, key: Column, most: int) -> DataFrame:
    """All rows of ``df``, or about ``most`` of them, chosen by a hash of ``key``."""
    rows = df.count()
    steps = 1 << 20
    return df if rows <= most else df.where(F.pmod(F.xxhash64(key), F.lit(steps)) < most * steps // rows)


def free_name(name: str, taken: list[str]) -> str:
    """``name``, lengthened until none of the ``taken`` columns has it."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """The documents of ``labels`` (doc_id, ``label``) as (doc_id, text, ``label``), about ``most`` of each label.

    The ids are chosen before any text is read. They are few, so they go to every
    task, and no text is shuffled. Null labels and labels of missing documents are left out.
    """
    known = labels.select("doc_id", label).where(F.col(label).isNotNull())
    steps = 1 << 20
    rates = {r[label]: most * steps // r["count"] for r in known.groupBy(label).count().collect()}
    if not rates:
        return docs.select("doc_id", "text").join(known, "doc_id").limit(0)
    share = F.create_map(*(F.lit(x) for pair in rates.items() for x in pair))[F.col(label)]
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
