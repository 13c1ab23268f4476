"""Removal of lines that many documents share, such as menus and licence notes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import BLANKS, stored, text_or_empty


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case.

    ``lower`` also changes other letters, so it serves ASCII lines only.
    """
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with every line removed whose key occurs in ``min_documents`` or more.

    Keys shorter than ``min_length`` code points are never dropped. Adds
    ``n_lines`` (before dropping) and ``n_dropped``; columns of these names are
    replaced. Line order and all other columns stay.

    A null or empty text is one empty line and comes back empty. Rows that repeat
    an id and a text count as one document and all keep the same lines; rows
    with a null id are told apart by their text.
    """
    text = text_or_empty(docs[text_column])
    row = F.unhex(F.md5(F.concat_ws("\n", docs[id_column].cast("string"), text)))
    exploded = docs.select(row.alias("row"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    key = line_key(F.col("line"))
    # A line too short to drop gets its document's own key, which no other document shares.
    lines = stored(
        exploded.select("row", "at", F.when(F.length(key) >= min_length, F.unhex(F.md5(key))).otherwise(F.col("row")).alias("key")),
        "lines",
    )
    documents = lines.where("key != row").select("row", "key").distinct().groupBy("key").count()
    shared = stored(documents.where(F.col("count") >= min_documents).select("key", F.lit(True).alias("drop")), "shared-lines")
    line = F.struct("at", F.col("drop").isNotNull().alias("drop"))
    flags = lines.join(shared, "key", "left").groupBy("row").agg(F.sort_array(F.collect_set(line)).alias("lines"))

    packed = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), row.alias("row"))
    joined = packed.join(flags.select("row", F.col("lines.drop").alias("drops")), "row")
    split = F.split(text_or_empty(F.col("doc").getField(text_column)), "\n")
    kept = F.array_join(F.filter(split, lambda _, i: ~F.get(F.col("drops"), i)), "\n")
    results = {
        text_column: kept,
        "n_lines": F.size("drops").cast("long"),
        "n_dropped": F.size(F.filter("drops", lambda dropped: dropped)).cast("long"),
    }
    names = {name.lower(): name for name in results}
    own = [results.pop(names[c.lower()]).alias(c) if c.lower() in names else F.col("doc").getField(c).alias(c) for c in docs.columns]
    return joined.select(*own, *(column.alias(name) for name, column in results.items()))
