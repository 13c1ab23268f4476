"""Phrases whose words occur together more often than chance, mined by sampling.

A sample of the documents proposes the frequent phrases. A full pass then counts these
exactly, and with them their negative border: every other phrase whose shorter parts are
all proposed. If a border phrase turns out to be frequent, the sample has missed it, and
a further pass counts the longer phrases that it makes possible, until none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.common import stored, text_or_empty

#: Bits of the table that says which phrases are proposed. Its size is fixed: when it
#: fills up, more phrases seem proposed and are counted, and the result stays the same.
TABLE_BITS = 1 << 26
#: Words that a task counts before it passes counts on.
SLICE_WORDS = 500_000
#: Stands for the end of a piece; no UTF-8 text holds this byte.
END = b"\xff"
SEPARATORS = b".,;:!?\n\x0b\x0c\r"
SPELLING = bytes.maketrans(bytes(range(65, 91)) + b"\t" + SEPARATORS, bytes(range(97, 123)) + b" " + END * len(SEPARATORS))
COUNTS = "lang string, phrase string, size int, f long"
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Iterable[bytes], lang: str) -> np.ndarray:
    """Hashes of words, different for each language."""
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words], np.uint64)


def longer_hash(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of all but the last word and of the last word."""
    mixed = (first ^ (first >> np.uint64(31))) * MIX + last
    return mixed ^ (mixed >> np.uint64(29))


@dataclass
class Proposed:
    """Phrases held as bits; may also answer yes for others, never no for its own."""

    bits: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        places = hashes % np.uint64(TABLE_BITS)
        return (self.bits[(places >> np.uint64(3)).astype(np.int64)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def proposed(phrases: DataFrame) -> Proposed:
    """The table of ``phrases`` (lang, phrase): its set bytes are gathered, however many phrases there are."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist(), strict=True):
                words = word_hashes(phrase.encode().split(b" "), lang)
                own = words[:1]
                for i in range(1, len(words)):
                    own = longer_hash(own, words[i : i + 1])
                found.append(int(own[0]) % TABLE_BITS)
            spots = np.array(found, np.int64)
            yield pa.RecordBatch.from_pydict({"byte": spots >> 3, "mask": 1 << (spots & 7)})

    found = phrases.select("lang", "phrase").mapInArrow(places, "byte long, mask long").groupBy("byte").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(TABLE_BITS // 8, np.uint8)
    bits[found["byte"].to_numpy()] = found["mask"].to_numpy()
    return Proposed(bits)


def count_slice(texts: list[bytes], lang: str, most: int, now: Proposed | None, before: Proposed | None) -> Iterator[tuple[list | pa.Array, int, np.ndarray]]:
    """(phrases, their size, counts) of a few texts of one language.

    A phrase is counted if both its longest shorter parts are proposed ``now``, unless
    they already were ``before``. Without ``now`` all phrases count.
    """
    words = (b" " + END + b" ").join(t.translate(SPELLING).replace(END, b" " + END + b" ") for t in texts).split()
    known = {word: i for i, word in enumerate(dict.fromkeys([END, *words]))}
    at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    spelt = pa.array(list(known)[1:], pa.binary()).cast(pa.string())
    spelt = pa.concat_arrays([pa.array([""]), spelt])
    hashes = word_hashes(known, lang)
    if before is None:
        counts = np.bincount(at, minlength=len(known))
        yield pa.array([""]), 0, np.array([len(at) - counts[0]])
        yield spelt[1:], 1, counts[1:]
    # Of the phrases that start at each word: where they are whole, their hashes, and
    # whether all their parts up to this size are proposed now, and were before.
    inside = at != 0
    own = hashes[at]
    phrase = own
    for size in range(2, most + 1):
        if len(at) < size:
            return
        test = lambda table: table.has(phrase) if table is not None else None
        in_now, in_before = test(now), test(before)
        inside = inside[:-1] & inside[1:]
        chosen = inside if in_now is None else inside & in_now[:-1] & in_now[1:]
        if in_before is not None:
            chosen = chosen & ~(in_before[:-1] & in_before[1:])
        phrase = longer_hash(phrase[:-1], own[size - 1 :])
        starts = np.flatnonzero(chosen)
        # One number for all words of a phrase; if it grew too large, its rank takes its place.
        keys, largest = at[starts], len(known)
        for i in range(1, size):
            if largest * len(known) >= 1 << 62:
                _, keys = np.unique(keys, return_inverse=True)
                largest = len(keys)
            keys, largest = keys * len(known) + at[starts + i], largest * len(known)
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        spots = starts[first]
        yield pc.binary_join_element_wise(*(spelt.take(pa.array(at[spots + i])) for i in range(size)), " "), size, counts


def count_phrases(docs: DataFrame, most: int, now: Proposed | None = None, before: Proposed | None = None) -> DataFrame:
    """Exact counts of the phrases that ``count_slice`` chooses in ``docs`` (lang, text).

    The row of size 0 holds the number of all words of its language.
    """
    sent_now, sent_before = (SparkContext.getOrCreate().broadcast(table) for table in (now, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}

        def counted(lang: str) -> Iterator[pa.RecordBatch]:
            sizes[lang] = 0
            for phrases, size, counts in count_slice(held.pop(lang), lang, most, sent_now.value, sent_before.value):
                for start in range(0, len(counts), 100_000):
                    some = counts[start : start + 100_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(some), pa.string()), phrases[start : start + len(some)], pa.array(np.full(len(some), size, np.int32)), pa.array(some.astype(np.int64))],
                        ["lang", "phrase", "size", "f"],
                    )

        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text"), strict=True):
                lang, data = lang.as_py(), text.as_py().encode("utf-8", "surrogatepass")
                held.setdefault(lang, []).append(data)
                sizes[lang] = sizes.get(lang, 0) + len(data)
                if sizes[lang] > 6 * SLICE_WORDS:
                    yield from counted(lang)
        for lang in list(held):
            yield from counted(lang)

    rows = docs.select("lang", "text").mapInArrow(count, COUNTS)
    return rows.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"))


def frequent_phrases(
    docs: DataFrame, most: int = 3, least_count: int = 10, sample_share: float = 0.125, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Every phrase of up to ``most`` words found ``least_count`` times or more in its language.

    Returns (lang, phrase, size, f), the words joined by blanks, and for each language
    one row of size 0 with the number of its words. Letters A-Z count as a-z. Phrases
    don't cross ``. , ; : ! ?`` or line ends. Null texts are empty, a null language is
    ``und``. Repeated rows count each. ``sample_share`` of the documents propose the
    phrases; it changes how many passes are made, never the result.
    """
    texts = docs.select(F.coalesce(docs[lang_column], F.lit("und")).alias("lang"), text_or_empty(docs[text_column]).alias("text"))
    steps = 1 << 20
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(steps)) < int(sample_share * steps))
    # Half the expected count, so that chance seldom hides a frequent phrase; 2 leaves out what occurs once.
    guess = count_phrases(sample, most - 1).where(F.col("size") > 0).where(F.col("f") >= max(2, least_count * sample_share / 2))
    now, before = proposed(guess), None
    found = None
    while True:
        counted = stored(count_phrases(texts, most, now, before).where((F.col("f") >= least_count) | (F.col("size") == 0)), "phrases")
        found = counted if found is None else found.union(counted)
        # Frequent phrases that were not proposed may have frequent longer ones, not counted yet.
        wider = proposed(found.where((F.col("size") > 0) & (F.col("size") < most)))
        if not (wider.bits & ~now.bits).any():
            return found
        now, before = Proposed(wider.bits | now.bits), now


def parts(words: Column, size: int, least: int) -> Column:
    """All runs of ``least`` or more words, but fewer than ``size``, joined by blanks."""
    runs = [F.array_join(F.slice(words, start + 1, n), " ") for n in range(least, size) for start in range(size - n + 1)]
    return F.array(*runs)


def collocations(
    docs: DataFrame,
    most: int = 3,
    least_count: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
    sample_share: float = 0.125,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Each language's ``top`` phrases of two to ``most`` words by how tightly they hold together.

    A phrase found a times is cut after each of its words; with l and r as the counts of
    both sides the score is floor(1,000,000 a a / (l r)), and the lowest-scoring cut
    counts, the first of equal ones. A phrase is left out if a longer one that contains
    it has at least ``covered_percent`` of its count. Returns lang, rank, phrase, a, l, r,
    n (words of the language) and score. For other rules see ``frequent_phrases``. An
    empty table has no phrases.
    """
    found = frequent_phrases(docs, most, least_count, sample_share, text_column, lang_column)
    counts = found.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    candidates = found.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = None
    for size in range(2, most + 1):
        own = candidates.where(F.col("size") == size)
        for k in range(1, size):
            sides = own.select(
                "lang", "phrase", "a", F.lit(k).alias("k"),
                F.array_join(F.slice("words", 1, k), " ").alias("left"), F.array_join(F.slice("words", k + 1, size - k), " ").alias("right"),
            )
            cuts = sides if cuts is None else cuts.union(sides)
    left = counts.select("lang", F.col("part").alias("left"), F.col("part_f").alias("l"))
    right = counts.select("lang", F.col("part").alias("right"), F.col("part_f").alias("r"))
    score = F.expr("CAST(1000000 AS DECIMAL(7,0)) * (CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0))) div (CAST(l AS DECIMAL(15,0)) * CAST(r AS DECIMAL(15,0)))")
    scored = (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    covers = None
    for size in range(3, most + 1):
        inner = candidates.where(F.col("size") == size).select("lang", F.explode(parts(F.col("words"), size, 2)).alias("phrase"), F.col("a").alias("longer"))
        covers = inner if covers is None else covers.union(inner)
    if covers is not None:
        covers = covers.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
        scored = scored.join(covers, ["lang", "phrase"], "left").where(F.coalesce("longer", F.lit(0)) * 100 < covered_percent * F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = found.where("size = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
