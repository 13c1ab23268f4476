"""Rates at which documents enter a training mix so that its domains have target weights.

Domains are not given for most documents, so each gets a probability for every domain
from a classifier fitted on a labelled table. The rates solve a least-squares problem:
the expected tokens of each domain (rate x tokens x probability, summed over documents)
should equal its target. Each projected-gradient step needs a few sums over all
documents; a document's rate follows from its probabilities and the steps so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import BLANKS, portions, sampled, stored, text_or_empty

RESULTS = ("n_tokens", "posteriors", "rate")
#: Columns that the classifier adds to its input, which holds no others of the caller's.
WORDS, COUNTS, SHARES = "words", "counts", "shares"


def words(text: Column) -> Column:
    """The text's words, split at ASCII white space, in lower case."""
    return F.filter(F.split(F.lower(text), f"[{BLANKS}]+"), lambda w: w != "")


def lowered(words: pa.Array) -> pa.Array:
    """The words in lower case. Letters beyond Latin-1 may change in length or by their place, which Python knows."""
    beyond = pc.match_substring_regex(words, r"[^\x00-\xff]")
    return pc.replace_with_mask(pc.utf8_lower(words), beyond, pa.array([w.lower() for w in words.filter(beyond).to_pylist()], pa.string()))


def word_places(words: pa.Array, hashes: int) -> np.ndarray:
    """The place at which ``HashingTF`` counts each word: its MurmurHash3 with seed 42, modulo the number of places."""
    _, offsets, data = words.buffers()
    edges = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    start, size = edges[:-1], np.diff(edges)
    joined = (data.to_pybytes() if data else b"") + bytes(4)
    # The four bytes from each place on, as one number.
    four = np.ndarray(len(joined) - 3, "<u4", joined, strides=(1,))
    low = 0xFFFFFFFF

    def scrambled(k):
        k = k * 0xCC9E2D51 & low
        return ((k << 15 | k >> 17) & low) * 0x1B873593 & low

    def mixed(h, k):
        h = h ^ scrambled(k)
        return ((h << 13 | h >> 19) & low) * 5 + 0xE6546B64 & low

    h = np.full(len(words), 42, np.uint64)
    short = size < 64
    for at in range(0, 60, 4):
        rows = np.flatnonzero(short & (size >= at + 4))
        h[rows] = mixed(h[rows], four[start[rows] + at].astype(np.uint64))
    for row in np.flatnonzero(~short).tolist():
        value = 42
        for k in four[start[row] : start[row] + size[row] // 4 * 4 : 4].tolist():
            value = mixed(value, k)
        h[row] = value
    rest = size % 4
    h ^= scrambled(four[start + size - rest].astype(np.uint64) & ((1 << 8 * rest) - 1).astype(np.uint64))
    h ^= size.astype(np.uint64)
    h = (h ^ h >> 16) * 0x85EBCA6B & low
    h = (h ^ h >> 13) * 0xC2B2AE35 & low
    return (h ^ h >> 16).astype(np.uint32).view(np.int32).astype(np.int64) % hashes


def probabilities(texts: pa.Array, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's probability of every class, for a classifier of hashed words with ``weights`` by class and place.

    Different words are hashed once. What comes out is what the fitted pipeline gives.
    """
    hashes = weights.shape[1]
    parts = pc.ascii_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    known = coded.dictionary
    row = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    word = coded.indices.to_numpy()
    used = (pc.binary_length(known).to_numpy() > 0)[word]
    counted, count = np.unique(row[used] * hashes + word_places(lowered(known), hashes)[word[used]], return_counts=True)
    row, place = np.divmod(counted, hashes)
    share = count / np.sqrt(np.bincount(row, count * count, len(texts)))[row]
    margins = np.stack([np.bincount(row, share * w[place], len(texts)) for w in weights], axis=1) + offsets
    odds = np.exp(margins - margins.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass
class DomainModel:
    """Probabilities of the domains from a text's words."""

    domains: int
    #: The domains that the labelled rows had, in the classifier's order.
    present: list[int]
    classifier: PipelineModel | None

    def posteriors(self, text: Column) -> Column:
        """The text's probability of every domain: 0 for domains without labelled rows, and 1 for the only one with any.
        Without labelled rows at all the domains are equally likely."""
        if self.classifier is None:
            known = self.present or range(self.domains)
            return F.array(*(F.lit(1 / len(known) if d in known else 0.0) for d in range(self.domains)))
        fitted, domains, present = self.classifier.stages[-1], self.domains, self.present
        weights, offsets = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()

        @F.arrow_udf("array<double>")
        def found(texts: pa.Array) -> pa.Array:
            chances = np.zeros((len(texts), domains))
            at = 0
            for part in portions(texts):
                chances[at : at + len(part), present] = probabilities(part, weights, offsets)
                at += len(part)
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * domains, chances.ravel())

        return found(text_or_empty(text))


def fit_domains(labelled: DataFrame, domains: list[str], max_documents: int = 10_000, hashes: int = 1 << 14) -> DomainModel:
    """A classifier of (id, text, domain) rows by their hashed words.

    About ``max_documents`` rows at most are used. Rows of other domains are left out.
    Domains without rows, and an empty table, are allowed; see ``DomainModel``.
    """
    places = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    rows = sampled(labelled.where(F.col("domain").isin(domains)), F.col("id"), max_documents)
    table = stored(rows.select(words(text_or_empty("text")).alias(WORDS), places.cast("int").alias("place")), "domain-examples")
    present = sorted(r.place for r in table.select("place").distinct().collect())
    if len(present) < 2:
        return DomainModel(len(domains), present, None)
    stages = [
        HashingTF(inputCol=WORDS, outputCol=COUNTS, numFeatures=hashes),
        Normalizer(inputCol=COUNTS, outputCol=SHARES),
        LogisticRegression(featuresCol=SHARES, family="multinomial", regParam=1e-4, maxIter=30),
    ]
    label = F.array_position(F.array(*map(F.lit, present)), F.col("place")) - 1
    return DomainModel(len(domains), present, Pipeline(stages=stages).fit(table.withColumn("label", label.cast("double"))))


def mix_to_targets(
    docs: DataFrame,
    model: DomainModel,
    targets: list[float],
    total_tokens: float | None = None,
    least_rate: float = 0.0,
    max_steps: int = 30,
    tolerance: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str = "n_tokens",
    carry: bool = False,
) -> DataFrame:
    """Every document's rate in a mix whose domains have the ``targets`` as token shares.

    ``targets`` are positive and in the order of the model's domains. The mix has
    ``total_tokens``, by default the smallest number at which no domain shrinks.
    No rate is below ``least_rate``; 1 keeps every document. If the targets can't
    be met within that, the rates come as near as ``max_steps`` steps bring them.
    The share of a domain that no document may belong to goes to the others.

    ``tokens_column`` holds each document's number of tokens, counted with the
    tokenizer that the mix is meant for: a word takes more tokens in some domains
    than in others. Nulls count as 0.

    Returns the id column (with ``carry`` every column of ``docs``; those named
    like a result are replaced), ``n_tokens``, ``posteriors`` (one probability a
    domain) and ``rate``. Documents without tokens get the rate that their
    probabilities give. Rows that repeat an id are
    documents each. An empty table gives no rows.
    """
    weights = np.array(targets, float) / sum(targets)
    columns = [c for c in docs.columns if c.lower() not in RESULTS] if carry else [id_column]
    known = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in columns)).alias("doc"),
        F.coalesce(docs[tokens_column].cast("long"), F.lit(0)).alias("n_tokens"),
        model.posteriors(docs[text_column]).alias("posteriors"),
    )
    rows = stored(known, "posteriors")
    count = len(weights)
    steps: list[np.ndarray] = []
    p = [F.get("posteriors", F.lit(d)) for d in range(count)]

    def rate() -> Column:
        path = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps)) if steps else F.array().cast("array<array<double>>")
        move = lambda r, step: F.greatest(F.lit(least_rate), r + sum((p[d] * F.get(step, F.lit(d)) for d in range(count)), F.lit(0.0)))
        return F.aggregate(path, F.lit(max(1.0, least_rate)), move)

    want = None
    for _ in range(max_steps):
        used = rows.select("n_tokens", "posteriors", rate().alias("rate"))
        free = F.when(F.col("rate") > least_rate, F.col("n_tokens")).otherwise(0) if steps else F.col("n_tokens")
        sums = used.agg(
            *(F.sum(F.col("rate") * F.col("n_tokens") * p[d]) for d in range(count)),
            *(F.sum(free * p[d] * p[e]) for d in range(count) for e in range(count)),
        ).first()
        if not sums[0]:
            break
        have, curvature = np.array(sums[:count]), np.array(sums[count:]).reshape(count, count)
        if want is None:
            reached = np.where(have > 0, weights, 0)
            reached /= reached.sum()
            want = reached * (total_tokens or (have[have > 0] / reached[have > 0]).max())
        short = want - have
        if np.abs(short).max() <= tolerance * want.sum():
            break
        # The curvature scales the gradient, so that correlated domains converge as fast.
        steps.append(np.linalg.lstsq(curvature + 1e-9 * np.trace(curvature) * np.eye(count), short, rcond=None)[0])
    return rows.select("doc.*", "n_tokens", "posteriors", rate().alias("rate"))


def repeated_to_rate(mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each row of ``mixed`` as often as its rate says; a hash of the id rounds fractions up or down."""
    chance = F.pmod(F.xxhash64(F.col(id_column)), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("rate") + chance).cast("int")
    return mixed.withColumn("rate", F.explode(F.array_repeat(F.lit(1), copies))).drop(*RESULTS)
