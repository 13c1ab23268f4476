"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text.

Both models predict the letters of a word from up to five letters before them. The
lower orders, to which a rare expression falls back, are continuation counts shared by
both classes, so what neither class has shown often tells them apart little. A
document's evidence is the difference of its two log-likelihoods per word; a logistic
curve fitted on labelled documents outside the counts turns it into a probability.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.common import kept_for_tasks, sampled, text_or_empty, with_results

#: Letters of a gram: the predicted one and those before it.
ORDER = 6
#: Absolute discount taken from every count.
DISCOUNT = 0.95
START, END = "^", "$"
WORD = re.compile(r"[^\W\d_]+")
#: Words whose ratios a worker remembers, at about 130 bytes each.
CACHED_WORDS = 100_000


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic over ordinary) and the logistic curve."""

    seen: dict[str, float]
    unseen: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0

    def word(self, word: str) -> float:
        """How much likelier the word is in toxic than in ordinary text, as a log ratio."""
        letters, total = START + word + END, 0.0
        for i in range(2, len(letters) + 1):
            gram = letters[max(0, i - ORDER) : i]
            ratio = self.seen.get(gram)
            total += self.unseen.get(gram[:-1], 0.0) if ratio is None else ratio
        return total

    def evidence(self, text: str, known: dict[str, float]) -> float:
        """The mean log ratio of the text's words; 0 without words. ``known`` remembers words between texts."""
        words = WORD.findall(text.lower())
        if len(known) > CACHED_WORDS:
            known.clear()
        total = 0.0
        for word in words:
            ratio = known.get(word)
            if ratio is None:
                ratio = known[word] = self.word(word)
            total += ratio
        return total / len(words) if words else 0.0


def fit_grams(counts: list[tuple[str, int, int]]) -> ToxicityModel:
    """The two models from (gram, toxic count, ordinary count) rows."""
    shared = shared_backoff([gram for gram, _, _ in counts])
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for gram, *pair in counts:
        total = totals[gram[:-1]]
        for c, n in enumerate(pair):
            total[c] += n
            total[2 + c] += n > 0

    def likelihood(c: int, gram: str, n: int) -> float:
        total = totals[gram[:-1]]
        lower = shared(gram[1:])
        return (max(n - DISCOUNT, 0) + DISCOUNT * total[2 + c] * lower) / total[c] if total[c] else lower

    seen = {gram: math.log(likelihood(0, gram, t) / likelihood(1, gram, o)) for gram, t, o in counts}
    # For an unseen letter the shared lower order cancels out; the backoff weights remain.
    weight = lambda total, c: DISCOUNT * total[2 + c] / total[c] if total[c] else 1.0
    unseen = {history: math.log(weight(t, 0) / weight(t, 1)) for history, t in totals.items()}
    return ToxicityModel(seen, unseen)


def shared_backoff(grams: list[str]):
    """Kneser-Ney probability of a gram's last letter given those before it,
    from how many different letters the gram follows in either class."""
    by_length: dict[int, set[str]] = defaultdict(set)
    for gram in grams:
        by_length[len(gram)].add(gram)
    follows: Counter[str] = Counter()
    for length in range(max(by_length, default=0), 1, -1):
        shorter = Counter(gram[1:] for gram in by_length[length])
        follows.update(shorter)
        by_length[length - 1].update(shorter)
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for gram, n in follows.items():
        totals[gram[:-1]][0] += n
        totals[gram[:-1]][1] += 1
    letters = max(1, len(by_length[1]))
    known: dict[str, float] = {}

    def probability(gram: str) -> float:
        if not gram:
            return 1 / letters
        if gram not in known:
            lower = probability(gram[1:])
            total, kinds = totals.get(gram[:-1], (0, 0))
            known[gram] = (max(follows[gram] - DISCOUNT, 0) + DISCOUNT * kinds * lower) / total if total else lower
        return known[gram]

    return probability


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a slight ridge."""
    scale = float(evidence.std()) or 1.0
    x = np.column_stack([evidence / scale, np.ones(len(evidence))])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + 0.01 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
    return float(w[0] / scale), float(w[1])


def train(
    labelled: DataFrame,
    max_documents: int = 6_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the models on rows labelled 1 (toxic) or 0; other labels are left out.

    Of each class about ``max_documents`` documents at most are counted, and as many
    others fit the curve; which ones follows from a hash of the id. That bounds
    the model, which goes to every task. Without documents of both classes every
    score is 0.5.
    """
    place = F.xxhash64(labelled[id_column].cast("string"))
    rows = labelled.select(
        text_or_empty(labelled[text_column]).alias("text"), labelled[label_column].cast("int").alias("toxic"), place.alias("place")
    ).where("toxic IN (0, 1)")
    counted = F.pmod("place", F.lit(4)) > 0
    parts = [sampled(rows.where(counted & (F.col("toxic") == c)), F.col("place"), max_documents) for c in (0, 1)]
    words = (
        parts[0]
        .union(parts[1])
        .select("toxic", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    )
    letters = F.concat(F.lit(START), "word", F.lit(END))
    gram = F.transform(
        F.sequence(F.lit(2), F.length("word") + 2),
        lambda i: F.substring(F.col("letters"), F.greatest(i - ORDER + 1, F.lit(1)), F.least(i, F.lit(ORDER))),
    )
    grams = (
        words.withColumn("letters", letters)
        .select(F.explode(gram).alias("gram"), "toxic", "ordinary")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    table = grams.toArrow()
    model = fit_grams(list(zip(*(table.column(c).to_pylist() for c in ("gram", "toxic", "ordinary")), strict=True)))
    curve = sampled(rows.where(~counted), F.col("place"), max_documents)
    pairs = curve.select("toxic", evidence_column(F.col("text"), model).alias("evidence")).toPandas()
    if pairs.toxic.nunique() < 2:
        model.slope = model.offset = 0.0
    else:
        model.slope, model.offset = fit_curve(pairs.evidence.to_numpy(), pairs.toxic.to_numpy())
    return model


def evidence_column(text: Column, model: ToxicityModel) -> Column:
    """``model.evidence`` of every text. The model travels as a broadcast variable."""
    from pyspark import SparkContext

    sent, key = SparkContext.getOrCreate().broadcast(model), ("toxicity", uuid.uuid4().hex)

    @F.arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = kept_for_tasks(key, dict)
        for texts in batches:
            yield pa.array([sent.value.evidence(t.as_py(), known) for t in texts], pa.float64())

    return evidence(text_or_empty(text))


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` plus ``score`` (probability of being toxic) and ``predicted`` (1 from 0.5 on).

    Null and empty texts, and texts without letters, carry no evidence and get
    what the curve gives for none. Columns named like the results are replaced.
    """
    line = evidence_column(docs[text_column], model) * model.slope + model.offset
    scored = with_results(docs, {"score": 1 / (1 + F.exp(-line))})
    return with_results(scored, {"predicted": (F.col("score") >= 0.5).cast("int")})
