"""Phrase mining against plain Python on small made-up texts with odd rows."""

import re
from collections import Counter

import numpy as np
import pytest

from millwright.llm import phrases


def plain_collocations(rows, least, covered, top):
    counts, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            n[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(100 * b >= covered * a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(7)
    common = ["the", "The", "sea", "new", "york", "city", "é", "É", "x\x1cy", "a'b", "中"]
    rows = [("en", None), ("en", ""), (None, "new york, city"), ("fr", "New\tYork  city. new york\ncity"), ("en", "new york city " * 3_000)]
    for i in range(300):
        words = random.choice(common, random.integers(1, 60)).tolist()
        rows.append((["en", "fr", None][i % 3], "".join(w + random.choice([" ", " ", " ", ", ", "\t", "\n", "! "]) for w in words)))
    return rows + rows[-20:]


@pytest.mark.parametrize("share", [0.0, 0.3])
def test_collocations_match_plain_counts(spark, rows, share):
    table = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int")
    found = phrases.collocations(table, top=50, sample_share=share)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 10, 50, 50)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
