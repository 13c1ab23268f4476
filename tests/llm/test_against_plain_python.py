"""Exact copies and shared lines against plain Python, on many small made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from millwright.llm import exact_dedup, line_dedup
from millwright.session import fresh_folder

PIECES = ["a", "A", "b", "É", "é", " ", "  ", "\t", "\n", "\n", "\x0b", "\x0c", "\r", "\x00", "\xa0", "\u2028", "😀"]


def texts(seed: int, rows: int = 3_000) -> dict[int, str | None]:
    """Short texts of few different pieces, so that many are equal or share lines; some null."""
    draw = random.Random(seed)
    ids = draw.sample(range(-rows, 10 * rows), rows)
    return {i: None if draw.random() < 0.02 else "".join(draw.choices(PIECES, k=draw.randrange(7))) for i in ids}


def test_exact_copies(spark):
    made = texts(1)
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in made.items()}
    groups = defaultdict(list)
    for i, text in normal.items():
        groups[text].append(i)
    want = {
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in normal.items()
    }
    table = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    rows = exact_dedup.mark_copies(table, exact_dedup.DigestIndex(spark, fresh_folder(spark, "index"), buckets=4)).collect()
    assert len(rows) == len(made)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want


def test_shared_lines(spark):
    made = texts(2)

    def keys(text):
        stripped = (re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line) for line in (text or "").split("\n"))
        return [re.sub("[A-Z]", lambda m: m[0].lower(), line) for line in stripped]

    documents = Counter(key for text in made.values() for key in set(keys(text)))
    want = {}
    for i, text in made.items():
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text), strict=True) if len(key) < 1 or documents[key] < 10]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    table = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    rows = line_dedup.drop_shared_lines(table, min_documents=10, min_length=1).collect()
    assert len(rows) == len(made) and sum(r.n_dropped for r in rows) > 100
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == want
