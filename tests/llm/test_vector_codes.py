"""Vector codes against plain Python integers on small made-up vectors with odd rows."""

import math

import numpy as np

from millwright.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(near(v[p], books[p])[1], []).append(v[p])
            for k, own in members.items():
                books[p][k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = {i: [near(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_match_plain_integers(spark):
    random = np.random.default_rng(3)
    # Rounded to few values, so that many distances are equal.
    vectors = (random.integers(-3, 4, (300, 8)) / 4).tolist()
    rows = [*enumerate(vectors), (400, vectors[0]), (401, None), (402, []), (403, [None] * 8), (404, [float("nan")] * 8), (405, [float("inf")] * 8)]
    labels = [None if i % 7 == 0 else i % 3 for i in range(len(rows))]
    table = spark.createDataFrame([(i, v, g, "own") for (i, v), g in zip(rows, labels, strict=True)], "vec_id long, embedding array<double>, label int, codes string")
    for rounds in (0, 1, 6):
        want, books = plain_codes(rows, 4, 16, rounds)
        coded, own = vector_codes.encode_vectors(table, parts=4, rounds=rounds)
        assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == want
        assert own.entries.tolist() == books
    sums = {}
    for (i, _), g in zip(rows, labels, strict=True):
        sums[g] = sums.get(g, 0) + want.get(i, (b"", 0))[1]
    assert all(r.group_error == sums[r.label] for r in vector_codes.with_group_errors(coded, "label").collect())


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0]), (1, [0.5, 1e300]), (3, [1.0])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.encode_vectors(table, parts=2)
    assert {r.vec_id: (bytes(r.codes), r.error) for r in coded.collect()} == {1: (b"\0\0", 0), 2: (b"\1\1", 0)}
    coded, books = vector_codes.encode_vectors(table.limit(0))
    assert coded.isEmpty() and books.digest_text() == ""
