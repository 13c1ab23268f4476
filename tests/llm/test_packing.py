"""Packed sequences: every token once, little padding, and odd rows."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from millwright.llm import packing
from millwright.llm.common import stored


def test_patterns_hold_every_length():
    random = np.random.default_rng(1)
    for counts in ({}, {1: 7}, {64: 3, 1: 1}, {33: 10**12}, Counter(random.integers(1, 65, 5_000).tolist())):
        patterns = packing.pack_histogram(dict(counts), 64)
        held = Counter()
        for pattern in patterns:
            assert sum(length * copies for length, copies in pattern.lengths.items()) <= 64
            held.update({length: copies * pattern.packs for length, copies in pattern.lengths.items()})
        assert held == Counter(counts)
    packs = sum(p.packs for p in patterns)
    assert packs * 64 < 1.01 * sum(length * n for length, n in counts.items())


def test_packed_documents(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made-up texts: null, empty, repeated rows and ids, a very long one, and many short ones.
    rows = [(1, None), (2, ""), (3, "sea " * 5_000), (3, "sea " * 5_000), (None, "no id"), *((i, "calm sea " * (i % 40)) for i in range(10, 400))]
    table = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, length int").repartition(3)
    pieces = stored(packing.pack_documents(table, path, size=256), "packed")
    found = pieces.collect()
    want = Counter()
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.update((i, s, zlib.crc32(ids[s : s + 256]), len(ids)) for s in range(0, len(ids), 256))
    assert Counter((r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in found) == want
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.98 * 256 * len(filled)
    whole = {r.sequence_id: np.frombuffer(r.token_ids, "<u4") for r in packing.sequences(pieces, 256).collect()}
    assert whole.keys() == filled.keys()
    for r in found:
        assert whole[r.sequence_id][r.offset : r.offset + r.length].tobytes() == bytes(r.token_ids)
    assert all(len(ids) == (n if n & (n - 1) == 0 else 256) for ids, n in zip(whole.values(), map(filled.get, whole), strict=True))
    assert packing.pack_documents(table.limit(0), path).isEmpty()
