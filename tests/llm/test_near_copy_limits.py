"""Near copies whose signatures lie far apart, and tables without links."""

import numpy as np

from millwright.llm import near_dedup


def similar_texts_far_apart(width: int = 4) -> tuple[str, str]:
    """Two texts at a similarity just above 0.8 whose signatures differ in more bytes than the keys promise to bridge."""
    for seed in range(100_000):
        words = [f"{seed}-{i}" for i in range(80)]
        other = [*words[:72], *(f"new{i}" for i in range(8))]
        a, b = (near_dedup.shingle_set(" ".join(t), width) for t in (words, other))
        far = (np.frombuffer(near_dedup.signature(a), np.uint8) != np.frombuffer(near_dedup.signature(b), np.uint8)).sum()
        if near_dedup.MAX_DISTANCE < far <= near_dedup.FARTHEST:
            common = len(np.intersect1d(a, b))
            assert 100 * common >= 80 * (len(a) + len(b) - common)
            return " ".join(words), " ".join(other)
    raise AssertionError("no such pair")


def test_links_beyond_the_promised_distance(spark):
    one, other = similar_texts_far_apart()
    table = spark.createDataFrame([(1, one), (2, other), (3, "alone in the sea")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.mark_near_copies(table, width=4).collect()}
    assert found == {1: 1, 2: 1, 3: 3}


def test_empty_table_repeated_ids_and_clashing_columns(spark):
    schema = "doc_id long, text string, row string, component_id string, shingles int"
    rows = [(1, "a b c d e f", "own", "own", 1), (1, "a b c d e f", "own", "own", 1), (None, "A b c d e f", "own", "own", 1), (7, None, None, None, None)]
    table = spark.createDataFrame(rows, schema)
    found = near_dedup.mark_near_copies(table, carry=True)
    assert found.columns == ["doc_id", "text", "row", "shingles", "n_shingles", "component_id", "kept"]
    got = sorted(((r.doc_id, r.row, r.n_shingles, r.component_id) for r in found.collect()), key=str)
    assert got == sorted([(1, "own", 2, 1), (1, "own", 2, 1), (None, "own", 2, 1), (7, None, 0, 7)], key=str)
    assert found.where("kept").count() == 2
    assert near_dedup.mark_near_copies(table.limit(0)).isEmpty()
