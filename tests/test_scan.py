"""The two-level running maximum / minimum against a brute-force scan."""

import random

import pytest

from millwright.operators.scan import running_extreme


def _brute(rows, how, inclusive, descending):
    out = []
    for g, k, v in rows:
        before = [
            w for h, j, w in rows
            if h == g and w is not None
            and ((j > k if descending else j < k) or (inclusive and j == k))
        ]
        out.append((g, k, v, (max if how == "max" else min)(before) if before else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("how", ["max", "min"])
@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("descending", [False, True])
def test_running_extreme(spark, how, inclusive, descending):
    rng = random.Random(7)
    # Keys and values made up for the test: repeated keys, NULL values and
    # groups, and one group holding most rows.
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), rng.randint(-50, 200), rng.choice([None, *range(100)]))
        for _ in range(300)
    ]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = running_extreme(
        df, "k", "v", "r", how, inclusive=inclusive, descending=descending, block=16, partition_by=["g"]
    ).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute(rows, how, inclusive, descending)


def test_running_extreme_without_groups(spark):
    rows = [(None, k, v) for k, v in [(1, 5), (2, None), (2, 7), (9, 1), (40, 3)]]
    df = spark.createDataFrame([(k, v) for _, k, v in rows], "k long, v long")
    got = sorted((tuple(r) for r in running_extreme(df, "k", "v", "r", block=4).collect()), key=repr)
    assert got == sorted([(1, 5, None), (2, None, 5), (2, 7, 5), (9, 1, 7), (40, 3, 7)], key=repr)
