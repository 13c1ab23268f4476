"""Log and readings reports against plain-Python statements of their rules."""

import json

import pytest
from pyspark.sql import functions as F

from millwright.operators import monitor as O
from tests import pymodels as P

SCALES = ["odd", "sf0.01"]


def _log(spark, root, scale):
    return spark.read.parquet(f"{root}/{scale}/message_log.parquet")


def _values(log):
    return [None if r.value is None else bytes(r.value) for r in log.where(F.col("topic") == "machine-data").collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_first_decodable(spark, data_root, scale):
    log = _log(spark, data_root, scale)
    commits = spark.read.parquet(f"{data_root}/{scale}/offset_commits.parquet")
    sample = O.sample_messages(log, "machine-data", 30, O.group_start_offsets(commits, "topic-monitor", "machine-data"))
    rows = sample.collect()
    got = [tuple(r) for r in O.first_decodable(sample).collect()]
    expected = []
    if rows:
        lowest = min(r.partition for r in rows)
        for r in sorted((r for r in rows if r.partition == lowest), key=lambda r: r.offset):
            raw = None if r.value is None else bytes(r.value)
            if P.decodable(raw):
                expected = [(r.partition, r.offset, raw.decode("utf-8"))]
                break
    assert got == expected


def test_first_decodable_rules(spark):
    # Log records made up for the test: undecodable ones first, then NaN.
    rows = [
        (0, 1, b"\xff\xfe"), (0, 2, b"{'a':1}"), (0, 3, None), (0, 4, b'[1] x'),
        (0, 5, b' {"a":NaN} '), (0, 6, b'{"a":1}'), (1, 1, b'{"b":2}'),
    ]
    sample = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    assert [tuple(r) for r in O.first_decodable(sample).collect()] == [(0, 5, ' {"a":NaN} ')]
    none = spark.createDataFrame([(0, 1, b"oops"), (1, 1, b"1")], "partition int, offset bigint, value binary")
    assert O.first_decodable(none).count() == 0


def test_topic_monitor_missing_topic_is_empty(spark, data_root):
    log = _log(spark, data_root, "odd")
    commits = spark.read.parquet(f"{data_root}/odd/offset_commits.parquet")
    parts = O.topic_monitor(log, commits, topic="no-such-topic")
    assert parts["end_offsets"].count() == 0
    assert parts["sample"].count() == 0
    assert parts["first_decodable"].count() == 0
