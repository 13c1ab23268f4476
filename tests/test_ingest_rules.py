"""Bridge rules: subscription matching, payload validation and stamping."""

import json
import uuid

import pytest
from tests import pymodels as P

TOPICS_KEPT = ["machine", "machine/", "machine/sensors", "machine/a/b"]
TOPICS_DROPPED = ["machines/a", "Machine/a", "fleet/status", "machine-data", "Machine/sensors", "machines/legacy"]

# Payloads made up for the test, covering each accept and reject rule.
PAYLOADS = [
    (b'{"a":1}', None),
    (b'  {"a":1}\n', None),
    (b"{}", None),
    (b'{"a":null}', None),
    (b'{"record_id":"old"}', None),
    (b'{"a":1,"a":2}', None),
    (b'{"a":"\xc3\xa9\xe2\x82\xac"}', None),
    (b"\x7b\xff\x7d", "invalid_utf8"),
    (b"", "invalid_json"),
    (b'{"a":1', "invalid_json"),
    (b"{'a':1}", "invalid_json"),
    (b'\xef\xbb\xbf{"a":1}', "invalid_json"),
    (b'{"a":1} junk', "invalid_json"),
    (b'{"a":1}{"a":2}', "invalid_json"),
    (b'{"a":1},{"a":2}', "invalid_json"),
    (b'{"a":1}] junk', "invalid_json"),
    (b'{"a":NaN}', "invalid_json"),
    (b'{"a":Infinity}', "invalid_json"),
    (b"[1]", "not_an_object"),
    (b"42", "not_an_object"),
    (b"null", "not_an_object"),
    (b'"text"', "not_an_object"),
    (b"true", "not_an_object"),
]


def _messages(spark, rows):
    return spark.createDataFrame(rows, "topic string, payload binary")


def test_quarantined_messages(spark, data_root):
    from millwright.plans import batch

    got = sorted((r.topic, bytes(r.payload), r.reject_reason) for r in batch.quarantined_messages(spark, f"{data_root}/odd").collect())
    messages = spark.read.parquet(f"{data_root}/odd/device_messages.parquet").collect()
    expected = sorted(
        (r.topic, bytes(r.payload), P.reject_reason(bytes(r.payload)))
        for r in messages
        if (r.topic == "machine" or r.topic.startswith("machine/")) and P.reject_reason(bytes(r.payload))
    )
    assert got == expected and got
