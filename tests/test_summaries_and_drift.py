"""Range summaries and schema drift against plain Python over the same rows."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millwright.operators import drift, summaries
from millwright.operators import lateness as L
from millwright.plans import batch


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_location_range_summary(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = spark.read.parquet(f"{folder}/readings.parquet").where("`timestamp` IS NOT NULL").collect()
    found = {(r.range_start.timestamp(), r.location): r for r in batch.location_range_summary(spark, folder).collect()}
    expected = set()
    for start, end in ((L.utc_epoch(s), L.utc_epoch(e)) for s, e in batch.SHIFTS):
        now, before = defaultdict(list), defaultdict(set)
        for r in rows:
            if start <= r.timestamp < end:
                now[r.location].append(r)
            elif 2 * start - end <= r.timestamp < start:
                before[r.location].add(r.machine_id)
        for location, inside in now.items():
            expected.add((start, location))
            got = found[start, location]
            machines = {r.machine_id for r in inside} - {None}
            earlier = before[location] - {None}
            assert got.readings == len(inside)
            assert abs(got.machines - len(machines)) <= 0.05 * len(machines)
            assert abs(got.silent_machines - len(earlier - machines)) <= 0.05 * len(earlier | machines)
            for name, (measure, share) in summaries.PERCENTILES.items():
                values = [v for r in inside if not math.isnan(v := r[measure] if r[measure] is not None else 0.0)]
                if not values:
                    assert got[name] is None
                    continue
                assert sum(v < got[name] for v in values) / len(values) <= share + 0.02
                assert sum(v <= got[name] for v in values) / len(values) >= share - 0.02
    assert set(found) == expected


def test_ranges_of_nothing_and_off_the_borders(spark):
    rows = [("", "a", 0, float("nan")), (None, "a", 299, float("nan")), ("m", None, 300, 2.0), ("m", "a", None, 1.0)]
    readings = spark.createDataFrame(rows, "machine_id string, location string, timestamp int, temperature double")
    stored = summaries.window_summaries(readings.selectExpr("*", "1D AS vibration", "CAST(NULL AS DOUBLE) AS power_consumption_kw"))
    found = {(r.range_start.timestamp(), r.location): tuple(r)[3:] for r in summaries.range_summary(stored, [(0, 300), (300, 600)]).collect()}
    assert found == {(0, "a"): (2, 1, 0, None, None, 1.0, 0.0), (300, None): (1, 1, 0, 2.0, 2.0, 1.0, 0.0)}
    with pytest.raises(ValueError):
        summaries.range_summary(stored, [(0, 100)])


def kind(value):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return names.get(type(value), "number")


def paths(value, path=()):
    for key, inner in value.items():
        yield (*path, key), kind(inner)
        if isinstance(inner, dict):
            yield from paths(inner, (*path, key))


def drift_in_python(records):
    """(hour, value) pairs of readable objects as the rows of the report."""
    counts, hours = Counter(), {hour for hour, _ in records}
    for hour, value in records:
        counts.update((hour, *field) for field in paths(value))
    keys = counts.keys() | {(hour + 1, *field) for hour, *field in counts}
    return {(h, p, k): (counts[h, p, k], counts[h - 1, p, k]) for h, p, k in keys if h in hours}


def as_dict(report):
    return {(r.hour.timestamp() // 3600, tuple(r.path), r.kind): (r.records, r.previous_records) for r in report.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_schema_drift(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    bad = {(r.partition, r.offset) for r in batch.log_bad_records(spark, folder).collect()}
    log = batch._log(spark, folder).where("topic = 'machine-data'")
    good = [(r.timestamp.timestamp() // 3600, json.loads(bytes(r.value))) for r in log.collect() if (r.partition, r.offset) not in bad]
    assert as_dict(batch.payload_schema_drift(spark, folder)) == drift_in_python(good)


def test_drift_of_nested_empty_and_broken_values(spark):
    # Payloads made up for the test.
    values = [
        (0, '{"a": {"b": {"c": {}}}, "x.y": [{"z": 1}], "a b": null}'),
        (1, " { } "),
        (2, '{"a": 1, "a": {"b": "{"}, "t": true, "n": 1.50, "e": 1e3}'),
        (4, '{"a": {"b": 2}}'),
        (5, '{"a": 1'),
        (5, "[{}]"),
        (5, None),
    ]
    log = spark.createDataFrame(values, "hour int, text string").select(
        F.lit("machine-data").alias("topic"), F.timestamp_seconds(F.col("hour") * 3600).alias("timestamp"), F.col("text").cast("binary").alias("value")
    )
    assert as_dict(drift.payload_schema_drift(log)) == drift_in_python([(h, json.loads(t)) for h, t in values[:4]])
    assert drift.payload_schema_drift(log.limit(0)).count() == 0
