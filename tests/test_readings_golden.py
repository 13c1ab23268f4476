"""Golden cases for typed parsing, cleaning and window metrics."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from millwright import schema as S
from millwright.operators import metrics as M
from millwright.operators import readings as R


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    return R.parse_readings(df).collect()


def test_typing_rules(spark):
    # Log values made up for the test, one typing rule each.
    rows = _parse(spark, [
        '{"temperature": 1, "runtime_hours": 7, "machine_id": 7}',
        '{"temperature": "hot", "vibration": "1.5", "runtime_hours": "2", "defect_count": 2.0, "production_count": 2147483648, "status": "ok"}',
        '{"temperature": NaN, "gps_coordinates": {"lat": 1, "lon": 2.5}}',
        '{"gps_coordinates": [1, 2]}',
        '{"gps_coordinates": {"lat": "x", "lon": 2}}',
        '{"Temperature": 5, "unknown": 1, "location": {"a": 1}}',
        '{"temperature": 1',
        '[{"temperature": 1}]',
        '42',
        '',
        None,
    ])
    assert rows[0].temperature == 1.0 and rows[0].runtime_hours == 7 and rows[0].machine_id == "7"
    r = rows[1]
    assert r.temperature is None and r.vibration is None and r.runtime_hours is None
    assert r.defect_count is None and r.production_count is None and r.status == "ok"
    assert math.isnan(rows[2].temperature) and rows[2].gps_coordinates == {"lat": 1.0, "lon": 2.5}
    assert rows[3].gps_coordinates is None and rows[4].gps_coordinates is None
    assert rows[5].temperature is None and rows[5].location == '{"a":1}'
    for r in rows[6:]:
        assert all(v is None for v in r)
    assert len(rows) == 11


def test_clean_readings(spark):
    rows = _parse(spark, ['{"temperature": NaN, "timestamp": 300, "processing_timestamp": 301}', "[]"])
    df = spark.createDataFrame(rows, S.READING)
    clean = R.clean_readings(df).collect()
    assert list(clean[0].asDict()) == list(R.CLEAN_ORDER)
    assert math.isnan(clean[0].temperature) and clean[0].vibration == 0.0 and clean[0].runtime_hours == 0
    assert clean[0].event_timestamp == dt.datetime(1970, 1, 1, 0, 5)
    assert clean[1].event_timestamp is None and clean[1].defect_count == 0 and clean[1].machine_id is None


def test_fill_defaults_keeps_nan_and_other_columns(spark):
    df = spark.createDataFrame([(None, float("nan"), None, None)], "temperature double, vibration double, defect_count int, status string")
    r = R.fill_defaults(df).first()
    assert r.temperature == 0.0 and math.isnan(r.vibration) and r.defect_count == 0 and r.status is None


def _golden(spark):
    # Readings made up for the test: zero-fill, window edges, NULL keys and time.
    rows = [
        ("M-1", "Factory A", 0, 40.0, 1.0, 2.0, 1),
        ("M-1", "Factory A", 299, None, 3.0, None, None),
        ("M-1", "Factory A", 300, 90.0, 0.5, 4.0, 2),
        ("M-1", "Factory B", 10, -5.0, 2.0, 1.0, 0),
        ("M-1", "Factory B", 20, None, None, 3.0, 4),
        (None, None, 30, 50.0, 1.0, 1.0, 1),
        ("M-2", "Factory A", None, 99.0, 5.0, 9.0, 5),
    ]
    schema = "machine_id string, location string, timestamp int, temperature double, vibration double, power_consumption_kw double, defect_count int"
    return spark.createDataFrame(rows, schema)


EXPECTED = {
    (0, "M-1", "Factory A"): (20.0, 40.0, 2.0, 3.0, 1.0, 1, 2),
    (0, "M-1", "Factory B"): (-2.5, 0.0, 1.0, 2.0, 2.0, 4, 2),
    (0, None, None): (50.0, 50.0, 1.0, 1.0, 1.0, 1, 1),
    (300, "M-1", "Factory A"): (90.0, 90.0, 0.5, 0.5, 4.0, 2, 1),
}


def _as_dict(rows):
    epoch = dt.datetime(1970, 1, 1)
    return {
        (int((r.window_start - epoch).total_seconds()), r.machine_id, r.location): tuple(r)[4:]
        for r in rows
    }


def test_window_metrics_golden(spark):
    got = M.metrics_from_readings(_golden(spark)).collect()
    assert _as_dict(got) == EXPECTED
    assert all((r.window_end - r.window_start).total_seconds() == 300 for r in got)


def test_window_operator_on_clean_readings_agrees(spark):
    readings = _golden(spark)
    clean = readings.withColumn(S.CLEAN_EVENT_TIME, F.timestamp_seconds("timestamp"))
    assert _as_dict(M.metrics_table(clean).collect()) == EXPECTED


def test_window_metrics_by_machine_only(spark):
    got = M.metrics_from_readings(_golden(spark), keys=("machine_id",)).collect()
    keyed = {(r.machine_id, r.window_start.minute): r.record_count for r in got}
    assert keyed == {("M-1", 0): 4, (None, 0): 1, ("M-1", 5): 1}


def test_finalized_and_pending_partition_the_metrics(spark):
    readings = _golden(spark).union(
        spark.createDataFrame([("M-3", "Factory A", 1000, 1.0, 1.0, 1.0, 1)], _golden(spark).schema)
    )
    metrics = M.metrics_from_readings(readings)
    final = M.finalized_metrics(metrics, readings).collect()
    pending = M.pending_windows(metrics, readings).collect()
    assert {r.window_start.minute for r in final} == {0}
    assert len(final) + len(pending) == metrics.count()


def test_window_metrics_with_own_measures(spark):
    readings = _golden(spark).withColumn(S.CLEAN_EVENT_TIME, F.timestamp_seconds("timestamp"))
    inputs = M.zero_filled_inputs(readings)
    own = [F.min("temperature").alias("min_temperature"), F.count(F.lit(1)).alias("n")]
    rows = M.flatten_window(M.window_metrics(inputs, measures=own)).collect()
    assert rows[0].asDict().keys() == {"window_start", "window_end", "machine_id", "location", "min_temperature", "n"}
    got = {(r.window_start.minute, r.machine_id, r.location): (r.min_temperature, r.n) for r in rows}
    assert got[(0, "M-1", "Factory A")] == (0.0, 2) and got[(0, "M-1", "Factory B")] == (-5.0, 2)
