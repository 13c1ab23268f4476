"""Watermark, late-row and restart behaviour of the metrics stream on a
file source, and the fan-out stop rule."""

import os

import pytest
from pyspark.sql import functions as F

from millwright.streaming.fanout import fan_out, run_queries
from millwright.streaming.metrics import finalized_stream, metric_inputs

SCHEMA = "machine_id string, location string, timestamp int, temperature double, vibration double, power_consumption_kw double, defect_count int"
# Event times made up for the test, one file per micro-batch.
FILES = [[10, 310, 1000], [20, 320], [30, 330], [1200]]


def _land(spark, folder, index, times):
    rows = [("M-1", "Factory A", t, 1.0, 1.0, 1.0, 1) for t in times]
    path = os.path.join(folder, f"part-{index}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.rename(os.path.join(path, name), os.path.join(folder, f"batch-{index}.parquet"))


def _start(spark, source, sink, checkpoint):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    metrics = finalized_stream(metric_inputs(stream), "5 minutes", "10 minutes")
    return (
        metrics.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _counts(spark, sink):
    rows = spark.read.parquet(sink).collect()
    return {r.window_start.hour * 3600 + r.window_start.minute * 60: r.record_count for r in rows}


def test_single_run_over_all_files(spark, tmp_path):
    source, sink, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    os.makedirs(source)
    for i, times in enumerate(FILES):
        _land(spark, source, i, times)
    run_queries([_start(spark, source, sink, cp)], until="all")
    assert _counts(spark, sink) == {0: 2, 300: 3}


def test_restart_after_each_file(spark, tmp_path):
    source, sink, cp = (str(tmp_path / p) for p in ("in", "out", "cp"))
    os.makedirs(source)
    for i, times in enumerate(FILES):
        _land(spark, source, i, times)
        run_queries([_start(spark, source, sink, cp)], until="all")
    assert _counts(spark, sink) == {0: 1, 300: 3}
    run_queries([_start(spark, source, sink, cp)], until="all")
    assert _counts(spark, sink) == {0: 1, 300: 3}


def test_fan_out_stops_all_when_one_fails(spark, tmp_path):
    stream = spark.readStream.format("rate").option("rowsPerSecond", 5).load()

    def healthy(df):
        return df.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()

    def failing(df):
        bad = df.select(F.raise_error(F.lit("sink failure made up for the test")).alias("x"))
        return bad.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "b")).start()

    queries = fan_out(stream, [healthy, failing])
    with pytest.raises(Exception):
        run_queries(queries, until="any", timeout=120)
    assert not any(q.isActive for q in queries)


def test_metrics_job_in_bounded_batches(spark, tmp_path):
    from millwright.plans.streams import metrics_job
    from millwright.session import join_path

    # Log records made up for the test: one per file, in event-time order.
    log = str(tmp_path / "log")
    frame = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    for i, t in enumerate([10, 400, 900, 1500]):
        value = ('{"machine_id": "M-1", "location": "A", "timestamp": %d}' % t).encode()
        row = [(None, value, "machine-data", 0, i, None, 0)]
        spark.createDataFrame(row, frame).coalesce(1).write.parquet(join_path(log, "message_log.parquet", f"f{i}"))
    sink, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    query = metrics_job(spark, log, sink, cp, starting_offsets="earliest", available_now=True, max_per_trigger=1)
    run_queries([query], until="all")
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) == 4
    assert {r.window_start.minute for r in spark.read.parquet(sink).collect()} == {0, 5}
