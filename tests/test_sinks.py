"""Metrics-table range replacement and connector options."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.plans import batch, streams
from millwright.sources.log import read_log, write_messages
from tests.frames import assert_same_rows


def test_backfill_replaces_range_without_duplicates(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    table = str(tmp_path / "metrics")
    full = batch.log_window_metrics(spark, folder)
    start, end = batch.BACKFILL_START, batch.BACKFILL_END
    inside = (F.col("window_start") >= F.lit(dt.datetime(2026, 3, 2, 3))) & (
        F.col("window_end") <= F.lit(dt.datetime(2026, 3, 2, 5))
    )
    # Suspect output made up for the test: inflated counts inside the range.
    suspect = full.withColumn("record_count", F.when(inside, F.col("record_count") * 10).otherwise(F.col("record_count")))
    suspect.write.parquet(table)
    assert spark.read.parquet(table).where(inside).count() > 0
    after = streams.backfill_job(spark, folder, table, start, end)
    assert_same_rows(after.collect(), full.collect(), "table after backfill")
    rows = after.where(inside)
    assert_same_rows(rows.collect(), batch.backfill_window_metrics(spark, folder).collect(), "backfill rows")
    again = streams.backfill_job(spark, folder, table, start, end)
    assert_same_rows(again.collect(), full.collect(), "table after a second backfill")


def test_backfill_of_a_streamed_table_that_goes_on_growing(spark, tmp_path):
    log, table, checkpoint = (str(tmp_path / n) for n in ("log", "metrics", "checkpoint"))

    def arrive(name, *times):
        # Log records made up for the test.
        rows = [(f'{{"machine_id":"M-1","timestamp":{t}}}'.encode(), S.LOG_TOPIC, 0, t) for t in times]
        records = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
        frame = records.selectExpr(
            "binary(null) AS key", "value", "topic", "partition", "offset", "timestamp_seconds(offset) AS timestamp",
            "0 AS timestampType",
        )
        frame.write.parquet(f"{log}/message_log.parquet/{name}")

    def starts(metrics):
        return sorted(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) for r in metrics.collect())

    def stream():
        run = streams.metrics_job(spark, log, table, checkpoint, starting_offsets="earliest", available_now=True)
        run.awaitTermination()

    arrive("first", 0, 3600, 7200, 10800)
    stream()
    assert starts(streams.metrics_table(spark, table)) == [0, 3600, 7200]
    nothing = streams.backfill_job(spark, log, table, "1970-01-01 01:30", "1970-01-01 01:45")
    assert starts(nothing) == [0, 3600, 7200]
    # No record of this topic: the range becomes empty.
    emptied = streams.backfill_job(spark, log, table, "1970-01-01 01:00", "1970-01-01 02:00", topic="none")
    assert starts(emptied) == [0, 7200]
    arrive("second", 14400)
    stream()
    assert starts(streams.metrics_table(spark, table)) == [0, 7200, 10800]
    restored = streams.backfill_job(spark, log, table, "1970-01-01 00:00", "1970-01-01 02:00")
    assert starts(restored) == [0, 3600, 7200, 10800]


def test_backfill_of_a_missing_table_fails(spark, data_root, tmp_path):
    with pytest.raises(AnalysisException):
        streams.backfill_job(spark, f"{data_root}/odd", str(tmp_path / "none"), batch.BACKFILL_START, batch.BACKFILL_END)
    assert not (tmp_path / "none").exists()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_of_a_streamed_table_gives_the_whole_range(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = streams.backfilled_metrics(spark, folder).collect()
    assert rows
    assert_same_rows(rows, batch.backfill_window_metrics(spark, folder).collect(), "backfilled range")


def test_backfill_rows_lie_in_range(spark, data_root):
    rows = batch.backfill_window_metrics(spark, f"{data_root}/sf0.01").collect()
    lo, hi = dt.datetime(2026, 3, 2, 3), dt.datetime(2026, 3, 2, 5)
    assert rows and all(lo <= r.window_start and r.window_end <= hi for r in rows)


def test_kafka_batch_options():
    from millwright.sources.log import kafka_batch_options

    opts = kafka_batch_options("b:9092", "machine-.*", ending_offsets='{"machine-data": {"0": 42}}')
    assert opts["subscribePattern"] == "machine-.*" and opts["startingOffsets"] == "earliest"
    assert opts["endingOffsets"] == '{"machine-data": {"0": 42}}'


def _metrics_source(spark, data_root):
    from millwright.sources.tables import stream_table
    from millwright.streaming.metrics import finalized_stream, metric_inputs

    readings = stream_table(spark, f"{data_root}/odd", "readings", S.READING)
    return finalized_stream(metric_inputs(readings))


def test_two_writers_and_a_new_checkpoint_keep_every_record(spark, tmp_path):
    source, log = str(tmp_path / "source"), str(tmp_path / "log")
    spark.range(10).select(F.col("id").cast("string").cast("binary").alias("value")).write.parquet(source)

    def write(checkpoint):
        stream = spark.readStream.schema("value binary").parquet(source)
        write_messages(stream, log, str(tmp_path / checkpoint), partitions=2, trigger={"availableNow": True}).awaitTermination()

    for checkpoint in ("first", "second", "first", "third"):
        write(checkpoint)
    records = read_log(spark, log)
    assert records.count() == 30 == records.select("partition", "offset").distinct().count()
    assert [r["count"] for r in records.groupBy("value").count().collect()] == [3] * 10
