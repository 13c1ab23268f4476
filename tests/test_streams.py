"""Streaming jobs against their batch equivalents on the stored tables."""

import pytest
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.operators import metrics as M
from millwright.operators import readings as R
from millwright.plans import batch, pipeline, streams
from millwright.sources.log import read_log
from millwright.plans.duckdb_sql import MACHINE_CURRENT_STATE
from millwright.streaming.state import current_state, maintain_current_state
from tests.frames import assert_same_rows, duck


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _finalized_log_metrics(spark, folder):
    log = read_log(spark, folder).where(F.col("topic") == S.LOG_TOPIC)
    typed = R.parse_readings(log, S.subset(S.METRIC_INPUTS))
    return M.finalized_metrics(M.metrics_from_readings(typed), typed)


def test_write_metrics_table_is_finalized_batch(spark, folder):
    assert_same_rows(
        streams.write_metrics_table(spark, folder).collect(),
        batch.finalized_metrics(spark, folder).collect(),
        "write_metrics_table",
    )


def test_scheduled_first_run_is_finalized_log(spark, folder):
    assert_same_rows(
        streams.scheduled_inspect_and_process(spark, folder).collect(),
        _finalized_log_metrics(spark, folder).collect(),
        "scheduled_inspect_and_process",
    )


def test_fan_out_detail_is_every_record(spark, folder):
    detail = streams.detail_and_metrics_fan_out(spark, folder)
    expected = R.clean_readings(R.parse_readings(read_log(spark, folder).where(F.col("topic") == S.LOG_TOPIC)))
    assert detail.columns == expected.columns
    assert_same_rows(detail.collect(), expected.collect(), "detail")


def test_bridge_records_parse_like_device_detail(spark, folder):
    records = streams.bridge_ingest(spark, folder)
    assert records.where(F.col("key").isNotNull()).count() == 0
    assert records.where(F.col("topic") != S.LOG_TOPIC).count() == 0
    ids = R.parse_readings(records, S.subset(["record_id"]))
    assert ids.where(F.col("record_id").isNull()).count() == 0
    assert ids.distinct().count() == records.count()
    clean = R.clean_readings(R.parse_readings(records)).drop("record_id", "processing_timestamp")
    device = batch.device_clean_readings(spark, folder).drop("record_id", "processing_timestamp")
    assert_same_rows(clean.collect(), device.collect(), "bridge")


def test_append_log_round_trip(spark, folder):
    written = streams.append_log_records(spark, folder)
    assert written.select("partition", "offset").distinct().count() == written.count()
    back = R.parse_readings(written)
    readings = spark.read.parquet(f"{folder}/readings.parquet").select(*S.READING_FIELDS)
    assert_same_rows(back.collect(), readings.collect(), "append_log_records")


def test_pipeline_is_finalized_metrics_of_accepted_messages(spark, folder):
    result = pipeline.device_to_metrics(spark, folder)
    typed = R.parse_readings(batch.stamp_envelope(spark, folder), S.subset(S.METRIC_INPUTS), value="record")
    expected = M.finalized_metrics(M.metrics_from_readings(typed), typed)
    assert_same_rows(result.collect(), expected.collect(), "device_to_metrics")


def test_pipeline_runs_continuously_and_stops_together(spark, data_root, tmp_path):
    config = pipeline.PipelineConfig(
        device_folder=f"{data_root}/odd",
        work_folder=str(tmp_path / "work"),
        available_now=False,
        ingest_every="1 second",
        metrics_every="2 seconds",
    )
    result = pipeline.run_pipeline(spark, config, run_for=45)
    assert not spark.streams.active
    assert result.columns == list(S.METRIC_COLUMNS)
    records = read_log(spark, config.log_folder)
    assert records.count() == batch.stamp_envelope(spark, f"{data_root}/odd").count()


def test_preview_keeps_first_rows_of_each_batch(spark, folder):
    shown = streams.detail_preview(spark, folder)
    assert shown.count() == 3
    assert shown.columns == list(R.CLEAN_ORDER)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_state_matches_sql(spark, data_root, scale):
    state = streams.machine_current_state(spark, f"{data_root}/{scale}")
    assert state.columns == list(R.CLEAN_ORDER)
    assert_same_rows(state.collect(), duck(f"{data_root}/{scale}", MACHINE_CURRENT_STATE), "machine_current_state")


def test_current_state_resumes_and_ignores_late_readings(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("readings", "state", "checkpoint"))

    def arrive(*readings):
        # Readings made up for the test.
        rows = spark.createDataFrame(list(readings), "machine_id string, timestamp int, status string")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.READING if f.name not in rows.columns]
        rows.select("*", *missing).select(*S.READING_FIELDS).write.mode("append").parquet(source)
        stream = spark.readStream.schema(S.READING).parquet(source)
        maintain_current_state(stream, table, checkpoint, available_now=True).awaitTermination()
        return {r.machine_id: r.status for r in current_state(spark, table).collect()}

    assert arrive(("M-1", 100, "idle"), ("M-2", 100, "active"), (None, 500, "x")) == {"M-1": "idle", "M-2": "active"}
    assert arrive(("M-1", 50, "late"), ("M-2", 200, "idle")) == {"M-1": "idle", "M-2": "idle"}


def test_a_run_removes_only_its_own_old_versions_of_the_state(spark, tmp_path):
    source, table = str(tmp_path / "readings"), tmp_path / "state"
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.READING if f.name not in ("machine_id", "timestamp")]

    def run(checkpoint):
        stream = spark.readStream.schema(S.READING).option("maxFilesPerTrigger", 1).parquet(source)
        maintain_current_state(stream, str(table), str(tmp_path / checkpoint), available_now=True, keep=2).awaitTermination()
        return sorted(f.name for f in table.iterdir() if f.name.startswith("batch-"))

    for second in range(4):
        # Readings made up for the test.
        row = spark.range(1).select(F.lit("M-1").alias("machine_id"), F.lit(second).alias("timestamp"), *missing)
        row.select(*S.READING_FIELDS).coalesce(1).write.mode("append").parquet(source)
    first = run("first")
    assert len(first) == 2 and current_state(spark, str(table)).count() == 1
    both = run("second")
    assert len(both) == 4 and both[:2] == first
