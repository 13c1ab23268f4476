"""Batch jobs over a folder of tables.

Each function takes a session and the folder holding ``readings``,
``message_log``, ``device_messages`` and ``offset_commits`` (Parquet, named
``<table>.parquet``) and returns a DataFrame; nothing is computed until the
caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.operators import counters, drift
from millwright.operators import ingest as I
from millwright.operators import lateness as L
from millwright.operators import machines
from millwright.operators import metrics as M
from millwright.operators import monitor as O
from millwright.operators import quality as Q
from millwright.operators import readings as R
from millwright.operators import summaries
from millwright.session import fresh_folder, use_utc
from millwright.sources.log import read_log
from millwright.sources.tables import read_table

# The hourly schedule of the metrics stream replayed by the lateness reports.
SCHEDULE_START = "2026-03-02 00:00"
SCHEDULE_RUNS = 12
SCHEDULE_EVERY = "1 hour"
# The event-time range recomputed by the backfill job.
BACKFILL_START = "2026-03-02 03:00"
BACKFILL_END = "2026-03-02 05:00"
# The shifts that the location summary reports on.
SHIFTS = (("2026-03-02 00:00", "2026-03-02 04:00"), ("2026-03-02 04:00", "2026-03-02 08:00"), ("2026-03-02 08:00", "2026-03-02 12:00"))


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "readings")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, folder)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "device_messages")


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_commits")


def _log_readings(spark: SparkSession, folder: str, fields=S.READING_FIELDS) -> DataFrame:
    log = read_log(spark, folder)
    topic_only = log.where(log.topic == S.LOG_TOPIC)
    use_utc(spark)
    return R.parse_readings(topic_only, S.subset(fields))


# Readings ----------------------------------------------------------------


def epochs_to_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return R.epochs_to_timestamps(_readings(spark, folder).select(*S.READING_FIELDS))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return R.fill_defaults(_readings(spark, folder).select(*S.READING_FIELDS))


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    return R.clean_readings(_readings(spark, folder))


def window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.metrics_from_readings(_readings(spark, folder))


def window_metrics_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    return M.metrics_from_readings(_readings(spark, folder), keys=("machine_id",))


def finalized_metrics(spark: SparkSession, folder: str) -> DataFrame:
    readings = _readings(spark, folder)
    return M.finalized_metrics(M.metrics_from_readings(readings), readings)


def pending_windows(spark: SparkSession, folder: str) -> DataFrame:
    readings = _readings(spark, folder)
    return M.pending_windows(M.metrics_from_readings(readings), readings)


def null_measure_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.null_measure_report(_readings(spark, folder))


def missing_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return Q.missing_event_time(_readings(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_arrival_profile(_readings(spark, folder))


def replayed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return Q.replayed_readings(_readings(spark, folder))


def key_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.key_spelling_variants(_readings(spark, folder))


def deduplicated_readings(spark: SparkSession, folder: str) -> DataFrame:
    return machines.deduplicated_readings(_readings(spark, folder))


def machine_status_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return machines.status_episodes(_readings(spark, folder))


def reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return machines.reading_anomalies(_readings(spark, folder))


def late_rows_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_rows_by_arrival(_readings(spark, folder))


def window_close_delay(spark: SparkSession, folder: str) -> DataFrame:
    return L.window_close_delay(_readings(spark, folder))


# The log ------------------------------------------------------------------


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _log_readings(spark, folder)


def machine_data_view(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed log readings plus ``event_time``, registered as ``machine_data``;
    the schema is printed."""
    parsed = R.with_event_time(_log_readings(spark, folder))
    view = R.register_view(parsed, "machine_data")
    view.printSchema()
    return view


def log_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.metrics_from_readings(_log_readings(spark, folder, S.METRIC_INPUTS))


def backfill_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Window metrics of one event-time range recomputed from the whole log
    (no lateness cut).  :func:`millwright.plans.streams.backfill_job` also
    writes such a result over the same range of a metrics table."""
    readings = _log_readings(spark, folder, S.METRIC_INPUTS)
    return M.metrics_in_range(readings, L.utc_epoch(BACKFILL_START), L.utc_epoch(BACKFILL_END))


def topic_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return O.topic_partitions(_log(spark, folder))


def end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return O.end_offsets(_log(spark, folder), S.LOG_TOPIC)


def sample_unread_messages(spark: SparkSession, folder: str) -> DataFrame:
    starts = O.group_start_offsets(_commits(spark, folder), S.MONITOR_GROUP, S.LOG_TOPIC)
    return O.sample_messages(_log(spark, folder), S.LOG_TOPIC, 30, starts)


def first_decodable(spark: SparkSession, folder: str) -> DataFrame:
    return O.first_decodable(sample_unread_messages(spark, folder))


def topic_monitor(spark: SparkSession, folder: str) -> DataFrame:
    parts = O.topic_monitor(_log(spark, folder), _commits(spark, folder), S.LOG_TOPIC, S.MONITOR_GROUP, 30)
    return parts["end_offsets"]


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return O.consumer_lag(_log(spark, folder), _commits(spark, folder))


def log_partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    return O.log_partition_profile(_log(spark, folder))


def log_arrival_rate(spark: SparkSession, folder: str) -> DataFrame:
    return O.log_arrival_rate(_log(spark, folder))


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return O.commit_regressions(_commits(spark, folder))


def log_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    return Q.log_bad_records(_log(spark, folder))


def record_id_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return Q.record_id_repeats(_log(spark, folder))


def unknown_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.unknown_keys_report(_log(spark, folder))


def mistyped_fields_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.mistyped_fields_report(_log(spark, folder))


def late_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_rows_dropped(_log(spark, folder), SCHEDULE_START, SCHEDULE_RUNS, every=SCHEDULE_EVERY)


def watermark_progress(spark: SparkSession, folder: str) -> DataFrame:
    return L.watermark_progress(_log(spark, folder), SCHEDULE_START, SCHEDULE_RUNS, every=SCHEDULE_EVERY)


# Device messages ------------------------------------------------------------


def filter_topics(spark: SparkSession, folder: str) -> DataFrame:
    return I.filter_topics(_messages(spark, folder), S.SUBSCRIPTION)


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return I.validate_payloads(_messages(spark, folder))


def stamp_envelope(spark: SparkSession, folder: str) -> DataFrame:
    checked = I.checked_and_stamped(I.filter_topics(_messages(spark, folder)))
    return checked.where(F.col("reject_reason").isNull()).select(
        "topic", "record", "record_id", "processing_timestamp"
    )


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return I.encode_messages(_readings(spark, folder).select(*S.READING_FIELDS))


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The bridge's side output: messages on subscribed topics whose payload
    is rejected, with the reason, kept for inspection or replay."""
    return I.rejected(I.validate_payloads(I.filter_topics(_messages(spark, folder))))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_deliveries(_messages(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reject_summary(_messages(spark, folder))


def device_clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted device messages, stamped, typed and cleaned (the detail path)."""
    validated = I.validate_payloads(I.filter_topics(_messages(spark, folder)))
    return R.clean_readings(I.stamped_readings(I.accepted(validated)))


def machine_output_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return counters.machine_output_hourly(_readings(spark, folder))


def machine_energy_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return counters.machine_energy_hourly(_readings(spark, folder))


def consumer_delay(spark: SparkSession, folder: str) -> DataFrame:
    return O.consumer_delay(_log(spark, folder), _commits(spark, folder))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.payload_schema_drift(_log(spark, folder))


def location_range_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Machines and percentiles per location and shift. The readings are read once, for
    the stored summaries; every shift is answered from these alone."""
    store = fresh_folder(spark, "window-summaries")
    summaries.window_summaries(_readings(spark, folder)).write.parquet(store)
    ranges = [(L.utc_epoch(start), L.utc_epoch(end)) for start, end in SHIFTS]
    return summaries.range_summary(spark.read.parquet(store), ranges)
