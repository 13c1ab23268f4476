"""Streaming jobs.

The ``*_job`` functions start long-running queries from explicit sources,
sinks and checkpoints.  The functions named after a result (``metrics_stream``
etc.) run a job over the tables of a folder to completion (``availableNow``)
inside a fresh folder under the session's checkpoint root, and return what
the job's sink holds afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright import schema as S
from millwright.operators import ingest as I
from millwright.operators import metrics as M
from millwright.operators import monitor as O
from millwright.operators import readings as R
from millwright.operators.lateness import utc_epoch
from millwright.plans.batch import BACKFILL_END, BACKFILL_START
from millwright.session import fresh_folder, join_path, use_utc
from millwright.sources.log import read_log, read_messages, write_messages
from millwright.sources.repairs import read_repaired, replace_range
from millwright.sources.sinks import preview_stream, write_metrics
from millwright.sources.tables import read_if_there, read_table, stream_table
from millwright.streaming.bridge import bridge_query
from millwright.streaming.corrections import add_late_records, merge_files, read_corrected, record_progress
from millwright.streaming.detail import detail_stream
from millwright.streaming.fanout import fan_out, run_queries
from millwright.streaming.lost import lost_messages
from millwright.streaming.metrics import finalized_stream, metric_inputs, metric_inputs_from_log
from millwright.streaming.rollups import PERIODS, ROLLUP, rollup_stream
from millwright.streaming.state import current_state, maintain_current_state


def _run(query: StreamingQuery) -> None:
    run_queries([query], until="all")


def metrics_job(
    spark: SparkSession,
    log_source: str,
    sink: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    starting_offsets: str = "latest",
    every: str | None = "1 minute",
    available_now: bool = False,
    sink_format: str = "parquet",
    table: str = S.METRICS_TABLE,
    topic: str = S.LOG_TOPIC,
    size: str = S.WINDOW,
    delay: str = S.LATENESS,
    max_per_trigger: int | None = None,
    **sink_options,
) -> StreamingQuery:
    """Log topic → typed metric inputs → lateness-bounded window metrics →
    append to the metrics table, checkpointed.  On a first run (no
    checkpoint) reading starts at the end of the log by default.
    ``max_per_trigger`` bounds a micro-batch (offsets for Kafka, files for a
    folder log); note that where batches end changes which late rows the
    watermark drops."""
    use_utc(spark)
    log = read_messages(
        spark,
        log_source,
        topic,
        starting_offsets,
        format=source_format,
        start_offsets_folder=join_path(checkpoint, "start"),
        max_files_per_trigger=max_per_trigger if source_format != "kafka" else None,
        max_offsets_per_trigger=max_per_trigger if source_format == "kafka" else None,
    )
    metrics = finalized_stream(metric_inputs_from_log(log), size, delay)
    return write_metrics(
        metrics,
        sink,
        join_path(checkpoint, "query"),
        every,
        format=sink_format,
        table=table,
        available_now=available_now,
        **sink_options,
    )


def rollups_job(
    spark: SparkSession,
    log_source: str,
    metrics_sink: str,
    rollups_sink: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    starting_offsets: str = "latest",
    every: str = "1 minute",
    available_now: bool = False,
    topic: str = S.LOG_TOPIC,
) -> list[StreamingQuery]:
    """One log stream feeding the five-minute metrics and the hourly and daily rollups
    (under ``rollups_sink``, a folder each), every query with its own checkpoint. Wait on
    the queries with :func:`millwright.streaming.fanout.run_queries`."""
    use_utc(spark)
    log = read_messages(
        spark, log_source, topic, starting_offsets, format=source_format, start_offsets_folder=join_path(checkpoint, "start")
    )
    outputs = {"metrics": (metrics_sink, finalized_stream)}
    for period in PERIODS:
        outputs[period] = (join_path(rollups_sink, f"{period}s"), partial(rollup_stream, period=period))

    def sink_of(name: str) -> Callable[[DataFrame], StreamingQuery]:
        path, build = outputs[name]
        return lambda stream: write_metrics(
            build(metric_inputs_from_log(stream)), path, join_path(checkpoint, name), every, available_now=available_now
        )

    return fan_out(log, [sink_of(name) for name in outputs])


def lost_messages_job(
    spark: SparkSession, messages: DataFrame, log: DataFrame, sink: str, checkpoint: str, *, every: str = "1 minute", available_now: bool = False
) -> StreamingQuery:
    """Append every accepted message that didn't reach the log to ``sink``, once, also across restarts."""
    use_utc(spark)
    return write_metrics(lost_messages(messages, log), sink, checkpoint, every, available_now=available_now)


def corrected_metrics_run(spark: SparkSession, log_source: str, table: str, checkpoint: str, *, merge: bool = True) -> DataFrame:
    """One run of :func:`metrics_job` over everything new in a folder log, after which the
    records that it dropped as late are added to their windows and the table's files
    merged. What each batch did is kept in the table's progress. Returns the table."""
    query = metrics_job(spark, log_source, table, checkpoint, starting_offsets="earliest", available_now=True)
    _run(query)
    record_progress(query, table)
    add_late_records(spark, read_log(spark, log_source), table)
    if merge:
        merge_files(spark, table)
    return read_corrected(spark, table)


def backfill_job(
    spark: SparkSession, log_folder: str, table_folder: str, start: str, end: str, topic: str = S.LOG_TOPIC
) -> DataFrame:
    """Recompute the metrics of ``[start, end]`` from the whole log, without a lateness
    cut, and let them replace that range of the table that :func:`metrics_job` writes.
    Returns the whole table as :func:`metrics_table` reads it."""
    use_utc(spark)
    lo, hi = utc_epoch(start), utc_epoch(end)
    log = read_log(spark, log_folder).where(F.col("topic") == F.lit(topic))
    typed = R.parse_readings(log, S.subset(S.METRIC_INPUTS))
    replace_range(M.metrics_in_range(typed, lo, hi), table_folder, lo, hi)
    return metrics_table(spark, table_folder)


def backfilled_metrics(spark: SparkSession, folder: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """The range's windows in a metrics table that was streamed from the stored log and
    then backfilled: late records count, and no window is there twice."""
    use_utc(spark)
    work = fresh_folder(spark, "backfill")
    table = join_path(work, "metrics")
    _run(metrics_job(spark, folder, table, join_path(work, "checkpoint"), starting_offsets="earliest", available_now=True))
    inside = (F.col("window_start") >= F.timestamp_seconds(F.lit(utc_epoch(start)))) & (
        F.col("window_end") <= F.timestamp_seconds(F.lit(utc_epoch(end)))
    )
    return backfill_job(spark, folder, table, start, end).where(inside)


def metrics_table(spark: SparkSession, table_folder: str) -> DataFrame:
    """The metrics table with the ranges that backfills have replaced."""
    return read_repaired(spark, table_folder, metrics_schema())


# Runs over stored tables ----------------------------------------------------


def write_metrics_table(spark: SparkSession, folder: str, table: str = S.METRICS_TABLE) -> DataFrame:
    """Readings streamed from their Parquet files into finalized metrics,
    appended to the metrics table ``table`` (a folder sink staged by Spark's
    commit protocol); returns the table after the run."""
    use_utc(spark)
    work = fresh_folder(spark, "write-metrics-table")
    readings = stream_table(spark, folder, "readings", S.READING)
    metrics = finalized_stream(metric_inputs(readings))
    sink = join_path(work, *table.split("."))
    _run(write_metrics(metrics, sink, join_path(work, "checkpoint"), available_now=True, table=table))
    return spark.read.parquet(sink)


def machine_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state table after all stored readings have been streamed into it."""
    use_utc(spark)
    work = fresh_folder(spark, "current-state")
    readings = stream_table(spark, folder, "readings", S.READING)
    table = join_path(work, "state")
    _run(maintain_current_state(readings, table, join_path(work, "checkpoint"), available_now=True))
    return current_state(spark, table)


def metrics_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly and daily metrics after the stored log has been streamed once."""
    work = fresh_folder(spark, "rollups")
    sink = join_path(work, "rollups")
    run_queries(
        rollups_job(
            spark, folder, join_path(work, "metrics"), sink, join_path(work, "checkpoint"), starting_offsets="earliest", available_now=True
        ),
        until="all",
    )
    hours, days = (spark.read.schema(ROLLUP).parquet(join_path(sink, f"{period}s")) for period in PERIODS)
    return hours.unionByName(days)


def bridge_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Device messages streamed through the bridge into a log folder;
    returns the records written (``key, value, topic``)."""
    use_utc(spark)
    work = fresh_folder(spark, "bridge-ingest")
    messages = stream_table(spark, folder, "device_messages", S.DEVICE_MESSAGE)
    log_folder, quarantine = join_path(work, "log"), join_path(work, "quarantine")
    _run(bridge_query(messages, log_folder, quarantine, join_path(work, "checkpoint"), trigger={"availableNow": True}))
    return read_log(spark, log_folder).select("key", "value", "topic")


def append_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Readings streamed as encoded keyless records into a log folder;
    returns ``topic, key, value, partition, offset`` as written."""
    use_utc(spark)
    work = fresh_folder(spark, "append-log")
    readings = stream_table(spark, folder, "readings", S.READING)
    values = I.encode_messages(readings.select(*S.READING_FIELDS))
    log_folder = join_path(work, "log")
    _run(
        write_messages(values, log_folder, join_path(work, "checkpoint"), S.LOG_TOPIC, trigger={"availableNow": True})
    )
    return read_log(spark, log_folder).select("topic", "key", "value", "partition", "offset")


def fan_out_job(
    spark: SparkSession,
    log_source: str,
    detail_sink: str,
    metrics_sink: str,
    checkpoint: str,
    *,
    source_format: str = "parquet",
    starting_offsets: str = "latest",
    detail_every: str = "10 seconds",
    metrics_every: str = "1 minute",
    available_now: bool = False,
    topic: str = S.LOG_TOPIC,
) -> list[StreamingQuery]:
    """One cleaned log stream feeding the detail sink (every ``detail_every``)
    and the metrics sink (every ``metrics_every``), each query with its own
    checkpoint.  Wait on the returned queries with
    :func:`millwright.streaming.fanout.run_queries`, which stops them all
    when one ends."""
    use_utc(spark)
    log = read_messages(
        spark, log_source, topic, starting_offsets, format=source_format,
        start_offsets_folder=join_path(checkpoint, "start"),
    )

    def detail(stream: DataFrame) -> StreamingQuery:
        writer = (
            detail_stream(stream)
            .writeStream.outputMode("append")
            .option("checkpointLocation", join_path(checkpoint, "detail"))
            .format("parquet")
            .option("path", detail_sink)
        )
        trigger = {"availableNow": True} if available_now else {"processingTime": detail_every}
        return writer.trigger(**trigger).start()

    def metrics(stream: DataFrame) -> StreamingQuery:
        inputs = metric_inputs_from_log(stream)
        return write_metrics(
            finalized_stream(inputs), metrics_sink, join_path(checkpoint, "metrics"),
            metrics_every, available_now=available_now,
        )

    return fan_out(log, [detail, metrics])


def detail_and_metrics_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """The fan-out over the stored log, run until both sinks have processed
    it; returns the detail sink's rows."""
    work = fresh_folder(spark, "fan-out")
    detail_sink, metrics_sink = join_path(work, "detail"), join_path(work, "metrics")
    queries = fan_out_job(
        spark, folder, detail_sink, metrics_sink, join_path(work, "checkpoint"),
        starting_offsets="earliest", available_now=True,
    )
    run_queries(queries, until="all")
    return spark.read.parquet(detail_sink)


def detail_preview(spark: SparkSession, folder: str, rows: int = 3) -> DataFrame:
    """Print the first ``rows`` clean readings of each micro-batch of the
    log stream, untruncated; returns the rows printed."""
    use_utc(spark)
    work = fresh_folder(spark, "preview")
    log = read_messages(spark, folder, S.LOG_TOPIC, "earliest")
    shown = join_path(work, "shown")
    _run(
        preview_stream(
            detail_stream(log), rows, "10 seconds", join_path(work, "checkpoint"), keep=shown, available_now=True
        )
    )
    return spark.read.parquet(shown).drop("batch")


def inspect_and_process(
    spark: SparkSession,
    log_source: str,
    commits: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    topic: str = S.LOG_TOPIC,
    group: str = S.MONITOR_GROUP,
) -> DataFrame:
    """One scheduled run: inspect the log (topics, end offsets, a sample,
    the first decodable record, the readings' schema; client errors fail the run), then process
    every record new since the previous run into finalized metrics and
    stop.  Open windows wait in the checkpoint for a later run.  Returns
    the rows this run appended."""
    log_table = read_log(spark, log_source)
    O.topic_monitor(log_table, commits, topic, group)
    R.register_view(R.with_event_time(R.parse_readings(log_table.where(F.col("topic") == F.lit(topic))))).printSchema()
    before = _files(spark, sink)
    query = metrics_job(
        spark, log_source, sink, checkpoint, starting_offsets="earliest", available_now=True, topic=topic
    )
    _run(query)
    added = [f for f in _files(spark, sink) if f not in before]
    if not added:
        return spark.createDataFrame([], metrics_schema())
    return spark.read.schema(metrics_schema()).parquet(*added)


def metrics_schema():
    """Schema of the metrics table."""
    from pyspark.sql import types as T

    fields = []
    for name in S.METRIC_COLUMNS:
        if name in ("window_start", "window_end"):
            t = T.TimestampType()
        elif name in S.GROUP_KEYS:
            t = T.StringType()
        elif name in ("total_defects", "record_count"):
            t = T.LongType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(name, t, True))
    return T.StructType(fields)


def _files(spark: SparkSession, folder: str) -> set[str]:
    table = read_if_there(spark, folder)
    return set(table.inputFiles()) if table is not None else set()


def scheduled_inspect_and_process(spark: SparkSession, folder: str) -> DataFrame:
    """A first scheduled run over the stored log: every record is new."""
    use_utc(spark)
    work = fresh_folder(spark, "scheduled")
    commits = read_table(spark, folder, "offset_commits")
    sink = join_path(work, "machine_sensor_data", "aggregated_metrics")
    return inspect_and_process(spark, folder, commits, sink, join_path(work, "checkpoint"))
