"""How lateness interacts with the event-time windows.

A stream's watermark trails the largest event time seen by the allowed
lateness; a window is final once the watermark reaches its end, and rows
for final windows are dropped.  These reports replay that rule over stored
readings or log records so its effect can be measured: rows that would be
dropped, when each window closes, and what each scheduled run of the
metrics stream reads, drops and finalizes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.functions.timecols import window_start_seconds
from millwright.operators import readings as R
from millwright.operators.scan import running_extreme
from millwright.session import checkpoint_root


def late_rows_by_arrival(
    readings: DataFrame, delay: str = S.LATENESS, size: str = S.WINDOW
) -> DataFrame:
    """Rows whose window is already closed when they arrive, if arrivals were
    processed one second at a time: the watermark at arrival second ``p`` is
    the largest event time of rows arriving before ``p``, minus ``delay``."""
    lag, width = S.window_seconds(delay), S.window_seconds(size)
    arrival, event = F.col("processing_timestamp"), F.col(S.EVENT_TIME)
    per_second = readings.groupBy(arrival.alias("p")).agg(F.max(event).alias("newest"))
    marks = running_extreme(per_second, "p", "newest", "seen", "max").select(
        "p", (F.col("seen").cast("long") - F.lit(lag)).alias("wm")
    )
    rows = readings.where(event.isNotNull()).select(
        "record_id",
        "machine_id",
        "location",
        event.alias("t"),
        arrival.alias("p"),
        (window_start_seconds(event, width) + F.lit(width)).alias("window_end"),
    )
    return (
        rows.join(marks, "p", "inner")
        .where(F.col("window_end") <= F.col("wm"))
        .select(
            "record_id",
            "machine_id",
            "location",
            F.timestamp_seconds("t").alias("event_time"),
            F.timestamp_seconds("p").alias("arrival"),
            F.timestamp_seconds("wm").alias("watermark"),
        )
    )


def window_close_delay(
    readings: DataFrame, delay: str = S.LATENESS, size: str = S.WINDOW
) -> DataFrame:
    """Per window with rows: distinct (machine, location) groups, the first
    arrival of a row at or past ``window_end + delay`` (which pushes the
    watermark past the window) and how long after the window end that is.

    Rows are reduced to one row per window (earliest arrival among its
    rows); a window's close time is then the minimum over all windows that
    start at or after its end plus the delay: a running minimum in
    descending window order over the union of both.
    """
    lag, width = S.window_seconds(delay), S.window_seconds(size)
    event = F.col(S.EVENT_TIME)
    timed = readings.where(event.isNotNull()).select(
        window_start_seconds(event, width).alias("ws"),
        F.col("processing_timestamp").cast("long").alias("p"),
        "machine_id",
        "location",
    )
    windows = timed.groupBy("ws").agg(
        F.count_distinct(F.struct("machine_id", "location")).alias("groups"),
        F.min("p").alias("first_arrival"),
    )
    # A row with event time >= end + delay lies in a window starting at or
    # after end + delay, because that bound is a multiple of the window size
    # whenever the delay is; the first arrival per window is then enough.
    probes = windows.select(
        F.col("ws").alias("key"),
        F.col("first_arrival").alias("v"),
        F.lit(None).cast("long").alias("ws"),
        F.lit(None).cast("long").alias("groups"),
    ).unionByName(
        windows.select(
            (F.col("ws") + F.lit(width + lag)).alias("key"),
            F.lit(None).cast("long").alias("v"),
            "ws",
            "groups",
        )
    )
    scanned = running_extreme(probes, "key", "v", "close", "min", inclusive=True, descending=True, block=width * 288)
    return scanned.where(F.col("ws").isNotNull()).select(
        F.timestamp_seconds("ws").alias("window_start"),
        F.timestamp_seconds(F.col("ws") + F.lit(width)).alias("window_end"),
        "groups",
        F.timestamp_seconds("close").alias("close_time"),
        (F.col("close") - F.col("ws") - F.lit(width)).alias("delay_seconds"),
    )


def utc_epoch(moment: str) -> int:
    """Epoch seconds of an ISO date-time taken as UTC (``2026-03-02 03:00``)."""
    dt = datetime.fromisoformat(moment)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp())


def assign_runs(
    log_df: DataFrame, start: str, runs: int, every: str = "1 hour", time_col: str = "timestamp"
) -> DataFrame:
    """Add ``run`` (1..runs): the scheduled run that reads each record, by
    the record's log time.  Run k reads period k after ``start``; the first
    run also takes earlier records and the last one later records."""
    period = S.window_seconds(every)
    index = F.floor((F.unix_seconds(time_col) - F.lit(utc_epoch(start))) / F.lit(period)) + 1
    return log_df.withColumn("run", F.least(F.greatest(index, F.lit(1)), F.lit(runs)).cast("int"))


def run_watermarks(groups: DataFrame, runs: int, delay: str = S.LATENESS) -> DataFrame:
    """Per run 1..runs: records, records with event time, the largest event
    time so far (``max_t``), the watermark after the run, W(k) (``wm``), and
    before it, W(k-1) (``wm_before``).

    ``groups`` is :func:`run_groups` output.  The result has one row per
    scheduled run, a bound set by the schedule, not by the data.
    """
    lag = S.window_seconds(delay)
    spark = groups.sparkSession
    schedule = spark.range(1, runs + 1).select(F.col("id").cast("int").alias("run"))
    per_run = groups.groupBy("run").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("ws").isNotNull(), F.col("n"))).alias("with_event_time"),
        F.max("max_t").alias("newest"),
    )
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    return (
        schedule.join(per_run, "run", "left")
        .select(
            "run",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("with_event_time", F.lit(0)).cast("bigint").alias("with_event_time"),
            F.max("newest").over(so_far).alias("max_t"),
        )
        .withColumn("wm", F.col("max_t").cast("long") - F.lit(lag))
        .withColumn("wm_before", F.lag("wm").over(Window.orderBy("run")))
    )


M_FIELDS = list(S.METRIC_INPUTS)


def _timed_records(
    log_df: DataFrame, start: str, runs: int, every: str, topic: str
) -> DataFrame:
    """Records of ``topic`` with their run, event time ``t`` and the typed
    fields the metrics read (measures zero-filled)."""
    records = log_df.where(F.col("topic") == F.lit(topic)).withColumnRenamed("timestamp", "log_time")
    typed = R.parse_readings(records, S.subset(M_FIELDS), keep=("partition", "offset", "log_time"))
    zero = {"temperature": "double", "vibration": "double", "power_consumption_kw": "double", "defect_count": "int"}
    return assign_runs(typed, start, runs, every, time_col="log_time").select(
        "partition",
        "offset",
        "run",
        F.col(S.EVENT_TIME).alias("t"),
        "machine_id",
        "location",
        *[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in zero.items()],
    )


def run_groups(
    log_df: DataFrame,
    start: str,
    runs: int,
    every: str = "1 hour",
    size: str = S.WINDOW,
    topic: str = S.LOG_TOPIC,
) -> DataFrame:
    """One row per (run, window start ``ws``, machine_id, location) with the
    record count, largest event time and partial metric sums.

    Records of one run, window and key share their lateness verdict, so the
    schedule reports work on this aggregate instead of on records: the log
    is parsed once, and the aggregate's shuffle is reused by every report
    built on it.  Records without event time have a NULL ``ws``.
    """
    width = S.window_seconds(size)
    timed = _timed_records(log_df, start, runs, every, topic)
    return timed.groupBy(
        "run", window_start_seconds(F.col("t"), width).alias("ws"), "machine_id", "location"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("t").alias("max_t"),
        F.sum("temperature").alias("sum_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.sum("vibration").alias("sum_vibration"),
        F.max("vibration").alias("max_vibration"),
        F.sum("power_consumption_kw").alias("sum_power"),
        F.sum("defect_count").alias("sum_defects"),
    )


def judged_groups(
    log_df: DataFrame, start: str, runs: int, every: str = "1 hour", delay: str = S.LATENESS,
    size: str = S.WINDOW, topic: str = S.LOG_TOPIC,
) -> tuple[DataFrame, DataFrame]:
    """:func:`run_groups` with a ``dropped`` flag (the window ends at or
    before the watermark its run starts with), plus the run table."""
    width = S.window_seconds(size)
    # Several reports read the aggregate; a reliable checkpoint (in the
    # session's shared checkpoint folder) computes it once and cuts the
    # lineage back to the log.
    checkpoint_root(log_df.sparkSession)
    groups = run_groups(log_df, start, runs, every, size, topic).checkpoint(eager=True)
    marks = run_watermarks(groups, runs, delay)
    # ``marks`` has one row per scheduled run, so broadcasting it is bounded.
    judged = groups.join(F.broadcast(marks.select("run", "wm_before")), "run", "left").withColumn(
        "dropped",
        F.coalesce(F.col("ws").isNotNull() & (F.col("ws") + F.lit(width) <= F.col("wm_before")), F.lit(False)),
    )
    return judged, marks


def late_rows_dropped(
    log_df: DataFrame, start: str, runs: int, every: str = "1 hour", delay: str = S.LATENESS,
    size: str = S.WINDOW, topic: str = S.LOG_TOPIC,
) -> DataFrame:
    """Records the lateness bound drops when the stream runs on schedule:
    those whose window ends at or before the watermark their run starts with."""
    width = S.window_seconds(size)
    timed = _timed_records(log_df, start, runs, every, topic)
    groups = timed.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("max_t")).withColumn(
        "ws", F.lit(0)
    )
    marks = run_watermarks(groups, runs, delay).select("run", "wm_before")
    ws = window_start_seconds(F.col("t"), width)
    return (
        timed.join(F.broadcast(marks), "run", "left")
        .where(F.col("t").isNotNull() & (ws + F.lit(width) <= F.col("wm_before")))
        .select(
            "partition",
            "offset",
            "run",
            F.timestamp_seconds("t").alias("event_time"),
            F.timestamp_seconds(ws).alias("window_start"),
            F.timestamp_seconds("wm_before").alias("watermark"),
        )
    )


def watermark_progress(
    log_df: DataFrame, start: str, runs: int, every: str = "1 hour", delay: str = S.LATENESS,
    size: str = S.WINDOW, topic: str = S.LOG_TOPIC,
) -> DataFrame:
    """Per scheduled run: records read, with event time, largest event time
    so far, watermark, records dropped as late, windows made final."""
    width = S.window_seconds(size)
    judged, marks = judged_groups(log_df, start, runs, every, delay, size, topic)
    dropped = judged.where("dropped").groupBy("run").agg(F.sum("n").alias("dropped"))
    windows = (
        judged.where(F.col("ws").isNotNull() & ~F.col("dropped"))
        .select((F.col("ws") + F.lit(width)).alias("we"), "machine_id", "location")
        .distinct()
    )
    # The run table as one array (one entry per scheduled run), evaluated once
    # as a scalar subquery; each window looks up the run whose watermark step
    # passes its end, with no join.
    steps = marks.agg(F.sort_array(F.collect_list(F.struct("run", "wm", "wm_before")))).scalar()
    closing = F.filter(
        F.col("steps"),
        lambda x: (F.col("we") <= x["wm"]) & (x["wm_before"].isNull() | (F.col("we") > x["wm_before"])),
    )
    final = (
        windows.withColumn("steps", steps)
        .select(F.try_element_at(closing, F.lit(1)).getField("run").alias("run"))
        .where(F.col("run").isNotNull())
        .groupBy("run")
        .agg(F.count(F.lit(1)).alias("windows_final"))
    )
    return (
        marks.join(dropped, "run", "left")
        .join(final, "run", "left")
        .select(
            "run",
            "records",
            "with_event_time",
            F.timestamp_seconds("max_t").alias("max_event_time"),
            F.timestamp_seconds("wm").alias("watermark"),
            F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
            F.coalesce("windows_final", F.lit(0)).cast("bigint").alias("windows_final"),
        )
    )
