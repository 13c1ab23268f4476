"""Hourly-run lateness reports against a plain-Python replay of the rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.operators import lateness as L
from millwright.operators import readings as R
from millwright.plans import batch

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _replay(records, runs=12, lag=600, width=300):
    """records: (partition, offset, log_time, t) -> dropped rows and per-run table."""
    def run_of(ts):
        k = int((ts - START).total_seconds() // 3600) + 1
        return min(max(k, 1), runs)

    by_run = {k: [] for k in range(1, runs + 1)}
    for p, o, ts, t in records:
        by_run[run_of(ts)].append((p, o, t))
    newest, marks = None, {}
    for k in range(1, runs + 1):
        times = [t for _, _, t in by_run[k] if t is not None]
        if times:
            newest = max(times) if newest is None else max(newest, max(times))
        marks[k] = None if newest is None else newest - lag
    dropped = []
    for k in range(1, runs + 1):
        before = marks.get(k - 1)
        for p, o, t in by_run[k]:
            if t is not None and before is not None and t - t % width + width <= before:
                dropped.append((p, o, k, t, t - t % width, before))
    table = {
        k: (len(by_run[k]), sum(t is not None for _, _, t in by_run[k]), marks[k],
            sum(1 for d in dropped if d[2] == k))
        for k in range(1, runs + 1)
    }
    return dropped, table


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_schedule_reports_match_replay(spark, data_root, scale):
    log = spark.read.parquet(f"{data_root}/{scale}/message_log.parquet")
    typed = R.parse_readings(
        log.where(F.col("topic") == S.LOG_TOPIC).withColumnRenamed("timestamp", "log_time"),
        S.subset(["timestamp"]),
        keep=("partition", "offset", "log_time"),
    ).collect()
    records = [(r.partition, r.offset, r.log_time.replace(tzinfo=dt.timezone.utc), r.timestamp) for r in typed]
    dropped, table = _replay(records)

    epoch = dt.datetime(1970, 1, 1)
    secs = lambda d: int((d - epoch).total_seconds())
    got = L.late_rows_dropped(log, batch.SCHEDULE_START, batch.SCHEDULE_RUNS).collect()
    assert sorted((r.partition, r.offset, r.run, secs(r.event_time), secs(r.window_start), secs(r.watermark)) for r in got) == sorted(dropped)

    progress = L.watermark_progress(log, batch.SCHEDULE_START, batch.SCHEDULE_RUNS).collect()
    assert {
        r.run: (r.records, r.with_event_time, None if r.watermark is None else secs(r.watermark), r.dropped)
        for r in progress
    } == table
    keyed = R.parse_readings(
        log.where(F.col("topic") == S.LOG_TOPIC), S.subset(["machine_id", "location"]), keep=("partition", "offset")
    ).collect()
    keys = {(r.partition, r.offset): (r.machine_id, r.location) for r in keyed}
    dropped_ids = {(d[0], d[1]) for d in dropped}
    windows = {
        (t - t % 300 + 300, *keys[(p, o)]) for p, o, _, t in records if t is not None and (p, o) not in dropped_ids
    }
    final = {k: 0 for k in range(1, 13)}
    for we, *_ in windows:
        for k in range(1, 13):
            wm, before = table[k][2], table[k - 1][2] if k > 1 else None
            if wm is not None and we <= wm and (before is None or we > before):
                final[k] += 1
                break
    assert {r.run: r.windows_final for r in progress} == final
