"""Window metrics as an append-only stream.

The watermark trails the largest event time seen by the allowed lateness.
A window is emitted once, after the watermark passes its end, and never
revised; rows of windows already emitted are dropped (no side output).  The
open windows and the source offsets live in the checkpoint, so a restarted
query continues where it stopped.  State holds at most (open windows ×
keys) groups, bounded by the lateness rather than the data volume; for very
large fleets set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider before the first run, to keep it off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.operators import metrics as M
from millwright.operators import readings as R


def bound_lateness(stream: DataFrame, delay: str = S.LATENESS, event_time: str = S.CLEAN_EVENT_TIME) -> DataFrame:
    """Watermark = newest event time minus ``delay``; rows of windows that
    already closed are then dropped by the stateful aggregation."""
    return stream.withWatermark(event_time, delay)


def metric_inputs_from_log(log_stream: DataFrame) -> DataFrame:
    """Type only the seven fields the metrics read, zero-fill the measures
    and convert the event time (the JSON reader skips other fields)."""
    typed = R.parse_readings(log_stream, S.subset(S.METRIC_INPUTS))
    return metric_inputs(typed)


def metric_inputs(readings: DataFrame) -> DataFrame:
    """Zero-filled measures and the event time as TIMESTAMP."""
    clean = readings.select(
        *[F.col(k) for k in S.GROUP_KEYS],
        F.timestamp_seconds(F.col(S.EVENT_TIME)).alias(S.CLEAN_EVENT_TIME),
        "temperature",
        "vibration",
        "power_consumption_kw",
        "defect_count",
    )
    return M.zero_filled_inputs(clean)


def finalized_stream(
    inputs: DataFrame,
    size: str = S.WINDOW,
    delay: str = S.LATENESS,
    keys: Sequence[str] = S.GROUP_KEYS,
) -> DataFrame:
    """Lateness-bounded window metrics (11 columns) for append output.

    ``inputs`` are clean readings (``event_timestamp`` TIMESTAMP, measures
    zero-filled), batch or streaming.  In batch the watermark has no effect;
    use :func:`millwright.operators.metrics.finalized_metrics` there.
    """
    bounded = bound_lateness(inputs, delay)
    return M.flatten_window(M.window_metrics(bounded, size, keys), keys)
