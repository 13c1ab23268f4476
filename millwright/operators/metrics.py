"""Event-time window metrics per machine and location.

For each epoch-aligned, half-open tumbling window and key, the metrics are
the mean and peak temperature and vibration, mean power, total defects and
the row count.  Measures are zero-filled *before* aggregation, so a NULL
temperature counts as 0 in the mean and the peak.  Rows without event time
fall in no window.  The aggregation runs as a partial aggregate on every
input partition followed by one shuffle on the grouping keys, so a busy
machine is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright import schema as S


def default_measures() -> list[Column]:
    """The seven window measures: mean and peak temperature and vibration,
    mean power, total defects and the row count."""
    return [
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("vibration").alias("avg_vibration"),
        F.max("vibration").alias("max_vibration"),
        F.avg("power_consumption_kw").alias("avg_power"),
        F.sum("defect_count").cast("bigint").alias("total_defects"),
        F.count(F.lit(1)).alias("record_count"),
    ]


def partial_measures() -> list[Column]:
    """What :func:`merged_measures` needs of each part of a window's readings."""
    return [
        F.sum("temperature").alias("temperature"),
        F.max("temperature").alias("max_temperature"),
        F.sum("vibration").alias("vibration"),
        F.max("vibration").alias("max_vibration"),
        F.sum("power_consumption_kw").alias("power"),
        F.sum("defect_count").cast("bigint").alias("total_defects"),
        F.count(F.lit(1)).alias("record_count"),
    ]


def merged_measures() -> list[Column]:
    """:func:`default_measures` of whole windows from the :func:`partial_measures` of their parts."""
    records = F.sum("record_count")
    return [
        (F.sum("temperature") / records).alias("avg_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        (F.sum("vibration") / records).alias("avg_vibration"),
        F.max("max_vibration").alias("max_vibration"),
        (F.sum("power") / records).alias("avg_power"),
        F.sum("total_defects").alias("total_defects"),
        records.alias("record_count"),
    ]


MEASURE_COLUMNS: tuple[str, ...] = S.METRIC_COLUMNS[4:]


def zero_filled_inputs(df: DataFrame, event_time: str = S.CLEAN_EVENT_TIME, keys: Sequence[str] = S.GROUP_KEYS) -> DataFrame:
    """The columns the metrics read, measures zero-filled, NaN kept."""
    def z(c: str, t: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)

    return df.select(
        *[F.col(k) for k in keys],
        F.col(event_time),
        z("temperature", "double"),
        z("vibration", "double"),
        z("power_consumption_kw", "double"),
        z("defect_count", "int"),
    )


def window_metrics(
    df: DataFrame,
    size: str = S.WINDOW,
    keys: Sequence[str] = S.GROUP_KEYS,
    event_time: str = S.CLEAN_EVENT_TIME,
    measures: Sequence[Column] | None = None,
) -> DataFrame:
    """Group clean readings by tumbling window and keys; compute ``measures``
    (aliased aggregate columns; :func:`default_measures` by default).

    ``df`` holds clean (zero-filled) readings with a TIMESTAMP event time; it
    may be a batch or a streaming DataFrame (with a watermark for append
    output).  The result keeps Spark's ``window`` struct; see
    :func:`flatten_window`.
    """
    aggs = list(measures) if measures is not None else default_measures()
    return df.groupBy(F.window(F.col(event_time), size).alias("window"), *[F.col(k) for k in keys]).agg(*aggs)


def flatten_window(df: DataFrame, keys: Sequence[str] = S.GROUP_KEYS) -> DataFrame:
    """``window_start``, ``window_end``, the keys, then the measures (every
    other column, in order)."""
    rest = [c for c in df.columns if c != "window" and c not in keys]
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[F.col(k) for k in keys],
        *[F.col(c) for c in rest],
    )


def metrics_table(
    clean: DataFrame,
    size: str = S.WINDOW,
    keys: Sequence[str] = S.GROUP_KEYS,
    event_time: str = S.CLEAN_EVENT_TIME,
) -> DataFrame:
    """:func:`window_metrics` then :func:`flatten_window` on clean readings."""
    inputs = zero_filled_inputs(clean, event_time, keys)
    return flatten_window(window_metrics(inputs, size, keys, event_time), keys)


def metrics_from_readings(
    readings: DataFrame,
    size: str = S.WINDOW,
    keys: Sequence[str] = S.GROUP_KEYS,
    event_time: str = S.EVENT_TIME,
    measures: Sequence[Column] | None = None,
) -> DataFrame:
    """Batch window metrics straight from typed readings whose event time is
    in epoch seconds.

    Same result as :func:`metrics_table` on clean readings, but the window is
    computed as an integer (``t - t mod size``) and grouped on as a BIGINT,
    which is cheaper to hash and shuffle than Spark's window struct.  Rows
    without event time are left out.
    """
    seconds = S.window_seconds(size)
    t = F.col(event_time).cast("long")
    start = (t - F.pmod(t, F.lit(seconds))).alias("ws")
    inputs = zero_filled_inputs(readings, event_time, keys)
    grouped = (
        inputs.where(F.col(event_time).isNotNull())
        .groupBy(start, *[F.col(k) for k in keys])
        .agg(*(default_measures() if measures is None else measures))
    )
    return grouped.select(
        F.timestamp_seconds(F.col("ws")).alias("window_start"),
        F.timestamp_seconds(F.col("ws") + F.lit(seconds)).alias("window_end"),
        *[F.col(k) for k in keys],
        *[F.col(c) for c in grouped.columns[1 + len(keys) :]],
    )


def lateness_cutoff(readings: DataFrame, delay: str = S.LATENESS, event_time: str = S.EVENT_TIME) -> Column:
    """``M - delay`` as a TIMESTAMP scalar, M the largest event time of ``readings``.

    Evaluated by Spark as a scalar subquery (one aggregate over the event-time
    column only), not on the driver.
    """
    newest = readings.agg(F.max(F.col(event_time)).alias("m")).scalar()
    return F.timestamp_seconds(newest.cast("long") - F.lit(S.window_seconds(delay)))


def finalized_metrics(
    metrics: DataFrame, readings: DataFrame, delay: str = S.LATENESS, event_time: str = S.EVENT_TIME
) -> DataFrame:
    """Batch form of the append stream: windows closed by the lateness bound,
    ``window_end <= M - delay``."""
    return metrics.where(F.col("window_end") <= lateness_cutoff(readings, delay, event_time))


def pending_windows(
    metrics: DataFrame, readings: DataFrame, delay: str = S.LATENESS, event_time: str = S.EVENT_TIME
) -> DataFrame:
    """The windows a stream still holds open: ``window_end > M - delay``."""
    return metrics.where(F.col("window_end") > lateness_cutoff(readings, delay, event_time))


def metrics_in_range(readings: DataFrame, start_seconds: int, end_seconds: int) -> DataFrame:
    """Metrics of the windows inside ``[start, end]`` (epoch seconds), from typed readings."""
    time = F.col(S.EVENT_TIME)
    inside = readings.where((time >= start_seconds) & (time < end_seconds))
    return metrics_from_readings(inside).where(
        (F.col("window_start") >= F.timestamp_seconds(F.lit(start_seconds)))
        & (F.col("window_end") <= F.timestamp_seconds(F.lit(end_seconds)))
    )
