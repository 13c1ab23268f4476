"""Hourly and daily metrics per machine, per location and for the whole fleet.

Readings are first summed up by five minutes, machine and location. Only these sums go
on to the longer periods and wider levels, so a busy hour costs a few rows a machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.streaming.metrics import bound_lateness

PERIODS = {"hour": "1 hour", "day": "1 day"}
#: Columns of the rollup tables.
ROLLUP = (
    "period string, period_start timestamp, period_end timestamp, level string, machine_id string, location string, "
    "avg_temperature double, max_temperature double, avg_vibration double, max_vibration double, avg_power double, "
    "total_defects bigint, record_count bigint"
)


def rollup_stream(inputs: DataFrame, period: str, size: str = S.WINDOW, delay: str = S.LATENESS) -> DataFrame:
    """Metrics of every ``period`` (``hour`` or ``day``, UTC), for append output.

    ``inputs`` are clean readings as for the five-minute metrics. Each reading weighs the
    same. ``level`` says what a row stands for: ``machine``, ``location`` or ``fleet``; a
    NULL machine or location is a key of its own there. A period is written once, when
    the lateness bound has passed its end.
    """
    sums = [
        F.sum("temperature").alias("temperature"), F.max("temperature").alias("max_temperature"),
        F.sum("vibration").alias("vibration"), F.max("vibration").alias("max_vibration"),
        F.sum("power_consumption_kw").alias("power"), F.sum("defect_count").alias("defects"), F.count(F.lit(1)).alias("records"),
    ]
    short = bound_lateness(inputs, delay).groupBy(F.window(S.CLEAN_EVENT_TIME, size).alias("short"), *S.GROUP_KEYS).agg(*sums)
    none = F.lit(None).cast("string")
    level = lambda name, machine, location: F.struct(F.lit(name).alias("level"), machine.alias("machine_id"), location.alias("location"))
    levels = F.array(
        level("machine", F.col("machine_id"), none), level("location", none, F.col("location")), level("fleet", none, none)
    )
    measures = [c for c in short.columns if c not in ("short", *S.GROUP_KEYS)]
    wide = short.select(F.window_time("short").alias("at"), F.explode(levels).alias("key"), *measures)
    count = F.sum("records")
    return (
        wide.groupBy(F.window("at", PERIODS[period]).alias("period"), "key")
        .agg(
            (F.sum("temperature") / count).alias("avg_temperature"), F.max("max_temperature").alias("max_temperature"),
            (F.sum("vibration") / count).alias("avg_vibration"), F.max("max_vibration").alias("max_vibration"),
            (F.sum("power") / count).alias("avg_power"), F.sum("defects").alias("total_defects"), count.alias("record_count"),
        )
        .select(
            F.lit(period).alias("period"), F.col("period.start").alias("period_start"), F.col("period.end").alias("period_end"), "key.*",
            *S.METRIC_COLUMNS[4:],
        )
    )
