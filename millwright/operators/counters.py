"""Hourly totals of what machines count and use: output, running hours and energy.

A machine's rows are dealt by machine and hour, so a busy one never fills a task. What
passes from hour to hour is one row each: the hour's last value, or its first moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.operators.machines import deduplicated_readings

HOUR = 3600
#: Counters of a reading and the names of their hourly increases.
COUNTERS = {"production_count": "units_produced", "runtime_hours": "hours_run"}


def _placed(readings: DataFrame, *columns: str) -> DataFrame:
    """Rows with a machine and an event time, with their ``hour`` and their ``place`` in time."""
    time = F.col(S.EVENT_TIME).cast("long")
    return readings.where(F.col("machine_id").isNotNull() & F.col(S.EVENT_TIME).isNotNull()).select(
        "machine_id",
        F.floor(time / HOUR).alias("hour"),
        time.alias("time"),
        F.struct(time, "processing_timestamp", "record_id").alias("place"),
        *columns,
    )


def machine_output_hourly(readings: DataFrame) -> DataFrame:
    """Units produced and hours run per machine and hour, from counters that may start over.

    Every reading counts once, however often it was delivered. A value below the one
    before it means that the counter was reset, and then counts in full. A machine's
    first value adds nothing. NULL values are passed over. An increase belongs to the
    hour of its own reading, however long ago the value before was.
    """
    rows = _placed(deduplicated_readings(readings), *COUNTERS)
    hour = Window.partitionBy("machine_id", "hour").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    increase = lambda value, before: F.when(value < before, value).otherwise(value - before)
    steps = rows.select("*", *(increase(F.col(c).cast("long"), F.last(c, ignorenulls=True).over(hour)).alias(f"{c}_step") for c in COUNTERS))
    ends: list[Column] = []
    for c in COUNTERS:
        known = F.when(F.col(c).isNotNull(), F.col("place"))
        ends += [F.sum(f"{c}_step").alias(f"{c}_inside"), F.min_by(c, known).cast("long").alias(f"{c}_first"), F.max_by(c, known).alias(f"{c}_last")]
    hours = steps.groupBy("machine_id", "hour").agg(F.count(F.lit(1)).alias("readings"), *ends)
    # One row per machine and hour from here on.
    earlier = Window.partitionBy("machine_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = [
        (
            F.coalesce(F.col(f"{c}_inside"), F.lit(0))
            + F.coalesce(increase(F.col(f"{c}_first"), F.last(f"{c}_last", ignorenulls=True).over(earlier)), F.lit(0))
        ).alias(name)
        for c, name in COUNTERS.items()
    ]
    return hours.select("machine_id", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"), "readings", *totals)


def machine_energy_hourly(readings: DataFrame, longest_hold: int = 600) -> DataFrame:
    """Energy used per machine and hour in kWh, and the seconds for which the power is known.

    A power reading holds until the machine's next one, but ``longest_hold`` seconds at
    most; after that the power is unknown and adds nothing. Of readings with the same
    event time the one processed last holds. NULL, NaN and infinite power is left out.
    """
    power = F.col("power_consumption_kw")
    rows = _placed(readings.where(power.isNotNull() & ~F.isnan(power) & (F.abs(power) < float("inf"))), "power_consumption_kw")
    hour = Window.partitionBy("machine_id", "hour")
    timed = rows.withColumn("next", F.lead("time").over(hour.orderBy("place"))).withColumn("opened", F.min("time").over(hour))
    # Each hour's last reading holds into the next hour that has readings.
    following = F.lead("opened").over(Window.partitionBy("machine_id").orderBy("hour"))
    last = timed.where(F.col("next").isNull()).withColumn("next", following)
    held = timed.where(F.col("next").isNotNull()).unionByName(last).select(
        "machine_id", "power_consumption_kw", "time", F.least(F.col("next"), F.col("time") + longest_hold).alias("until")
    )
    hours = F.explode(F.sequence(F.floor(F.col("time") / HOUR), F.floor((F.col("until") - 1) / HOUR))).alias("hour")
    seconds = F.least("until", (F.col("hour") + 1) * HOUR) - F.greatest("time", F.col("hour") * HOUR)
    return (
        held.where("until > time")
        .select("*", hours)
        .groupBy("machine_id", "hour")
        .agg((F.sum(F.col("power_consumption_kw") * seconds) / HOUR).alias("energy_kwh"), F.sum(seconds).alias("covered_seconds"))
        .select("machine_id", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"), "energy_kwh", "covered_seconds")
    )
