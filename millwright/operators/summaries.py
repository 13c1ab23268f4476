"""Small summaries per window and location that answer questions about any range.

A summary holds mergeable sketches: one of the machines seen and one of each measure's
values. A range of any length is answered by merging the summaries of its windows, so
its cost depends on the number of windows, not on the number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright import schema as S

#: Result column: the measure and the percentile it holds.
PERCENTILES: dict[str, tuple[str, float]] = {
    "temperature_p50": ("temperature", 0.5),
    "temperature_p95": ("temperature", 0.95),
    "vibration_p95": ("vibration", 0.95),
    "power_p95": ("power_consumption_kw", 0.95),
}
MEASURES: tuple[str, ...] = tuple(dict.fromkeys(measure for measure, _ in PERCENTILES.values()))
#: Size of the value sketches: ranks are off by less than 1% with 99% confidence.
VALUES_KEPT = 400
#: Size of the machine sketches, as a power of two: exact up to about 8,000 machines, then within 3%.
MACHINES_KEPT = 14


def window_summaries(readings: DataFrame, size: str = S.WINDOW) -> DataFrame:
    """One summary per tumbling window and location: window_start, location, readings,
    the sketch ``machines`` and one sketch per measure.

    Readings without event time are left out. NULL measures count as 0, NaN is left out.
    """
    time = F.col(S.EVENT_TIME).cast("long")
    start = F.timestamp_seconds(time - F.pmod(time, F.lit(S.window_seconds(size))))
    # Ids are hashed first, as the sketches pass over empty strings.
    machine = F.when(F.col("machine_id").isNotNull(), F.xxhash64("machine_id"))

    def values(measure: str) -> Column:
        value = F.coalesce(F.col(measure).cast("double"), F.lit(0.0))
        return F.kll_sketch_agg_double(F.when(~F.isnan(value), value), VALUES_KEPT).alias(measure)

    return (
        readings.where(F.col(S.EVENT_TIME).isNotNull())
        .groupBy(start.alias("window_start"), "location")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.theta_sketch_agg(machine, MACHINES_KEPT).alias("machines"),
            *map(values, MEASURES),
        )
    )


def range_summary(summaries: DataFrame, ranges: Sequence[tuple[int, int]], size: str = S.WINDOW) -> DataFrame:
    """Readings, machines and percentiles per range and location, from ``window_summaries``.

    ``ranges`` are (start, end) in epoch seconds, end excluded, at borders of windows.
    ``silent_machines`` were seen at the location in the equally long range just before,
    but not in this one. Locations without readings in a range have no row for it.
    """
    if any(start >= end or start % S.window_seconds(size) or end % S.window_seconds(size) for start, end in ranges):
        raise ValueError(f"ranges must start and end at borders of windows of {size}")
    if not ranges:
        raise ValueError("no range given")
    at = F.col("window_start").cast("long")
    asked = F.array(*[F.struct(F.lit(s).cast("long").alias("start"), F.lit(e).cast("long").alias("end")) for s, e in ranges])
    touched = F.filter(asked, lambda r: (at >= 2 * r["start"] - r["end"]) & (at < r["end"]))
    earliest, latest = min(2 * s - e for s, e in ranges), max(e for _, e in ranges)
    placed = (
        summaries.where(F.col("window_start") >= F.timestamp_seconds(F.lit(earliest)))
        .where(F.col("window_start") < F.timestamp_seconds(F.lit(latest)))
        .select("*", F.inline(touched))
    )
    inside = F.col("window_start").cast("long") >= F.col("start")
    merged = (
        placed.groupBy("start", "end", "location")
        .agg(
            F.sum(F.when(inside, F.col("readings"))).alias("readings"),
            F.theta_union_agg(F.when(inside, F.col("machines")), MACHINES_KEPT).alias("now"),
            F.theta_union_agg(F.when(~inside, F.col("machines")), MACHINES_KEPT).alias("before"),
            *[F.kll_merge_agg_double(F.when(inside, F.col(m)), VALUES_KEPT).alias(m) for m in MEASURES],
        )
        .where("readings > 0")
    )

    def percentile(measure: str, share: float) -> Column:
        return F.when(F.kll_sketch_get_n_double(measure) > 0, F.kll_sketch_get_quantile_double(measure, F.lit(share)))

    return merged.select(
        F.timestamp_seconds("start").alias("range_start"),
        F.timestamp_seconds("end").alias("range_end"),
        "location",
        "readings",
        F.theta_sketch_estimate("now").alias("machines"),
        F.theta_sketch_estimate(F.theta_difference("before", "now")).alias("silent_machines"),
        *[percentile(measure, share).alias(name) for name, (measure, share) in PERCENTILES.items()],
    )
