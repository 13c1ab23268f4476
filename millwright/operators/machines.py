"""What each machine did: readings without copies, status episodes, unusual values.

One machine may send a third of all readings. Its rows are therefore dealt by
machine and stretch of time, so that no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millwright import schema as S

# The bridge sets these anew for every delivery of a reading.
DELIVERY_FIELDS: tuple[str, ...] = ("processing_timestamp", "record_id")

ALERT_MEASURES: tuple[str, ...] = ("temperature", "vibration", "power_consumption_kw")


def deduplicated_readings(readings: DataFrame) -> DataFrame:
    """Each reading once: of the rows equal in all but their delivery fields, the
    one processed first (ties: the smaller record id).

    NULL equals NULL, NaN equals NaN and 0.0 equals -0.0; maps compare by their
    entries in any order.
    """
    fields = [f for f in S.READING.fields if f.name not in DELIVERY_FIELDS]
    keys = [
        (F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, T.MapType) else F.col(f.name)).alias(f"_{f.name}")
        for f in fields
    ]
    # Equal doubles and maps may still be written differently, so the row that stays brings its own.
    own = [f.name for f in fields if isinstance(f.dataType, (T.DoubleType, T.MapType))] + list(DELIVERY_FIELDS)
    order = [c for name in DELIVERY_FIELDS for c in (F.col(name).isNull(), F.col(name))]
    first = F.min_by(F.struct(*own), F.struct(*order)).alias("_first")
    return readings.groupBy(*keys).agg(first).select(
        *[F.col(f"_first.{n}" if n in own else f"_{n}").alias(n) for n in S.READING_FIELDS]
    )


def status_episodes(readings: DataFrame, longest_silence: int = 600, block: int = 3600) -> DataFrame:
    """Stretches of successive readings of a machine with the same status and no
    silence of more than ``longest_silence`` seconds, each with the seconds until
    the machine's next reading (NULL for its last).

    Stretches are formed within blocks of ``block`` seconds. Only the first and the
    last of each block can go on in another one, so only these are joined up across
    blocks: two rows per machine and block at most.
    """
    time = F.col(S.EVENT_TIME).cast("long")
    rows = readings.where(F.col("machine_id").isNotNull() & F.col(S.EVENT_TIME).isNotNull()).select(
        "machine_id",
        "status",
        F.floor(time / block).alias("block"),
        F.struct(time.alias("time"), "processing_timestamp", "record_id").alias("place"),
        time.alias("started"),
        time.alias("ended"),
        F.lit(None).cast("long").alias("next"),
        F.lit(True).alias("opens"),
        F.lit(1).cast("long").alias("readings"),
    )
    inside = Window.partitionBy("machine_id", "block").orderBy("place")
    parts = (
        _stretches(rows, ["machine_id", "block"], longest_silence)
        .withColumn("next", F.lead("started").over(inside))
        .withColumn("opens", F.lag("started").over(inside).isNull())
    )
    at_border = F.col("opens") | F.col("next").isNull()
    following = F.lead("started").over(Window.partitionBy("machine_id").orderBy("place"))
    borders = parts.where(at_border).withColumn("next", F.coalesce("next", following))
    columns = ["machine_id", "status", "started", "ended", "readings", "next"]
    whole = parts.where(~at_border).select(*columns).unionByName(
        _stretches(borders, ["machine_id"], longest_silence).select(*columns)
    )
    return whole.select(
        "machine_id",
        "status",
        F.timestamp_seconds("started").alias("started_at"),
        F.timestamp_seconds("ended").alias("ended_at"),
        "readings",
        (F.col("next") - F.col("ended")).alias("gap_seconds"),
    )


def _stretches(parts: DataFrame, within: Sequence[str], longest_silence: int) -> DataFrame:
    """Successive parts of equal status, without a long silence between them, as one.
    A part that doesn't open its block never goes on from the one before."""
    ordered = Window.partitionBy(*within).orderBy("place")
    breaks = (
        ~F.col("opens")
        | ~F.col("status").eqNullSafe(F.lag("status").over(ordered))
        | (F.col("started") - F.lag("ended").over(ordered) > longest_silence)
    )
    return (
        parts.withColumn("_breaks", F.coalesce(breaks, F.lit(False)).cast("int"))
        .withColumn("_stretch", F.sum("_breaks").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*within, "_stretch", "status")
        .agg(
            F.min("place").alias("place"),
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.max_by("next", "place").alias("next"),
            F.sum("readings").alias("readings"),
        )
        .drop("_stretch")
    )


def reading_anomalies(
    readings: DataFrame,
    measures: Sequence[str] = ALERT_MEASURES,
    span: int = 3600,
    deviations: float = 3.0,
    least: int = 10,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Values further than ``deviations`` standard deviations from the mean of the
    same machine's values in the ``span`` seconds before.

    NULL, NaN and infinite values take no part. A value needs ``least`` earlier ones
    to be judged, and must pass the limit by more than ``tolerance``, so rounding
    raises no alert on a constant measure.

    Time is cut into blocks of ``span`` seconds. The values before a reading are then
    the start of its own block and the end of the block before, which enters the
    reading's block moved on by ``span``. Both are running aggregates, so the work
    doesn't grow with the number of values in a span.
    """
    time = F.col(S.EVENT_TIME).cast("long")
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    values = (
        readings.where(F.col("machine_id").isNotNull() & F.col(S.EVENT_TIME).isNotNull())
        .select("record_id", "machine_id", "location", time.alias("time"), F.inline(pairs))
        .where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    )
    moved = F.explode(F.array(F.lit(False), F.lit(True))).alias("moved")
    placed = values.select("*", moved).withColumn("at", F.col("time") + F.when(F.col("moved"), span).otherwise(0))
    block = Window.partitionBy("machine_id", "measure", F.floor(F.col("at") / span))
    earlier = block.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # Newest first: values of the block before that are at most ``span`` seconds old.
    recent = block.orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, 0)

    def summary(moved: bool, rows) -> Column:
        value = F.when(F.col("moved") == moved, F.col("value"))
        return F.struct(
            F.count(value).over(rows).alias("n"),
            F.coalesce(F.avg(value).over(rows), F.lit(0.0)).alias("mean"),
            F.coalesce(F.var_pop(value).over(rows), F.lit(0.0)).alias("variance"),
        )

    n = F.col("n")
    both = placed.select("*", summary(False, earlier).alias("own"), summary(True, recent).alias("last")).where(
        ~F.col("moved") & (F.col("own.n") + F.col("last.n") >= max(least, 2))
    )
    mean = (F.col("own.n") * F.col("own.mean") + F.col("last.n") * F.col("last.mean")) / n
    squares = (
        F.col("own.n") * F.col("own.variance")
        + F.col("last.n") * F.col("last.variance")
        + F.pow(F.col("own.mean") - F.col("last.mean"), 2) * F.col("own.n") * F.col("last.n") / n
    )
    judged = (
        both.withColumn("n", F.col("own.n") + F.col("last.n"))
        .withColumn("mean", mean)
        .withColumn("reach", F.sqrt(squares / (n - 1)) * deviations)
    )
    away = F.col("value") - F.col("mean")
    return judged.where(F.abs(away) > F.col("reach") + tolerance).select(
        "record_id",
        "machine_id",
        "location",
        F.timestamp_seconds("time").alias("event_time"),
        "measure",
        "value",
        F.col("mean").alias("baseline_mean"),
        (F.col("mean") + F.signum(away) * F.col("reach")).alias("breached_limit"),
        n.alias("baseline_count"),
    )
