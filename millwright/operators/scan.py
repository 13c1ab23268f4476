"""Running (prefix) maxima and minima over an ordered key, computed in two
levels so no single task holds the whole input, nor all rows of one hot
partition key.

The ordering key's range is cut into blocks.  Within a block a window
partitioned by (partition keys, block) computes the running value; the
value carried in from earlier blocks comes from a window over one aggregate
row per (partition keys, block), whose size is the key span divided by the
block size, independent of the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_extreme(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    how: str = "max",
    inclusive: bool = False,
    descending: bool = False,
    block: int = 3600,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = max (or min) of ``value`` over the rows of the same
    ``partition_by`` group whose ``key`` is before this row's key (``<``
    or, with ``inclusive``, ``<=``; with ``descending`` the order is
    reversed: ``>`` / ``>=``).

    ``key`` must be an integer column; NULL ``value`` rows are ignored.
    Rows with no earlier row get NULL.
    """
    agg = F.max if how == "max" else F.min
    pick = F.greatest if how == "max" else F.least
    groups = list(partition_by)
    k = F.col(key).cast("long")
    order = -k if descending else k
    frame = df.withColumn("_order", order).withColumn("_block", F.floor(F.col("_order") / F.lit(block)))

    upper = 0 if inclusive else -1
    within = (
        Window.partitionBy(*groups, "_block").orderBy("_order").rangeBetween(Window.unboundedPreceding, upper)
    )
    frame = frame.withColumn("_inner", agg(F.col(value)).over(within))

    blocks = frame.groupBy(*groups, "_block").agg(agg(F.col(value)).alias("_bvalue"))
    # One row per block of the key span (per group): bounded by span / block.
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*groups, "_block", agg(F.col("_bvalue")).over(before).alias("_carry"))
    joined = frame.join(carry, [*groups, "_block"], "left") if not groups else frame.join(
        carry,
        [frame[g].eqNullSafe(carry[g]) for g in groups] + [frame["_block"] == carry["_block"]],
        "left",
    ).drop(*[carry[g] for g in groups], carry["_block"])
    result = pick(F.col("_inner"), F.col("_carry")).alias(out)
    return joined.select(*[F.col(c) for c in df.columns], result)
