"""Repairs of a metrics table that a stream appends to.

The stream's sink keeps a list of its own files, so nobody else can replace rows in
them. A repair is stored beside them instead: the event-time range it replaces and
the range's new rows. Readers take the range from its newest repair and everything
else from the stream, which may go on appending.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.session import join_path
from millwright.sources.log import write_batch_once
from millwright.sources.tables import read_if_there

REPAIRS = "_repairs"


def replace_range(rows: DataFrame, table: str, start: int, end: int) -> None:
    """Let ``rows`` stand for all windows of ``table`` within ``[start, end]`` (epoch
    seconds). Without rows the range becomes empty. A table that can't be read is an
    error and stays as it is."""
    spark = rows.sparkSession
    spark.read.schema(rows.schema).parquet(table)
    number = time.time_ns() // 1000
    # One row says which range is replaced, also when there is nothing to put there.
    row = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    notice = spark.range(1).select(F.lit(None).cast(rows.schema).alias("row"))
    repair = rows.select(row).unionByName(notice).select(
        "row",
        F.timestamp_seconds(F.lit(start)).alias("repaired_from"),
        F.timestamp_seconds(F.lit(end)).alias("repaired_until"),
        F.lit(number).alias("repair"),
    )
    write_batch_once(repair, join_path(table, REPAIRS), number)


def read_repaired(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table with its repairs. Each window comes from the newest repair that covers
    it, or else from the stream."""
    streamed = spark.read.schema(schema).parquet(table)
    repairs = read_if_there(spark, join_path(table, REPAIRS))
    if repairs is None:
        return streamed
    # One row per repair ever made, whatever the size of the table.
    ranges = repairs.where(F.col("row").isNull()).select("repaired_from", "repaired_until", F.col("repair").alias("newer"))
    rows = streamed.withColumn("repair", F.lit(0).cast("long")).unionByName(
        repairs.where(F.col("row").isNotNull()).select("row.*", "repair")
    )
    replaced = (
        (F.col("window_start") >= F.col("repaired_from"))
        & (F.col("window_end") <= F.col("repaired_until"))
        & (F.col("newer") > F.col("repair"))
    )
    return rows.join(ranges, replaced, "left_anti").select(schema.names)
