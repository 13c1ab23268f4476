"""Batch and streaming reads of stored tables."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of the Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet files at ``path`` and in folders below it, or None if nothing
    has been written there. Any other failure is raised."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name``.

    ``<folder>/<name>.parquet`` may be one file (then the folder is watched
    for files of exactly that name) or a folder of part files that grows as
    new files land in it.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    # A growing folder may hold files in sub-folders (one per write).
    return reader.option("recursiveFileLookup", "true").parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows
    (counted first); otherwise unchanged, so the join shuffles instead."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
