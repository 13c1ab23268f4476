"""The detail stream: every log record typed and cleaned, none dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.operators import readings as R
from millwright.sources.sinks import preview_stream


def detail_stream(log_stream: DataFrame) -> DataFrame:
    """Clean readings (23 columns) from log records, one row per record."""
    return R.clean_readings(R.parse_readings(log_stream))


def preview(
    log_stream: DataFrame, rows: int = 3, every: str = "10 seconds", checkpoint: str | None = None
) -> StreamingQuery:
    """Print the first ``rows`` clean readings of each micro-batch."""
    return preview_stream(detail_stream(log_stream), rows, every, checkpoint)
