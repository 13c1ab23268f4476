"""Epoch-second and event-time window arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_to_timestamp(seconds: Column) -> Column:
    """The instant ``seconds`` after 1970-01-01 00:00 UTC, independent of the
    session time zone; NULL stays NULL."""
    return F.timestamp_seconds(seconds)


def window_start_seconds(seconds: Column, size_seconds: int) -> Column:
    """Start (epoch seconds) of the epoch-aligned half-open tumbling window
    holding ``seconds``; negative times round down as well."""
    s = seconds.cast("long")
    return s - F.pmod(s, F.lit(size_seconds))
