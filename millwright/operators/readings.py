"""Typing and cleaning of readings.

The log's values are UTF-8 JSON; :func:`parse_readings` types them with the
fixed reading schema.  Typing is permissive: a field of the wrong kind
becomes NULL on its own, a value that is not an object yields an all-NULL
row, and no row is ever dropped.  :func:`clean_readings` then zero-fills the
measures and turns epoch seconds into timestamps.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright import schema as S
from millwright.functions.timecols import epoch_to_timestamp


def parse_readings(
    df: DataFrame, schema: StructType = S.READING, value: str = "value", keep: Iterable[str] = ()
) -> DataFrame:
    """Bytes → string → typed struct → one column per schema field.

    The log metadata is dropped; a NULL or undecodable value gives a row of
    NULLs.  Pass a narrower ``schema`` when only some fields are needed: the
    JSON reader then skips the others.
    """
    parsed = F.from_json(F.col(value).cast("string"), schema)
    # Expanded through a generator: a later filter on a parsed field (such as
    # "has an event time") then stays above the parse instead of being pushed
    # below it as a second JSON parse of every record.  A NULL struct still
    # yields one row of NULLs.
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(parsed)))


def with_event_time(df: DataFrame, source: str = S.EVENT_TIME, name: str = "event_time") -> DataFrame:
    """Add the event time as TIMESTAMP next to its epoch-second column."""
    return df.withColumn(name, epoch_to_timestamp(F.col(source)))


def register_view(df: DataFrame, name: str = "machine_data") -> DataFrame:
    """Expose ``df`` to SQL as the temporary view ``name``; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def epochs_to_timestamps(
    df: DataFrame, mapping: Mapping[str, str] | Iterable[str] = S.EPOCH_FIELDS
) -> DataFrame:
    """Convert epoch-second columns to TIMESTAMP instants.

    ``mapping`` lists the columns, or maps each source column to its output
    name (``{"timestamp": "event_timestamp"}`` renames in place).  Column
    order is kept.
    """
    names = dict(mapping) if isinstance(mapping, Mapping) else {c: c for c in mapping}
    cols = [
        epoch_to_timestamp(F.col(c)).alias(names[c]) if c in names else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULL with a default (zero by default) in the measures.

    Uses ``coalesce`` rather than ``fillna``, which would also replace NaN;
    NaN is a value here and is kept.
    """
    if defaults is None:
        defaults = {m: 0 for m in S.MEASURES if m in df.columns}
    dtypes = dict(df.dtypes)
    cols = [
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(dtypes[c])).alias(c) if c in defaults else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


CLEAN_ORDER: tuple[str, ...] = tuple(
    S.CLEAN_EVENT_TIME if f == S.EVENT_TIME else f for f in S.READING_FIELDS
)


def clean_readings(df: DataFrame) -> DataFrame:
    """Zero-filled measures, epochs as timestamps, ``timestamp`` renamed
    ``event_timestamp``, reading column order.  No row is removed."""
    rename = {c: c for c in S.EPOCH_FIELDS}
    rename[S.EVENT_TIME] = S.CLEAN_EVENT_TIME
    out = epochs_to_timestamps(fill_defaults(df.select(*S.READING_FIELDS)), rename)
    return out.select(*CLEAN_ORDER)
