"""How the fields and JSON types of log records change from hour to hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.functions.jsontext import allow_duplicate_keys, object_variant, payload_text, variant_kind
from millwright.session import checkpoint_root

HOUR = 3600
NO_FIELDS = r"^[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*$"


def _json_kind(value: Column) -> Column:
    kind = variant_kind(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def _fields(objects: DataFrame, entries: Column) -> DataFrame:
    """The fields of each object (hour, path, bare): hour, path, kind and value.

    A ``bare`` object has no fields; it gives one row without path and kind.
    """
    return (
        objects.select("hour", "path", "bare", F.explode_outer(entries).alias("key", "value"))
        .where(F.col("key").isNotNull() | F.col("bare"))
        .select(
            "hour",
            F.concat("path", F.array("key")).alias("path"),
            F.when(F.col("key").isNotNull(), _json_kind(F.col("value"))).alias("kind"),
            "value",
        )
    )


def field_counts(log_df: DataFrame, topic: str = S.LOG_TOPIC) -> DataFrame:
    """Records per hour (hours since the epoch), field path and JSON kind.

    Only records whose value is one UTF-8 JSON object count. Objects are entered at every
    depth, arrays are not, and of duplicate keys the last counts. Records without any
    field are counted under a NULL kind. Each level of nesting takes one pass, over the
    objects found in the level above.
    """
    allow_duplicate_keys(log_df.sparkSession)
    checkpoint_root(log_df.sparkSession)
    text = payload_text(F.col("value"))
    records = log_df.where(F.col("topic") == topic).select(
        F.floor(F.col("timestamp").cast("long") / HOUR).alias("hour"),
        F.array().cast("array<string>").alias("path"),
        F.coalesce(text.rlike(NO_FIELDS), F.lit(False)).alias("bare"),
        "value",
    )
    fields, levels = _fields(records, object_variant(text)), []
    # Records with a single opening brace hold no further object.
    inner = _fields(records.where(text.rlike(r"\{[^{]*\{")), object_variant(text))
    while True:
        levels.append(fields.groupBy("hour", "path", "kind").agg(F.count(F.lit(1)).alias("records")))
        nested = inner.where("kind = 'object'").select("hour", "path", F.lit(False).alias("bare"), "value").checkpoint()
        if nested.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        fields = inner = _fields(nested, F.col("value").cast("map<string,variant>"))


def payload_schema_drift(log_df: DataFrame, topic: str = S.LOG_TOPIC) -> DataFrame:
    """Per hour, field path and JSON kind: the records that carry it in that hour and in
    the clock hour before. Fields that vanished have 0 ``records``, new ones 0
    ``previous_records``. Hours without any readable record are left out."""
    counts = field_counts(log_df, topic).checkpoint()
    none = F.lit(0).cast("long")
    both = F.inline(
        F.array(
            F.struct(F.col("hour").alias("at"), F.col("records").alias("now"), none.alias("before")),
            F.struct((F.col("hour") + 1).alias("at"), none.alias("now"), F.col("records").alias("before")),
        )
    )
    compared = (
        counts.where("kind IS NOT NULL")
        .select("path", "kind", both)
        .groupBy("at", "path", "kind")
        .agg(F.sum("now").alias("records"), F.sum("before").alias("previous_records"))
    )
    hours = counts.select(F.col("hour").alias("at")).distinct()
    return compared.join(hours, "at", "left_semi").select(
        F.timestamp_seconds(F.col("at") * HOUR).alias("hour"), "path", "kind", "records", "previous_records"
    )
