"""Validation of message bytes as JSON.

Spark's JSON readers are lenient: ``from_json`` accepts single quotes and both
``from_json`` and ``try_parse_json`` ignore text after the first value.  The
bridge, however, accepts only text that is exactly one JSON value by the
standard.  ``try_parse_json`` is strict about everything except trailing text,
so a text is exactly one value when it still parses after wrapping it as the
only element of an array (``[text]``) *and* as the value of an object
(``{"v":text}``): text that closes one wrapper early is rejected by the other.
Both checks are built-in expressions and run on the executors.

Duplicate keys must not reject a payload (the last one wins), which needs
``spark.sql.variant.allowDuplicateKeys``; :func:`allow_duplicate_keys` sets it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let variant parsing accept duplicate object keys, the last one winning."""
    if spark.conf.get(DUPLICATE_KEYS_CONF, "false").lower() != "true":
        spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def payload_text(payload: Column) -> Column:
    """Bytes as a string, unchecked (invalid bytes are not rejected here)."""
    return payload.cast("string")


def _wrapped_object(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))


def strict_json(text: Column) -> Column:
    """True when ``text`` is exactly one standard JSON value (surrounding
    white space allowed; NaN, Infinity, single quotes, a byte-order mark and
    trailing text rejected).  NULL text gives false."""
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    in_object = _wrapped_object(text).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def json_kind_is_object(text: Column) -> Column:
    """For text already known to be one JSON value: is that value an object?"""
    return text.rlike(r"^[ \t\n\r]*\{")


def reject_reason(raw: Column, null_reason: bool = False) -> Column:
    """Why ``raw`` bytes are not one UTF-8 JSON object, or NULL when they are.

    Reasons, first match wins: ``null_value`` (only when ``null_reason``),
    ``invalid_utf8``, ``invalid_json``, ``not_an_object``.
    """
    text = payload_text(raw)
    reason = (
        F.when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
        .when(~strict_json(text), F.lit("invalid_json"))
        .when(~json_kind_is_object(text), F.lit("not_an_object"))
    )
    if null_reason:
        return F.when(raw.isNull(), F.lit("null_value")).otherwise(reason)
    return F.when(raw.isNotNull(), reason).otherwise(F.lit("invalid_json"))


def object_variant(text: Column) -> Column:
    """The JSON object in ``text`` as MAP<STRING, VARIANT> (last duplicate key
    wins); NULL when the text is not valid UTF-8 holding exactly one object.

    Two parses per value: the object-wrapped parse doubles as the source of
    the object itself, so the text is not parsed a third time.
    """
    wrapped = _wrapped_object(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inner = F.try_variant_get(wrapped, "$.v", "variant")
    ok = F.is_valid_utf8(text) & wrapped.isNotNull() & in_array.isNotNull() & json_kind_is_object(text)
    return F.when(ok, inner.cast("map<string,variant>"))


NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def variant_kind(value: Column) -> Column:
    """The JSON kind of a variant: ``BIGINT`` (integer literal),
    ``DECIMAL(p,s)`` (literal with a fraction part), ``DOUBLE`` (exponent
    form), ``STRING``, ``BOOLEAN``, ``VOID`` (null), ``OBJECT<...>``,
    ``ARRAY<...>``."""
    return F.schema_of_variant(value)


def is_json_number(value: Column) -> Column:
    kind = variant_kind(value)
    return kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL")


#: Strings that typed parsing reads as a number in a DOUBLE field or a map.
NUMBER_WORDS = ("NaN", "Infinity", "+Infinity", "+INF", "-Infinity", "-INF")


def types_as_double(value: Column) -> Column:
    """Whether typed parsing reads a JSON value as a DOUBLE."""
    word = (variant_kind(value) == "STRING") & F.try_variant_get(value, "$", "string").isin(*NUMBER_WORDS)
    return is_json_number(value) | word


def fits_typed_field(value: Column, spark_type: str) -> Column:
    """Whether a present JSON value keeps its value when typed as
    ``spark_type`` (``double``, ``int``, ``map`` of doubles, ``string``)."""
    if spark_type == "string":
        return F.lit(True)
    if spark_type == "double":
        return types_as_double(value)
    if spark_type == "int":
        whole = F.try_variant_get(value, "$", "bigint")
        return (variant_kind(value) == "BIGINT") & whole.between(-(2**31), 2**31 - 1)
    if spark_type == "map":
        entries = F.map_values(value.cast("map<string,variant>"))
        numeric = F.forall(entries, lambda x: F.is_variant_null(x) | types_as_double(x))
        return variant_kind(value).startswith("OBJECT") & F.coalesce(numeric, F.lit(False))
    raise ValueError(spark_type)


def decodes_as_json(raw: Column) -> Column:
    """True when bytes are UTF-8 text holding one JSON value of any kind, with
    NaN and Infinity accepted as numbers (the rule of a plain JSON decoder).

    Uses the lenient-number JSON reader with single quotes switched off, and
    the same two-wrapper test as :func:`strict_json` to refuse trailing text.
    """
    text = payload_text(raw)
    opts = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", opts)
    as_object = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit(',"ok":true}')), "v string, ok boolean", opts
    )
    ok = (
        raw.isNotNull()
        & F.is_valid_utf8(text)
        & as_array.isNotNull()
        & (F.size(as_array) == 1)
        & F.coalesce(as_object.getField("ok"), F.lit(False))
    )
    return F.coalesce(ok, F.lit(False))
