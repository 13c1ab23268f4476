"""Column expressions shared by the operators; all are built-in Spark SQL
expressions evaluated on the executors."""

from millwright.functions.jsontext import (
    allow_duplicate_keys,
    decodes_as_json,
    fits_typed_field,
    json_kind_is_object,
    object_variant,
    payload_text,
    reject_reason,
    strict_json,
    variant_kind,
)
from millwright.functions.keys import normal_form
from millwright.functions.timecols import epoch_to_timestamp, window_start_seconds

__all__ = [
    "allow_duplicate_keys",
    "decodes_as_json",
    "epoch_to_timestamp",
    "fits_typed_field",
    "json_kind_is_object",
    "normal_form",
    "object_variant",
    "payload_text",
    "reject_reason",
    "strict_json",
    "variant_kind",
    "window_start_seconds",
]
