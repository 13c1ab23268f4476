"""Plain-Python statements of the ingest and log-report rules, used as
brute-force checks on small tables."""

from __future__ import annotations

import json
import re

READING_TYPES = {
    "machine_id": "string", "temperature": "double", "vibration": "double", "runtime_hours": "int",
    "status": "string", "timestamp": "int", "location": "string", "operator_id": "string",
    "power_consumption_kw": "double", "last_maintenance_date": "int", "maintenance_due_date": "int",
    "production_count": "int", "error_code": "string", "error_description": "string",
    "motor_current_amps": "double", "ambient_humidity": "int", "defect_count": "int",
    "bearing_wear_mm": "double", "gps_coordinates": "map", "energy_cost_estimate": "double",
    "record_id": "string", "source_topic": "string", "processing_timestamp": "int",
}


def _no_constants(name):
    raise ValueError(f"non-standard number {name}")


def strict_loads(text: str):
    """One standard JSON value (NaN and Infinity refused)."""
    return json.loads(text, parse_constant=_no_constants)


def reject_reason(raw: bytes | None, null_reason: bool = False) -> str | None:
    if raw is None:
        return "null_value" if null_reason else "invalid_json"
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        value = strict_loads(text)
    except (ValueError, RecursionError):
        return "invalid_json"
    return None if isinstance(value, dict) else "not_an_object"


def decodable(raw: bytes | None) -> bool:
    """UTF-8 text holding one JSON value of any kind, NaN and Infinity allowed."""
    if raw is None:
        return False
    try:
        json.loads(bytes(raw).decode("utf-8"))
        return True
    except (ValueError, UnicodeDecodeError, RecursionError):
        return False


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _types_as_double(v) -> bool:
    return _is_number(v) or v in ("NaN", "Infinity", "+Infinity", "+INF", "-Infinity", "-INF")


def mistyped(kind: str, v) -> bool:
    """Would typed parsing turn this present, non-null value into NULL?"""
    if kind == "string":
        return False
    if kind == "double":
        return not _types_as_double(v)
    if kind == "int":
        return not (isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31)
    if kind == "map":
        return not (isinstance(v, dict) and all(x is None or _types_as_double(x) for x in v.values()))
    raise ValueError(kind)


def objects(values):
    """Parsed objects among log values that are one UTF-8 JSON object."""
    for raw in values:
        if reject_reason(raw, null_reason=True) is None:
            yield strict_loads(bytes(raw).decode("utf-8"))


_SPACE = re.compile("[\\s\\u0085\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def normal_form(value: str) -> str:
    return _SPACE.sub(" ", value).strip(" ").lower() if value is not None else None
