"""Field lists, types and defaults of machine readings and window metrics.

A reading is one JSON object sent by a machine: twenty device fields followed
by three fields the bridge adds (``record_id``, ``source_topic``,
``processing_timestamp``).  Every field is nullable; the schema is fixed on
read and never inferred, so a message with an unexpected shape still yields a
row (with NULLs) instead of failing the stream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Reading fields, in the order the devices and the bridge define them.
READING = T.StructType(
    [
        T.StructField("machine_id", T.StringType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("vibration", T.DoubleType(), True),
        T.StructField("runtime_hours", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("timestamp", T.IntegerType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("operator_id", T.StringType(), True),
        T.StructField("power_consumption_kw", T.DoubleType(), True),
        T.StructField("last_maintenance_date", T.IntegerType(), True),
        T.StructField("maintenance_due_date", T.IntegerType(), True),
        T.StructField("production_count", T.IntegerType(), True),
        T.StructField("error_code", T.StringType(), True),
        T.StructField("error_description", T.StringType(), True),
        T.StructField("motor_current_amps", T.DoubleType(), True),
        T.StructField("ambient_humidity", T.IntegerType(), True),
        T.StructField("defect_count", T.IntegerType(), True),
        T.StructField("bearing_wear_mm", T.DoubleType(), True),
        T.StructField("gps_coordinates", T.MapType(T.StringType(), T.DoubleType()), True),
        T.StructField("energy_cost_estimate", T.DoubleType(), True),
        T.StructField("record_id", T.StringType(), True),
        T.StructField("source_topic", T.StringType(), True),
        T.StructField("processing_timestamp", T.IntegerType(), True),
    ]
)

READING_FIELDS: tuple[str, ...] = tuple(f.name for f in READING.fields)

# The ten measures that are zero-filled before aggregation, in field order.
MEASURES: tuple[str, ...] = (
    "temperature",
    "vibration",
    "runtime_hours",
    "power_consumption_kw",
    "production_count",
    "motor_current_amps",
    "ambient_humidity",
    "defect_count",
    "bearing_wear_mm",
    "energy_cost_estimate",
)

# Epoch-second fields that become TIMESTAMP on cleaning; ``timestamp`` is the
# event time and is renamed ``event_timestamp``.
EPOCH_FIELDS: tuple[str, ...] = (
    "timestamp",
    "last_maintenance_date",
    "maintenance_due_date",
    "processing_timestamp",
)
EVENT_TIME = "timestamp"
CLEAN_EVENT_TIME = "event_timestamp"

# Bridge envelope keys, overwritten on every stamped message.
ENVELOPE_KEYS: tuple[str, ...] = ("record_id", "source_topic", "processing_timestamp")

# Defaults of the streaming job.
LOG_TOPIC = "machine-data"
SUBSCRIPTION = "machine/#"
WINDOW = "5 minutes"
LATENESS = "10 minutes"
GROUP_KEYS: tuple[str, ...] = ("machine_id", "location")
METRICS_TABLE = "machine_sensor_data.aggregated_metrics"
MONITOR_GROUP = "topic-monitor"

# The fields the window metrics read; the metrics path parses only these.
METRIC_INPUTS: tuple[str, ...] = (
    "machine_id",
    "location",
    "timestamp",
    "temperature",
    "vibration",
    "power_consumption_kw",
    "defect_count",
)

METRIC_COLUMNS: tuple[str, ...] = (
    "window_start",
    "window_end",
    "machine_id",
    "location",
    "avg_temperature",
    "max_temperature",
    "avg_vibration",
    "max_vibration",
    "avg_power",
    "total_defects",
    "record_count",
)

# Columns of the log frame (the record layout of a Kafka topic).
LOG_FRAME = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
LOG_COLUMNS: tuple[str, ...] = tuple(f.name for f in LOG_FRAME.fields)

# Columns of a device message as the bridge receives it.
DEVICE_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("payload", T.BinaryType(), True),
        T.StructField("qos", T.IntegerType(), True),
        T.StructField("dup", T.BooleanType(), True),
        T.StructField("retain", T.BooleanType(), True),
        T.StructField("packet_id", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

OFFSET_COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("committed_offset", T.LongType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
        T.StructField("metadata", T.StringType(), True),
    ]
)


def subset(names) -> T.StructType:
    """The reading schema restricted to ``names``, in reading order."""
    wanted = set(names)
    return T.StructType([f for f in READING.fields if f.name in wanted])


def window_seconds(duration: str) -> int:
    """Seconds in a duration literal such as ``"5 minutes"`` or ``"1 hour"``."""
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(amount) * scale
