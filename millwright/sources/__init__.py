"""Sources and sinks: the message log (Kafka or a Parquet folder), device
messages, the metrics table and the console preview."""

from millwright.sources.log import read_log, read_messages, write_messages
from millwright.sources.tables import read_table

__all__ = [
    "read_log",
    "read_messages",
    "read_table",
    "write_messages",
]
