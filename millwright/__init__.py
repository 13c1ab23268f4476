"""millwright: machine-telemetry processing on Spark.

Devices publish JSON readings; a bridge validates and stamps them into a log
topic; readings are typed, cleaned and rolled up into five-minute event-time
metrics per machine and location, with a bounded lateness.  Every step is a
DataFrame transformation that runs on tables and on Structured Streaming
sources alike.
"""

__version__ = "0.1.0"
