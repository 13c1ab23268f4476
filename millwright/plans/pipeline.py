"""The end-to-end pipeline: device messages → stamped log → window metrics.

Two checkpointed queries.  *Ingest* filters, validates and stamps device
messages and appends them to the log (rejects go to a quarantine folder).
*Metrics* reads the log and appends lateness-bounded window metrics.  The
stamped records are written once and the metrics are computed from that
log, so record ids never differ between outputs.  Continuous runs use
processing-time triggers and stop together; ``available_now`` runs process
what is there (ingest first, then metrics) and stop, as a scheduler would.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright import schema as S
from millwright.session import ensure_folder, fresh_folder, join_path, use_utc
from millwright.sources.tables import stream_table
from millwright.streaming.bridge import bridge_query
from millwright.streaming.fanout import run_queries
from millwright.plans.streams import metrics_job, metrics_schema

log = logging.getLogger("millwright.pipeline")


@dataclass
class PipelineConfig:
    """Where the pipeline reads, writes and keeps its checkpoints.  With
    ``kafka_servers`` the log is the Kafka topic ``log_topic``; otherwise it
    is a Parquet folder under ``work_folder``."""

    device_folder: str
    work_folder: str
    device_table: str = "device_messages"
    subscription: str = S.SUBSCRIPTION
    log_topic: str = S.LOG_TOPIC
    log_partitions: int = 8
    metrics_table: str = S.METRICS_TABLE
    ingest_every: str = "10 seconds"
    metrics_every: str = "1 minute"
    available_now: bool = True
    window: str = S.WINDOW
    lateness: str = S.LATENESS
    sink_options: dict = field(default_factory=dict)
    kafka_servers: str | None = None

    @property
    def log_folder(self) -> str:
        return join_path(self.work_folder, "log")

    @property
    def quarantine_folder(self) -> str:
        return join_path(self.work_folder, "quarantine")

    @property
    def metrics_folder(self) -> str:
        return join_path(self.work_folder, *self.metrics_table.split("."))

    def checkpoint(self, query: str) -> str:
        return join_path(self.work_folder, "checkpoints", query)


def start_ingest(spark: SparkSession, config: PipelineConfig) -> StreamingQuery:
    messages = stream_table(spark, config.device_folder, config.device_table, S.DEVICE_MESSAGE)
    trigger = {"availableNow": True} if config.available_now else {"processingTime": config.ingest_every}
    return bridge_query(
        messages,
        config.log_folder,
        config.quarantine_folder,
        config.checkpoint("ingest"),
        pattern=config.subscription,
        topic=config.log_topic,
        partitions=config.log_partitions,
        trigger=trigger,
        log_format="kafka" if config.kafka_servers else "parquet",
        kafka_servers=config.kafka_servers,
    )


def start_metrics(spark: SparkSession, config: PipelineConfig) -> StreamingQuery:
    # The pipeline owns its log, so the metrics query reads it from the start.
    common = dict(
        starting_offsets="earliest",
        every=config.metrics_every,
        available_now=config.available_now,
        topic=config.log_topic,
        size=config.window,
        delay=config.lateness,
        **config.sink_options,
    )
    checkpoint = config.checkpoint("metrics")
    if config.kafka_servers:
        return metrics_job(
            spark, config.kafka_servers, config.metrics_folder, checkpoint, source_format="kafka", **common
        )
    # A folder log is created first so the query can watch it while empty.
    ensure_folder(spark, join_path(config.log_folder, "message_log.parquet"))
    return metrics_job(spark, config.log_folder, config.metrics_folder, checkpoint, **common)


def run_pipeline(spark: SparkSession, config: PipelineConfig, run_for: float | None = None) -> DataFrame:
    """Run both queries and return the metrics table afterwards.

    Continuous runs last until either query stops or fails (then both are
    stopped), or for ``run_for`` seconds when given.
    """
    use_utc(spark)
    if config.available_now:
        run_queries([start_ingest(spark, config)], until="all")
        run_queries([start_metrics(spark, config)], until="all")
    else:
        ingest = start_ingest(spark, config)
        metrics = start_metrics(spark, config)
        run_queries([ingest, metrics], until="any", timeout=run_for)
    return spark.read.schema(metrics_schema()).parquet(config.metrics_folder)


def device_to_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The pipeline over stored device messages, to completion."""
    config = PipelineConfig(device_folder=folder, work_folder=fresh_folder(spark, "pipeline"))
    return run_pipeline(spark, config)
