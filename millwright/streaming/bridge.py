"""The bridge as a streaming query: device messages in, log records and a
quarantine of rejected messages out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright import schema as S
from millwright.functions.jsontext import allow_duplicate_keys
from millwright.operators import ingest as I
from millwright.session import join_path
from millwright.sources.log import log_records, write_batch_once, writer_number


def bridge_query(
    messages: DataFrame,
    log_folder: str,
    quarantine_folder: str,
    checkpoint: str,
    *,
    pattern: str = S.SUBSCRIPTION,
    topic: str = S.LOG_TOPIC,
    partitions: int = 8,
    trigger: dict | None = None,
    log_format: str = "parquet",
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Filter, validate and stamp device messages; append accepted ones as
    keyless records of ``topic`` to the log folder and rejected ones, with
    their reason, to the quarantine folder.

    Each micro-batch is stamped once (ids and times are then fixed for both
    outputs) and written to folders named by batch id. A replay of the batch
    after a failure leaves a complete folder as it is: no message is skipped,
    written twice or read twice across restarts.  With ``log_format="kafka"`` the records go to
    ``topic`` on ``kafka_servers`` instead (Kafka's own partitioning and
    offsets; a replayed batch may then repeat records, as Kafka writes are
    at least once).
    """
    if log_format == "kafka" and not kafka_servers:
        raise ValueError("a Kafka log needs kafka_servers")
    spark = messages.sparkSession
    allow_duplicate_keys(spark)
    log = join_path(log_folder, "message_log.parquet")
    writer_id = 0 if log_format == "kafka" else writer_number(spark, log, checkpoint)
    rejects_id = writer_number(spark, quarantine_folder, join_path(checkpoint, "quarantine"))

    def land(batch: DataFrame, batch_id: int) -> None:
        checked = I.checked_and_stamped(I.filter_topics(batch, pattern)).persist()
        try:
            accepted = I.records_for_log(checked.where(F.col("reject_reason").isNull()))
            if log_format == "kafka":
                accepted.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option(
                    "topic", topic
                ).save()
            else:
                out = log_records(accepted, topic, batch_id, partitions, writer_id)
                write_batch_once(out, log, batch_id, writer_id)
            rejected = checked.where(F.col("reject_reason").isNotNull()).select(*batch.columns, "reject_reason")
            write_batch_once(rejected, quarantine_folder, batch_id, rejects_id)
        finally:
            checked.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
