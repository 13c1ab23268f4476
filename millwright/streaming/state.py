"""Every machine's newest reading, kept up to date from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright import schema as S
from millwright.operators.readings import CLEAN_ORDER, clean_readings
from millwright.session import join_path, remove_folder
from millwright.sources.log import write_batch_once, writer_number


def newest_readings(readings: DataFrame) -> DataFrame:
    """One clean reading per machine: the largest event time, then the larger
    processing time, then the larger record id. Late readings never replace a
    newer one, so neither arrival order nor batching matters."""
    clean = clean_readings(readings).where(F.col("machine_id").isNotNull() & F.col(S.CLEAN_EVENT_TIME).isNotNull())
    age = F.struct(S.CLEAN_EVENT_TIME, "processing_timestamp", "record_id")
    newest = clean.groupBy("machine_id").agg(F.max_by(F.struct(*CLEAN_ORDER), age).alias("newest"))
    return newest.select("newest.*")


def maintain_current_state(
    readings: DataFrame, table: str, checkpoint: str, *, every: str = "1 minute", available_now: bool = False, keep: int = 10
) -> StreamingQuery:
    """Keep the state table at ``table`` up to date from a stream of readings.

    Each micro-batch writes the whole table, one row per machine, as a new version;
    :func:`current_state` reads the newest complete one. A query that starts over with a
    new checkpoint takes over from its first version on. The newest readings are part
    of the checkpoint, from which a stopped query resumes.

    Of the versions that this run wrote, the newest ``keep`` stay, so that a reader of an
    older one can finish. Versions of earlier runs are left alone.
    """

    writer_id = writer_number(readings.sparkSession, table, checkpoint)
    written: list[str] = []

    def publish(state: DataFrame, batch_id: int) -> None:
        version = write_batch_once(state, table, batch_id, writer_id)
        if version:
            written.append(version)
        while len(written) > keep:
            remove_folder(readings.sparkSession, written.pop(0))

    writer = newest_readings(readings).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    return writer.trigger(**trigger).foreachBatch(publish).start()


def current_state(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of a state table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [f.getPath().getName() for f in files.listStatus(folder)]
    return spark.read.parquet(join_path(table, max(v for v in versions if v.startswith("batch-"))))
