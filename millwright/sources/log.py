"""The message log: records of a Kafka topic, or a Parquet folder of the same
frame when no broker is at hand.

Both layouts give the log frame ``key, value, topic, partition, offset,
timestamp, timestampType``.  Transformations downstream never know which one
is in use.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright import schema as S
from millwright.session import join_path, table_path
from millwright.sources.tables import broadcast_if_small, read_if_there, stream_table


def read_log(spark: SparkSession, folder: str, name: str = "message_log") -> DataFrame:
    """Batch read of a stored log table (one row per record)."""
    path = join_path(folder, f"{name}.parquet")
    return spark.read.option("recursiveFileLookup", "true").parquet(path).select(*S.LOG_COLUMNS)


def kafka_batch_options(
    bootstrap_servers: str,
    topics: str = ".*",
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    **extra: str,
) -> dict[str, str]:
    """Options of Spark's Kafka batch source over the topics matching the
    ``topics`` pattern, between two offset specs (``earliest``, ``latest``
    or per-partition JSON such as ``{"machine-data": {"0": 42}}``)."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": topics,
        "startingOffsets": starting_offsets,
        "endingOffsets": ending_offsets,
    }
    opts.update(extra)
    return opts


def read_log_kafka(spark: SparkSession, bootstrap_servers: str, topics: str = ".*", **options: str) -> DataFrame:
    """Batch read of the log straight from Kafka (the log frame), for the
    inspection reports; needs Spark's Kafka connector on the classpath."""
    opts = kafka_batch_options(bootstrap_servers, topics, **options)
    return spark.read.format("kafka").options(**opts).load().select(*S.LOG_COLUMNS)


def kafka_options(
    bootstrap_servers: str, topic: str, starting_offsets: str = "latest", **extra: str
) -> dict[str, str]:
    """Options of Spark's Kafka source for one subscribed topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    opts.update(extra)
    return opts


def read_messages(
    spark: SparkSession,
    source: str,
    topic: str = S.LOG_TOPIC,
    starting_offsets: str = "latest",
    *,
    format: str = "parquet",
    table: str = "message_log",
    start_offsets_folder: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one log topic as a stream of log-frame rows.

    ``max_offsets_per_trigger`` (Kafka) and ``max_files_per_trigger``
    (folder log) bound each micro-batch, so a first run over a long backlog
    proceeds in batches of a known size rather than one huge batch.

    ``format="kafka"``: ``source`` is the bootstrap server list and Kafka
    itself starts at ``starting_offsets`` and resumes from the checkpoint.

    ``format="parquet"``: ``source`` is the folder holding the log table; the
    file source's checkpoint makes restarts neither skip nor repeat files.
    ``starting_offsets="latest"`` skips every record already in the log when
    the query first starts: the log's end offsets at that moment are kept in
    ``start_offsets_folder`` (inside the query's checkpoint) so a restart
    keeps the same starting point, and records below them are filtered out.
    """
    if format == "kafka":
        extra = dict(options or {})
        if max_offsets_per_trigger:
            extra["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        opts = kafka_options(source, topic, starting_offsets, **extra)
        return spark.readStream.format("kafka").options(**opts).load()
    stream = stream_table(spark, source, table, S.LOG_FRAME, max_files_per_trigger)
    stream = stream.where(F.col("topic") == F.lit(topic))
    if starting_offsets == "earliest":
        return stream
    if starting_offsets != "latest" or start_offsets_folder is None:
        raise ValueError("latest offsets on a folder log need start_offsets_folder")
    starts = _pinned_start_offsets(spark, source, table, topic, start_offsets_folder)
    # One row per partition of the topic; broadcast after checking its size.
    joined = stream.join(broadcast_if_small(starts), ["topic", "partition"], "left")
    return joined.where(
        F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    ).select(*S.LOG_COLUMNS)


def _pinned_start_offsets(
    spark: SparkSession, source: str, table: str, topic: str, folder: str
) -> DataFrame:
    from millwright.operators.monitor import end_offsets

    marker = join_path(folder, "start_offsets")
    if (pinned := read_if_there(spark, marker)) is not None:
        return pinned
    if read_if_there(spark, table_path(source, table)) is not None:
        ends = end_offsets(read_log(spark, source, table), topic)
    else:
        ends = spark.createDataFrame([], "topic string, partition int, end_offset bigint")
    ends.withColumnRenamed("end_offset", "start_offset").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(marker)
    return spark.read.parquet(marker)


def write_messages(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    topic: str = S.LOG_TOPIC,
    *,
    format: str = "parquet",
    partitions: int = 8,
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append records (a ``value`` column, optional ``key``) to a log topic.

    ``format="kafka"`` writes through Spark's Kafka sink to ``topic`` on the
    servers ``sink``.  ``format="parquet"`` appends to the log folder
    ``sink``: each micro-batch is dealt over ``partitions`` log partitions
    by as many tasks as it has, with offsets that grow from batch to batch
    (with gaps, as log offsets may have).  A batch replayed after a failure
    leaves its complete output as it is, so no record is written or read twice.
    Several queries may write to one log: each new checkpoint gets log
    partitions of its own (see :func:`writer_number`).
    """
    cols = df.columns
    frame = df if "key" in cols else df.withColumn("key", F.lit(None).cast("binary"))
    frame = frame.select("key", "value")
    writer = frame.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if format == "kafka":
        opts = {"kafka.bootstrap.servers": sink, "topic": topic}
        opts.update(options or {})
        return writer.format("kafka").options(**opts).start()

    log = join_path(sink, "message_log.parquet")
    writer_id = writer_number(df.sparkSession, log, checkpoint)

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(log_records(batch, topic, batch_id, partitions, writer_id), log, batch_id, writer_id)

    return writer.foreachBatch(land).start()


def writer_number(spark: SparkSession, folder: str, checkpoint: str) -> int:
    """The number of ``checkpoint`` among the queries that write to ``folder``.

    It is claimed by creating a file, at the query's first start, and kept in the
    checkpoint. So a second query, or one that starts over with a new checkpoint,
    never takes its batches for those of another.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    own = path(join_path(checkpoint, "writer"))
    files = own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(own) and (kept := files.listStatus(own)):
        return int(kept[0].getPath().getName())
    table = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    number = 0
    while True:
        try:
            table.create(path(join_path(folder, "_writers", str(number))), False).close()
            break
        except Py4JJavaError as error:
            if "AlreadyExists" not in error.java_exception.getClass().getName() and "already exists" not in str(error.java_exception.getMessage()):
                raise
            number += 1
    files.create(path(own, str(number)), False).close()
    return number


def write_batch_once(rows: DataFrame, folder: str, batch_id: int, writer: int = 0) -> str | None:
    """Write a micro-batch as ``<folder>/batch-<writer>-<id>``, unless it is there already.
    Returns the folder written, or None.

    The files are written under a hidden name and appear together by a rename,
    so readers see complete batches only, and a replay never adds new files.
    """
    spark = rows.sparkSession
    name = f"batch-{writer:04d}-{batch_id:08d}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(join_path(folder, name))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        return None
    hidden = join_path(folder, f"_writing-{name}-{uuid.uuid4().hex}")
    rows.write.parquet(hidden)
    if not files.rename(jvm.org.apache.hadoop.fs.Path(hidden), target):
        raise OSError(f"could not move {hidden} to {name}")
    return join_path(folder, name)


def log_records(batch: DataFrame, topic: str, batch_id: int, partitions: int, writer: int = 0) -> DataFrame:
    """Give one batch of records their topic, partition, offset and time.

    Task ``t`` writes to the ``t % partitions``-th of the writer's log partitions,
    which follow those of the writers before it. An offset holds the batch, the task's turn within its partition (12 bits) and the record's
    place in the task (28 bits), so offsets are unique and grow with batches.
    """
    task = F.spark_partition_id()
    position = F.monotonically_increasing_id() - (task.cast("long") * F.lit(1 << 33))
    turn = F.floor(task / partitions).cast("long")
    return batch.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (task % partitions + writer * partitions).alias("partition"),
        (F.lit(batch_id << 40).cast("long") + turn * F.lit(1 << 28) + position).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
