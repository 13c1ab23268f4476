"""Inspection of the message log and of consumer-group offset commits.

``log`` is a batch DataFrame of the log frame (``key, value, topic,
partition, offset, timestamp, timestampType``), read from a topic with
``spark.read.format("kafka")`` or from a stored table; ``commits`` holds the
consumer groups' offset commits.  Every report is an aggregate, so it runs
as partial aggregates on the executors followed by one shuffle on its keys.
Joins between the log's per-partition aggregates and the commits are left
to adaptive execution, which broadcasts a side only after measuring it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright import schema as S
from millwright.functions.jsontext import decodes_as_json
from millwright.operators.scan import running_extreme
from millwright.session import checkpoint_root

log = logging.getLogger("millwright.monitor")


def topic_partitions(log_df: DataFrame) -> DataFrame:
    """Distinct (topic, partition) pairs holding records.  A topic that is
    absent simply has no rows."""
    return log_df.select("topic", "partition").distinct()


def end_offsets(log_df: DataFrame, topic: str = S.LOG_TOPIC) -> DataFrame:
    """Next offset of each partition of ``topic``: largest offset + 1."""
    return (
        log_df.where(F.col("topic") == F.lit(topic))
        .groupBy("topic", "partition")
        .agg((F.max("offset") + F.lit(1)).alias("end_offset"))
    )


def all_end_offsets(log_df: DataFrame) -> DataFrame:
    """Next offset of every (topic, partition) of the log."""
    return log_df.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("end_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit per (group_id, topic, partition): latest ``committed_at``,
    ties broken by the larger offset; it may move a group backwards."""
    latest = F.max(F.struct("committed_at", "committed_offset")).alias("c")
    return (
        commits.groupBy("group_id", "topic", "partition")
        .agg(latest)
        .select(
            "group_id",
            "topic",
            "partition",
            F.col("c.committed_offset").alias("committed_offset"),
            F.col("c.committed_at").alias("committed_at"),
        )
    )


def consumer_lag(log_df: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): latest committed offset, the
    log's end offset (NULL when the log has no such partition) and the lag."""
    ends = all_end_offsets(log_df)
    return (
        latest_commits(commits)
        .join(ends, ["topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "committed_offset",
            "committed_at",
            "end_offset",
            (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
        )
    )


def group_start_offsets(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Where ``group`` resumes on each partition of ``topic``: its latest commit."""
    own = commits.where((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
    return latest_commits(own).select("partition", F.col("committed_offset").alias("start_offset"))


def sample_ranges(records: DataFrame, n: int, from_offsets: DataFrame | None = None) -> DataFrame:
    """Per partition, the lowest and highest offset among the first ``n`` unread
    records: ``partition, low, high``.  Reads no record values.  The ordered
    limit runs as a per-partition top-n and a merge of those, never a full sort.
    """
    places = records.select("partition", "offset")
    if from_offsets is not None:
        places = places.join(from_offsets, "partition", "inner").where(F.col("offset") >= F.col("start_offset"))
    first = places.select("partition", "offset").orderBy("partition", "offset").limit(n)
    return first.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))


def sample_messages(
    log_df: DataFrame,
    topic: str = S.LOG_TOPIC,
    n: int = 30,
    from_offsets: DataFrame | None = None,
) -> DataFrame:
    """Up to ``n`` unread records of ``topic``, by partition then offset.

    ``from_offsets`` (``partition, start_offset``) gives where reading starts;
    partitions it does not list have nothing unread.  Without it every record
    is unread.

    A first job finds the records' places, at most one offset range per log
    partition; the result reads values in those ranges only, by a filter that
    reaches the scan.
    """
    records = log_df.where(F.col("topic") == F.lit(topic))
    wanted = F.lit(False)
    for r in sample_ranges(records, n, from_offsets).collect():
        wanted = wanted | ((F.col("partition") == r.partition) & F.col("offset").between(r.low, r.high))
    return records.where(wanted).select(*S.LOG_COLUMNS).orderBy("partition", "offset").limit(n)


def first_decodable(sample: DataFrame) -> DataFrame:
    """From the sample's lowest partition only, the first record (by offset)
    whose value is UTF-8 text holding one JSON value of any kind.  Zero or one
    row: ``partition, offset, value`` (as text).

    One aggregate over the sample: the first decodable record in (partition,
    offset) order is the answer when it lies in the lowest partition;
    otherwise that partition has none and later partitions are not tried.
    """
    decodable = decodes_as_json(F.col("value"))
    position = F.struct("partition", "offset")
    found = sample.agg(
        F.min("partition").alias("lowest"),
        F.min_by(F.struct("partition", "offset", "value"), F.when(decodable, position)).alias("first"),
    )
    return found.where(F.col("first.partition") == F.col("lowest")).select(
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.value").cast("string").alias("value"),
    )


def topic_monitor(
    log_df: DataFrame,
    commits: DataFrame,
    topic: str = S.LOG_TOPIC,
    group: str = S.MONITOR_GROUP,
    n: int = 30,
) -> dict[str, DataFrame]:
    """The scheduled inspection: topic set, end offsets of ``topic``, a
    sample of unread records from ``group``'s commits and the first decodable
    sampled record.  Each part is logged; a missing topic is not an error,
    while client errors propagate and fail the run.  Returns the parts by
    name, ``end_offsets`` being the main result.

    The log's values are read for the sample only (at most ``n`` rows,
    checkpointed and reused for the first decodable record).  The end offsets
    (one row per topic partition) are checkpointed and reused for the topic set.
    """
    checkpoint_root(log_df.sparkSession)
    summary = all_end_offsets(log_df).checkpoint(eager=True)
    topics = summary.select("topic").distinct()
    ends = summary.where(F.col("topic") == F.lit(topic))
    sample = sample_messages(log_df, topic, n, group_start_offsets(commits, group, topic)).checkpoint(eager=True)
    first = first_decodable(sample)
    log.info("log topics: %s", sorted(r.topic for r in topics.collect()))
    log.info("end offsets of %s: %s", topic, [tuple(r) for r in ends.collect()])
    for r in sample.collect():
        log.info("unread record of %s: partition %s, offset %s, value %r", topic, r.partition, r.offset, r.value)
    log.info("first decodable sampled record: %s", [tuple(r) for r in first.collect()])
    return {"topics": topics, "end_offsets": ends, "sample": sample, "first_decodable": first}


def log_partition_profile(log_df: DataFrame) -> DataFrame:
    """Per (topic, partition): counts, offset range and gaps, time range,
    NULL, empty and keyed values and value bytes."""
    length = F.octet_length("value")
    return (
        log_df.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(length == 0).alias("empty_values"),
            F.count_if(F.col("key").isNotNull()).alias("keyed"),
            F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("value_bytes"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
            "first_time",
            "last_time",
            "null_values",
            "empty_values",
            "keyed",
            "value_bytes",
        )
    )


def log_arrival_rate(log_df: DataFrame) -> DataFrame:
    """Records, partitions written to and value bytes per topic and UTC minute."""
    minute = F.timestamp_seconds(
        F.unix_seconds("timestamp") - F.pmod(F.unix_seconds("timestamp"), F.lit(60))
    ).alias("minute")
    return log_df.groupBy("topic", minute).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition").alias("partitions"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def commit_regressions(commits: DataFrame, block_hours: int = 24) -> DataFrame:
    """Commits whose offset is below the largest offset committed strictly
    earlier by the same group on the same topic and partition.

    The earlier maximum is a running maximum per (group, topic, partition)
    in commit-time order, computed in time blocks so that a partition with
    most of the commits is still spread over many tasks.
    """
    keys = ["group_id", "topic", "partition"]
    stamped = commits.withColumn("_at", F.unix_micros("committed_at"))
    scanned = running_extreme(
        stamped,
        "_at",
        "committed_offset",
        "previous_max",
        "max",
        inclusive=False,
        block=block_hours * 3600 * 1_000_000,
        partition_by=keys,
    )
    return scanned.where(F.col("committed_offset") < F.col("previous_max")).select(
        "group_id", "topic", "partition", "committed_at", "committed_offset", "previous_max"
    )


def consumer_delay(log_df: DataFrame, commits: DataFrame, block: int = 100_000) -> DataFrame:
    """How many seconds each commit left its consumer group behind the log.

    A record is unread at a commit if its offset is not below the committed one and it
    was written by then. ``delay_seconds`` is the age of the oldest such record, 0 if
    there is none, and NULL if the log has no record of that topic and partition.

    The oldest record from an offset on is a running minimum over the offsets. If it is
    younger than the commit, so are all others. ``block`` offsets are scanned together.
    """
    keys = ["topic", "partition"]
    own = ["group_id", "committed_at", "committed_offset"]
    records = log_df.select(*keys, F.col("offset").alias("at"), F.col("timestamp").alias("written"), *(F.lit(None).cast(commits.schema[c].dataType).alias(c) for c in own), F.lit(False).alias("is_commit"))
    asked = commits.select(*keys, F.col("committed_offset").alias("at"), F.lit(None).cast("timestamp").alias("written"), *own, F.lit(True).alias("is_commit"))
    found = running_extreme(records.unionByName(asked), "at", "written", "oldest", "min", inclusive=True, descending=True, block=block, partition_by=keys)
    known = log_df.select(*keys).distinct().withColumn("known", F.lit(True))
    oldest = F.when(F.col("oldest") <= F.col("committed_at"), F.col("oldest"))
    behind = (F.unix_micros("committed_at") - F.unix_micros("oldest_unread_at")) / 1e6
    return (
        found.where("is_commit")
        .join(known, keys, "left")
        .withColumn("oldest_unread_at", oldest)
        .select(
            "group_id", *keys, "committed_at", "committed_offset", "oldest_unread_at",
            F.when(F.col("known"), F.coalesce(behind, F.lit(0.0))).alias("delay_seconds"),
        )
    )
