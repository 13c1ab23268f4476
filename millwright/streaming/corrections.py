"""A complete and compact metrics table beside the stream that appends to it.

The stream drops records that come after their window was written, and it adds small
files with every batch. After a run, the dropped records are therefore added to their
windows, and the table's files merged. The stream keeps a list of its own files, so
neither touches them: corrections and merged rows are stored in folders beside them,
which appear complete by a rename, and readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright import schema as S
from millwright.operators.metrics import merged_measures, metrics_from_readings, partial_measures
from millwright.operators.readings import parse_readings
from millwright.session import join_path
from millwright.sources.log import write_batch_once

PROGRESS, SUMS, CORRECTIONS, MERGED = "_progress", "_sums", "_corrections", "_merged"
KEYS = ("window_start", *S.GROUP_KEYS)
METRICS = (
    "window_start timestamp, window_end timestamp, machine_id string, location string, avg_temperature double, "
    "max_temperature double, avg_vibration double, max_vibration double, avg_power double, total_defects bigint, record_count bigint"
)
CORRECTED = METRICS + ", late_records bigint"
#: What each run's new log files add to the windows, and beside it those files.
PARTIAL = (
    "window_start timestamp, window_end timestamp, machine_id string, location string, temperature double, max_temperature double, "
    "vibration double, max_vibration double, power double, total_defects bigint, record_count bigint, file string"
)
#: Rows of the merged table that one file holds.
FILE_ROWS = 5_000_000
#: Corrections and merged rows, and beside them the files that they account for.
NOTICES = CORRECTED + ", file string"


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete folders that ``write_batch_once`` has made in ``folder``, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(n for f in files.listStatus(path) if (n := f.getPath().getName()).startswith("batch-")) if files.exists(path) else []


def read_versions(spark: SparkSession, folder: str, names: list[str], schema: str) -> DataFrame:
    paths = [join_path(folder, name) for name in names]
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)


def record_progress(query: StreamingQuery, table: str) -> None:
    """Append what each batch of a finished run did to the table's progress: the
    watermark it ran under, the rows it read, and how many rows it dropped as late.

    Spark counts dropped rows after it has summed up each task's records by window and
    key, so several records may count as one; corrections tell the exact number.
    """
    spark, found = SparkSession.active(), []
    for batch in query.recentProgress:
        dropped = sum(state.numRowsDroppedByWatermark for state in batch.stateOperators)
        found.append((str(query.id), batch.batchId, batch.eventTime.get("watermark"), batch.numInputRows, dropped))
    if found:
        rows = spark.createDataFrame(found, "query string, batch_id long, watermark string, input_rows long, rows_dropped long")
        rows.withColumn("watermark", F.to_timestamp("watermark")).coalesce(1).write.mode("append").parquet(join_path(table, PROGRESS))


def progress(spark: SparkSession, table: str) -> DataFrame:
    """The recorded batches; a batch recorded twice, as after a crash, comes once."""
    return spark.read.option("recursiveFileLookup", "true").parquet(join_path(table, PROGRESS)).dropDuplicates(["query", "batch_id"])


def add_late_records(spark: SparkSession, log: DataFrame, table: str) -> None:
    """Add the records that the stream has dropped as late to their windows.

    ``log`` is the stored log as the stream reads it. Each of its files is read once: what
    its records add to their windows is kept beside the table. Where those sums hold more
    records of a closed window and key than the stream has written, the row is made anew
    from them. Repeating a correction changes nothing.
    """
    sums, folder = join_path(table, SUMS), join_path(table, CORRECTIONS)
    counted, done = versions(spark, sums), versions(spark, folder)
    seen = noticed(read_versions(spark, sums, counted, PARTIAL)) if counted else set()
    if new := [f for f in log.inputFiles() if f not in seen]:
        records = spark.read.schema(log.schema).parquet(*new).where(F.col("topic") == S.LOG_TOPIC)
        added = metrics_from_readings(parse_readings(records, S.subset(S.METRIC_INPUTS)), measures=partial_measures())
        files = spark.createDataFrame([(f,) for f in new], "file string")
        write_batch_once(added.unionByName(files, allowMissingColumns=True), sums, len(counted))
        counted = versions(spark, sums)
    # A stop after the sums were written leaves them to the next correction.
    settled = noticed(read_versions(spark, folder, done, NOTICES)) if done else set()
    fresh = [name for name in counted if name not in settled]
    if not fresh:
        return
    closed = progress(spark, table).agg(F.max("watermark")).scalar()
    asked = read_versions(spark, sums, fresh, PARTIAL).where("file IS NULL").where(F.col("window_end") <= closed)
    asked = asked.select(*(F.col(k).alias(f"_{k}") for k in KEYS))
    same = lambda left, right: [left[k].eqNullSafe(right[f"_{k}"]) for k in KEYS]
    parts = read_versions(spark, sums, counted, PARTIAL).where("file IS NULL")
    whole = parts.join(asked, same(parts, asked), "left_semi").groupBy("window_start", "window_end", *S.GROUP_KEYS).agg(*merged_measures())
    streamed = spark.read.schema(METRICS).parquet(table).select(*(F.col(k).alias(f"_{k}") for k in KEYS), F.col("record_count").alias("_written"))
    late = F.col("record_count") - F.coalesce("_written", F.lit(0))
    rows = whole.join(streamed, same(whole, streamed), "left").withColumn("late_records", late).where("late_records > 0")
    notices = spark.createDataFrame([(name,) for name in fresh], "file string")
    columns = [c.split()[0] for c in CORRECTED.split(", ")]
    write_batch_once(rows.select(*columns).unionByName(notices, allowMissingColumns=True), folder, len(done))


def noticed(rows: DataFrame) -> set[str]:
    """What the rows beside the others account for."""
    return {r.file for r in rows.where("file IS NOT NULL").select("file").collect()}


def merge_files(spark: SparkSession, table: str, files: int | None = None) -> None:
    """Write the table's present rows, corrections included, as ``files`` files that
    readers open instead of those of the stream so far; by default one for every ``FILE_ROWS`` rows."""
    streamed = spark.read.schema(METRICS).parquet(table)
    files = files or 1 + streamed.count() // FILE_ROWS
    covered = spark.createDataFrame([(f,) for f in streamed.inputFiles()], "file string")
    through = len(versions(spark, join_path(table, CORRECTIONS)))
    rows = read_corrected(spark, table).unionByName(covered, allowMissingColumns=True).withColumn("corrections", F.lit(through))
    folder = join_path(table, MERGED)
    write_batch_once(rows.repartition(files), folder, len(versions(spark, folder)))


def read_corrected(spark: SparkSession, table: str) -> DataFrame:
    """The metrics table with its late records, and how many of them each row has."""
    streamed, start = spark.read.schema(METRICS).parquet(table), 0
    merged = versions(spark, join_path(table, MERGED))
    rows = streamed.withColumn("late_records", F.lit(0).cast("long"))
    if merged:
        newest = read_versions(spark, join_path(table, MERGED), merged[-1:], NOTICES + ", corrections int")
        notices = newest.where("file IS NOT NULL").select("file", "corrections").collect()
        covered, start = {r.file for r in notices}, max((r.corrections for r in notices), default=0)
        rows = newest.where("file IS NULL").drop("file", "corrections")
        if fresh := [f for f in streamed.inputFiles() if f not in covered]:
            rows = rows.unionByName(spark.read.schema(METRICS).parquet(*fresh).withColumn("late_records", F.lit(0).cast("long")))
    folder = join_path(table, CORRECTIONS)
    later = versions(spark, folder)[start:]
    if not later:
        return rows
    # A window corrected again has more records than before.
    found = read_versions(spark, folder, later, NOTICES).where("file IS NULL").drop("file")
    newest = found.groupBy(*KEYS).agg(F.max_by(F.struct(*found.columns), "record_count").alias("row")).select("row.*")
    replaced = newest.select(*(F.col(k).alias(f"_{k}") for k in KEYS))
    kept = rows.join(replaced, [rows[k].eqNullSafe(replaced[f"_{k}"]) for k in KEYS], "left_anti")
    return kept.unionByName(newest)
