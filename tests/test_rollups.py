"""Hourly and daily metrics from the stream against SQL over the same records."""

from pyspark.sql import functions as F

from millwright.plans import batch, streams
from millwright.operators.readings import parse_readings
from millwright.sources.log import read_log
from tests.frames import assert_same_rows

#: Every level and period in one statement; GROUPING tells a total from a NULL key.
METRICS_ROLLUPS = """
WITH rows AS (
  SELECT machine_id, location, `timestamp` AS t, coalesce(temperature, 0D) AS temperature, coalesce(vibration, 0D) AS vibration,
    coalesce(power_consumption_kw, 0D) AS power, coalesce(defect_count, 0) AS defects
  FROM typed WHERE `timestamp` IS NOT NULL),
periods AS (SELECT *, inline(array(struct('hour' AS period, 3600 AS size), struct('day' AS period, 86400 AS size))) FROM rows),
placed AS (SELECT *, t - pmod(t, size) AS start FROM periods)
SELECT period, timestamp_seconds(start) AS period_start, timestamp_seconds(start + size) AS period_end,
  CASE WHEN grouping(machine_id) = 0 THEN 'machine' WHEN grouping(location) = 0 THEN 'location' ELSE 'fleet' END AS level,
  machine_id, location, avg(temperature), max(temperature), avg(vibration), max(vibration), avg(power), sum(defects), count(*)
FROM placed GROUP BY GROUPING SETS ((period, size, start, machine_id), (period, size, start, location), (period, size, start))
HAVING start + size <= (SELECT max(t) - 600 FROM rows)"""


def test_rollups_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    log = read_log(spark, folder)
    # Two more days of made-up records, so that whole days close too.
    later = [log.withColumn("value", F.regexp_replace(F.col("value").cast("string"), r'("timestamp": ?)17\d{8}', f"$1{t}").cast("binary")) for t in (1772580000, 1772700000)]
    work = streams.fresh_folder(spark, "rollup-test")
    log.union(later[0].limit(50)).union(later[1].limit(50)).write.parquet(f"{work}/message_log.parquet")
    parse_readings(read_log(spark, work).where("topic = 'machine-data'")).createOrReplaceTempView("typed")
    found = streams.metrics_rollups(spark, work)
    want = spark.sql(METRICS_ROLLUPS)
    assert want.where("period = 'day'").count() > 10
    assert_same_rows(found.collect(), want.collect(), "metrics_rollups")
