"""Physical-plan checks: built-in expressions only, pruned scans, one
shuffle for the window metrics."""

import inspect
import re

import pytest

from millwright.operators import monitor
from millwright.plans import batch

JOBS = sorted(
    name for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__ and not name.startswith("_")
)
PYTHON_NODES = re.compile(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def full_scan_details(spark):
    """Plans name all columns and filters of a scan."""
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(batch, name)(spark, f"{data_root}/odd"))
    assert not PYTHON_NODES.search(plan), plan


def test_window_metrics_single_exchange(spark, data_root):
    plan = _plan(batch.window_metrics(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "partial_avg" in plan


def test_log_metrics_prune_and_push_topic(spark, data_root):
    df = batch.log_window_metrics(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "EqualTo(topic,machine-data)" in plan, plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan, plan
    assert plan.count("from_json") == 1, plan


def test_readings_metrics_read_only_needed_columns(spark, data_root, full_scan_details):
    plan = _plan(batch.window_metrics(spark, f"{data_root}/sf0.01"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    columns = {c.split(":")[0] for c in schema.split(",")}
    assert columns == {"machine_id", "location", "timestamp", "temperature", "vibration",
                       "power_consumption_kw", "defect_count"}, schema


def test_log_sample_reads_values_of_its_ranges_only(spark, data_root, full_scan_details):
    log = spark.read.parquet(f"{data_root}/sf0.01/message_log.parquet")
    places = _plan(monitor.sample_ranges(log.where("topic = 'machine-data'"), 30))
    assert "value" not in re.search(r"ReadSchema: struct<([^>]*)>", places).group(1), places
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", _plan(monitor.sample_messages(log, "machine-data", 30))).group(1)
    assert "GreaterThanOrEqual(offset," in pushed, pushed
