"""Run one job over a folder of tables from the command line.

    python -m millwright JOB FOLDER [--output PATH] [--rows N]

With ``--output`` the result is written to PATH as Parquet (the path must
not exist yet); otherwise its first rows are printed.  ``python -m
millwright --list`` names the jobs.

Three jobs keep their own sink and checkpoint, so each run takes what is new since
the last one. With ``--once`` they stop when they have caught up:

    python -m millwright metrics_job LOG --sink TABLE --checkpoint FOLDER [--format kafka] [--once]
    python -m millwright inspect_and_process LOG --commits COMMITS --sink TABLE --checkpoint FOLDER
    python -m millwright run_pipeline DEVICES --sink FOLDER [--once]
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from millwright.plans import batch, pipeline, streams
from millwright.streaming.fanout import run_queries


def jobs() -> dict:
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    found["device_to_metrics"] = pipeline.device_to_metrics
    return found


def metrics_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = streams.metrics_job(
        spark, args.folder, args.sink, args.checkpoint, source_format=args.format,
        starting_offsets=args.start, available_now=args.once,
    )
    run_queries([query])
    return streams.metrics_table(spark, args.sink)


def inspect_and_process(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    commits = spark.read.parquet(args.commits)
    return streams.inspect_and_process(spark, args.folder, commits, args.sink, args.checkpoint)


def run_pipeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    config = pipeline.PipelineConfig(device_folder=args.folder, work_folder=args.sink, available_now=args.once)
    return pipeline.run_pipeline(spark, config)


#: Jobs with a sink of their own, and the arguments that each needs.
KEPT_JOBS = {
    "metrics_job": (metrics_job, ("sink", "checkpoint")),
    "inspect_and_process": (inspect_and_process, ("sink", "checkpoint", "commits")),
    "run_pipeline": (run_pipeline, ("sink",)),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="millwright", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    for option in ("--sink", "--checkpoint", "--commits"):
        parser.add_argument(option)
    parser.add_argument("--format", default="parquet", choices=["parquet", "kafka"])
    parser.add_argument("--start", default="latest", choices=["latest", "earliest"])
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*registry, *KEPT_JOBS])))
        return 0
    if args.job not in [*registry, *KEPT_JOBS] or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    run, needed = KEPT_JOBS.get(args.job, (None, ()))
    if missing := [name for name in needed if not getattr(args, name)]:
        parser.error(f"{args.job} needs --{' and --'.join(missing)}")
    logging.basicConfig()
    logging.getLogger("millwright").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"millwright-{args.job}").getOrCreate()
    result = run(spark, args) if run else registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
