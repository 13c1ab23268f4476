"""Session settings and the shared folder that checkpoints and sinks live in."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("millwright")


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC; event windows are epoch-aligned."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none (a local session, as in tests), a private
    folder is created and set as the session's checkpoint folder; on a
    cluster the setting must name a shared file system.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            # The session names the shared folder; make DataFrame.checkpoint use it.
            spark.sparkContext.setCheckpointDir(configured)
            root = spark.sparkContext.getCheckpointDir() or configured
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="millwright-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return local_path(root)


def local_path(path: str) -> str:
    """``file:`` URIs as plain local paths; other URIs unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):] or "/"
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return join_path(root, f"{purpose}-{uuid.uuid4().hex}")


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return join_path(folder, f"{name}.parquet")


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on whatever file system it names, so a
    file stream can watch it before anything has been written there."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
