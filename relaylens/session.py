"""Session helpers: UTC clock, a shared work folder for written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "relaylens") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """All dates in the warehouse are UTC days; pin the session clock before building plans."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (it must be
    visible to every executor).  Only a local session without one gets a fresh
    folder of its own, which is then registered as the checkpoint folder.
    """
    configured = None
    try:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        configured = None
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")
    folder = tempfile.mkdtemp(prefix="relaylens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return own_folder(spark, os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}"))


# Folders that this process writes and may therefore remove, as the file system names them.
_own_folders: set[str] = set()


def own_folder(spark: SparkSession, path: str) -> str:
    """Notes that this run makes the folder ``path``, so that it may remove it later."""
    _own_folders.add(_hadoop_path(spark, path)[1].toString())
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run made; any other stays."""
    files, folder = _hadoop_path(spark, path)
    if folder.toString() in _own_folders:
        files.delete(folder, True)
        _own_folders.discard(folder.toString())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; asked of the file system that holds it."""
    files, found = _hadoop_path(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files, files.makeQualified(found)
