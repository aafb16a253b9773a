"""Snapshot tables: every write goes to a new folder; readers take the newest complete one.

A write never touches earlier snapshots, so a failed or repeated write
cannot damage what readers see, and replaying it is safe.  A snapshot is
complete once Spark's output committer has written its ``_SUCCESS``
marker; folder names sort by creation time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_snapshot_path(root: str, label: str = "snap") -> str:
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f".{int(now % 1 * 1_000_000):06d}"
    return f"{root.rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders in ``path``."""
    p, fs = _fs(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Paths of complete snapshots under ``root``, oldest first."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    done = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                done.append(child.toString())
    return sorted(done, key=lambda s: s.rsplit("/", 1)[-1])


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    done = complete_snapshots(spark, root)
    return done[-1] if done else None


def write_snapshot(df: DataFrame, root: str, label: str = "snap") -> str:
    """Write ``df`` as a new snapshot under ``root`` and return its path."""
    path = new_snapshot_path(root, label)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_together(spark: SparkSession, root: str, **tables: DataFrame) -> str:
    """Write several tables as one snapshot, a folder for each; it is complete once all of them are."""
    path = new_snapshot_path(root)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    mark_complete(spark, path)
    return path


def mark_complete(spark: SparkSession, path: str) -> None:
    """Let readers see the snapshot at ``path``, all of whose tables are written."""
    _, fs = _fs(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")).close()


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    path = latest_snapshot(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
