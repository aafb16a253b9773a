"""The shared folder where jobs keep snapshots, archives and stream state.

It is the folder the cluster names in ``spark.checkpoint.dir`` (or the
SparkContext's checkpoint directory), so every executor sees it and it
survives the loss of any one machine.  Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when none is configured."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        # SparkContext appends a per-application folder; use its parent.
        return found.rstrip("/").rsplit("/", 1)[0]
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/quire/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df, path: str):
    """Write ``df`` once as Parquet at ``path`` (a new folder) and return it read back.

    A written table cuts the lineage like a checkpoint but computes the
    plan a single time, and it lives in the shared folder, so losing an
    executor does not lose it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
