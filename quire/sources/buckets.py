"""Tables stored in buckets of a key, so joins on that key leave the stored side where it is.

A bucketed table lies in ``<path>/<key>-<number of buckets>``, so the folder tells
any later session how its files were dealt out.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quire.sources.snapshots import folders


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` at ``path``, a new folder, and return it read back.

    Rows are not moved: each task writes a file for every bucket it holds rows
    of, so deal them out with ``to_buckets`` first unless they come from a join with
    a table of the same buckets.
    """
    target = f"{path}/{key}-{buckets}"
    name = _table_name(target)
    writer = df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", target)
    writer.mode("errorifexists").saveAsTable(name)
    return df.sparkSession.table(name)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The bucketed table at ``path``, also when another session wrote it."""
    (target,) = folders(spark, path)
    key, buckets = target.rsplit("/", 1)[-1].rsplit("-", 1)
    name = _table_name(f"{path}/{key}-{buckets}")
    if not spark.catalog.tableExists(name):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(target).schema)
        location = target.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({fields}) USING parquet "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
    return spark.table(name)


def bucket_count(spark: SparkSession, path: str) -> int:
    """Number of buckets of the table at ``path``."""
    (target,) = folders(spark, path)
    return int(target.rsplit("-", 1)[-1])


def to_buckets(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` dealt out as a table with as many ``buckets`` of ``key`` is."""
    return df.repartition(buckets, key)


def _table_name(target: str) -> str:
    return "bucketed_" + hashlib.sha256(target.encode()).hexdigest()[:24]
