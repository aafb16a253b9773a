"""Per-key numbering, running values and joins that do not put a hot key into one task.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a
key to one task; when one URL or host holds a third of the rows, that task
does a third of the work.  Here the rows are range-partitioned on
(key, order...), which splits a hot key over many partitions by its order
columns.  The partitioning is checkpointed, as a second run of it may cut
elsewhere.  Each (key, partition) slice is numbered locally, and the slices'
sizes, a table of at most keys + partitions rows, give each slice its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within_key(
    df: DataFrame, key: str, order: list[str], name: str, num_partitions: int | None = None, dtype: str = "int"
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each ``key`` in ascending ``order`` (a total order)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order))
    )
    sizes = local.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [key, "_slice"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast(dtype))
        .drop("_slice", "_local", "_offset")
    )



def running_last(
    df: DataFrame, key: str, order: list[str], fields: dict[str, Column], num_partitions: int | None = None
) -> DataFrame:
    """Add ``now``, a struct with the last non-null value of each of ``fields`` up to each row, and ``before``.

    Rows of a key follow one another in ascending ``order`` (a total order); ``before``
    is ``now`` of the row before, NULL at a key's first row.  A hot key is
    split over many partitions.  Each one fills its own rows, and the state at
    its end is carried to the next: only one key can go on from a partition
    to the next, so the table of carried states is never longer than their number.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = df.select("*", F.struct(*[value.alias(name) for name, value in fields.items()]).alias("_set"))
    ranged = marked.repartitionByRange(n, key, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    rows = Window.partitionBy(key, "_slice").orderBy(*order)
    filled = F.struct(*[F.last(F.col("_set")[name], ignorenulls=True).over(rows).alias(name) for name in fields])
    local = (
        ranged.withColumn("_now", filled)
        .withColumns({"_before": F.lag("_now").over(rows), "_ends": F.lead(F.lit(1)).over(rows).isNull()})
        .drop("_set")
    )
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        local.where("_ends")
        .select(F.col(key).alias("_key"), "_slice", "_now")
        .withColumn("_goes_on", F.count(F.lit(1)).over(earlier) > 0)
        .withColumn("_carried", F.struct(*[F.last(F.col("_now")[f], ignorenulls=True).over(earlier).alias(f) for f in fields]))
        .where("_goes_on")
        .select("_key", F.col("_slice").alias("_to"), "_carried")
    )
    joined = local.join(
        F.broadcast(carried), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_to")), "left"
    )

    def state(own: str) -> Column:
        return F.struct(*[F.coalesce(F.col(own)[f], F.col("_carried")[f]).alias(f) for f in fields])

    first = F.col("_before").isNull() & F.col("_carried").isNull()
    return joined.select(*df.columns, state("_now").alias("now"), F.when(~first, state("_before")).alias("before"))


# Keys that may be broadcast at once, as each holds more than this share of all rows.
HOT_KEYS = 2000


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and in ``count`` how many ``rows`` have it.

    Keys with more than 1 in ``HOT_KEYS`` of all rows are fewer than ``HOT_KEYS``,
    so their groups are broadcast and their rows stay where they lie; all
    other rows are shuffled.  Both inputs are read twice.  Keys must not be null.
    """
    total = groups.agg(F.sum(count)).first()[0] or 0
    hot = groups.where(F.col(count) * HOT_KEYS > total)
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(hot), keys).unionByName(others.join(groups.where(F.col(count) * HOT_KEYS <= total), keys))
