"""Exact links between near-equal records that share buckets, and their components.

Hashing schemes put each record into several buckets.  Here every bucket
compares its own records, and a pair that meets in several buckets counts in the
one with the smallest key only, which both records can tell without a shuffle of
pairs.  A bucket returns a row per record, never per pair: how many others it
links with, and the smallest record of its group in this bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import ragged
from quire.llm.stored import stored

BLOCK = 512
CHUNK_BYTES = 32 << 20


def blocks(buckets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``key, id`` rows whose buckets hold at most about ``2 * block`` records, with every pair kept.

    A larger bucket is cut into blocks, and each pair of blocks becomes a
    bucket.  Buckets of one record are left out.
    """
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sized = buckets.join(sizes, "key").withColumn("b", F.ceil(F.col("n") / (2 * block)).cast("int"))
    own = F.pmod(F.xxhash64("id", "key"), F.col("b")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("b") - 1),
        lambda other: F.xxhash64("key", F.least("own", other), F.greatest("own", other)),
    )
    # With two blocks their pair covers both, so each record needs its own pairings only beyond that.
    keys = F.when(F.col("b") == 1, F.array("key")).otherwise(pairs)
    return sized.withColumn("own", own).select("id", F.explode(keys).alias("key"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of consecutive whole groups of equal ``key`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        starts_new = bool(held) and held[-1].column("key")[-1].as_py() != keys[0]
        if held and size > CHUNK_BYTES and (last or starts_new):
            # Everything before the last group of this batch is complete.
            held.append(batch.slice(0, last))
            yield pa.Table.from_batches([b for b in held if b.num_rows]).combine_chunks()
            held, size, batch = [], 0, batch.slice(last)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def first_meeting(meetings: list[np.ndarray], key: int, linked: np.ndarray) -> np.ndarray:
    """``linked`` without the pairs that also meet in a bucket of a smaller key."""
    smaller = [m[m < key] for m in meetings]
    keys = np.concatenate(smaller)
    if not len(keys):
        return linked
    rows = np.repeat(np.arange(len(smaller)), [len(m) for m in smaller])
    order = np.argsort(keys, kind="stable")
    for group in np.split(rows[order], np.flatnonzero(np.diff(keys[order])) + 1):
        if len(group) > 1:
            linked[np.ix_(group, group)] = False
    return linked


def smallest_reached(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Smallest id that each record reaches over links."""
    roots = ids
    while True:
        near = np.where(linked, roots[None, :], roots[:, None]).min(axis=1)
        near = np.minimum(near, roots)
        if (near == roots).all():
            return roots
        roots = near


def bucket_links(
    records: DataFrame, keys: DataFrame, payload: str, link: Callable[[list[np.ndarray]], np.ndarray]
) -> DataFrame:
    """Links found in all buckets: ``id, n_links, root`` per record and bucket.

    ``records`` has ``id, weight`` and an array column ``payload``, and
    ``keys`` the buckets (``id, key``) of each.  ``link`` gets the payloads of
    a bucket and returns a square matrix of which belong together.  A link
    counts with the other record's ``weight``.
    """
    meetings = keys.groupBy("id").agg(F.collect_set("key").alias("meetings"))
    members = records.select("id", "weight", payload).join(meetings, "id").withColumn("key", F.explode("meetings"))

    def count(batches):
        for table in whole_groups(batches):
            keys, ids, weights = (table.column(c).to_numpy() for c in ("key", "id", "weight"))
            met, met_at = ragged(table.column("meetings").chunk(0))
            load, load_at = ragged(table.column(payload).chunk(0))
            borders = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            found = []
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                if b - a < 2:
                    continue
                linked = link([load[load_at[i] : load_at[i + 1]] for i in range(a, b)])
                np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                linked = first_meeting([met[met_at[i] : met_at[i + 1]] for i in range(a, b)], keys[a], linked)
                some = linked.any(axis=1)
                if some.any():
                    found.append((ids[a:b][some], (linked @ weights[a:b])[some], smallest_reached(ids[a:b], linked)[some]))
            if found:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_links", "root"])

    ordered = members.select("key", "id", "weight", "meetings", payload).repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(count, "id long, n_links long, root long")


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` (smallest id) for every record in ``edges`` (id, root).

    Each round hooks every record to the neighbour with the smallest random
    rank and merges the two, so a constant share of records goes per round
    whatever the shape of the components.
    """
    spark = edges.sparkSession
    links = stored(edges.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")).distinct(), "links")
    names = stored(
        links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("name", F.col("id")), "components"
    )
    salt = 0
    while not links.isEmpty():
        salt += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(salt), c).alias("rank"), F.col(c).alias("id"))
        both = links.union(links.select("b", "a"))
        hooks = (
            both.groupBy("a")
            .agg(F.min(rank("b")).alias("near"))
            .select(F.col("a"), F.least(rank("a"), F.col("near"))["id"].alias("to"))
            .where("a <> to")
        )
        hooks = stored(hooks, "hooks")
        end = lambda frame, c: (
            frame.join(hooks.withColumnRenamed("a", c), c, "left").withColumn(c, F.coalesce("to", c)).drop("to")
        )
        links = stored(end(end(links, "a"), "b").where("a <> b").select("a", "b").distinct(), "links")
        names = stored(end(names, "name"), "components")
    smallest = names.groupBy("name").agg(F.min("id").alias("component"))
    return names.join(smallest, "name").select("id", "component")


def with_smallest_id(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``id, n_links, first`` of every row in ``rows`` (``key, id``).

    ``key`` tells rows apart by their content, so ids may be null or repeated.
    ``found`` has ``key, n_links, root`` once for each key with a group, and
    ``first`` is the smallest id of the group.
    """
    joined = rows.join(found, "key", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "key").alias("root")
    )
    joined = stored(joined, "linked-rows")
    first = joined.groupBy("root").agg(F.min(F.col("id").cast("long")).alias("first"))
    return joined.join(first, "root").select("id", "n_links", "first")


def link_records(
    records: DataFrame, keys: DataFrame, payload: str, link: Callable[[list[np.ndarray]], np.ndarray]
) -> DataFrame:
    """``id, links, component`` of every record with a link, from the buckets in ``keys`` (see ``bucket_links``).

    ``links`` is the weight of all records linked directly, ``component`` the
    smallest id reachable over links.
    """
    found = stored(bucket_links(records, keys, payload, link), "found-links")
    return found.groupBy("id").agg(F.sum("n_links").alias("links")).join(components(found), "id")
