"""Near-duplicate vectors by cross-polytope hashing.

Every table rotates the vectors at random (sign flips and fast Hadamard
transforms, three times) and hashes each to the nearest of the 2d signed axes,
twice per table.  A vector also enters the buckets of its second-nearest axes.
Pairs that share a bucket are verified by cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.links import blocks, link_records, with_smallest_id
from quire.llm.stored import stored
from quire.llm.vectors import comparable, matrix, unit

TABLES = 8


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; its length is a power of two."""
    n, d = rows.shape
    half = 1
    while half < d:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
        half *= 2
    return rows


def nearest_axes(rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the nearest and second-nearest signed axes after a random rotation."""
    for _ in range(3):
        rows = hadamard(rows * rng.choice([-1.0, 1.0], rows.shape[1])) / np.sqrt(rows.shape[1])
    if rows.shape[1] == 1:
        return (rows[:, 0] < 0).astype(np.int64), (rows[:, 0] < 0).astype(np.int64)
    two = np.argpartition(-np.abs(rows), 1, axis=1)[:, :2]
    value = np.take_along_axis(rows, two, axis=1)
    order = np.argsort(-np.abs(value), axis=1, kind="stable")
    codes = np.take_along_axis(2 * two + (value < 0), order, axis=1)
    return codes[:, 0], codes[:, 1]


def bucket_codes(rows: np.ndarray, tables: int) -> np.ndarray:
    """Bucket numbers of each vector: three probes in each of ``tables`` tables."""
    d = rows.shape[1]
    size = 1 << (d - 1).bit_length()
    rows = np.pad(unit(rows), [(0, 0), (0, size - d)])
    rng = np.random.default_rng(size)
    codes = []
    for table in range(tables):
        (a, a2), (b, b2) = nearest_axes(rows, rng), nearest_axes(rows, rng)
        codes += [(table * 2 * size + x) * 2 * size + y for x, y in ((a, b), (a2, b), (a, b2))]
    return np.stack(codes, axis=1)


def near_vectors(vectors: DataFrame, threshold: float = 0.95, tables: int = TABLES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    Two vectors link when their cosine is at least ``threshold``.
    ``component_id`` is the smallest ``vec_id`` reachable over links and
    ``kept`` marks that one.  Vectors that are null, empty, zero or hold a
    null or non-finite component link with nothing, and vectors of different
    lengths do not link.  Only ``vec_id`` and ``embedding`` are read.  Every
    row of ``vectors`` has one in the result; rows with the same ``vec_id``
    and ``embedding`` are one vector.
    """
    key = F.xxhash64("vec_id", "embedding")
    double = F.col("embedding").cast("array<double>")
    rows = vectors.select(key.alias("id"), double.alias("vector")).where(comparable(F.col("vector")))
    same = ["h1", "h2"]
    hashed = rows.select("id", "vector", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    hashed = stored(hashed.dropDuplicates(["id"]), "vectors")
    copies = stored(hashed.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("weight")), "copies")
    records = hashed.drop(*same).join(copies.select(F.col("first").alias("id"), "weight"), "id")

    def codes(batches):
        for batch in batches:
            lengths = np.diff(batch.column("vector").offsets.to_numpy())
            for d in np.unique(lengths):
                some = batch.take(pa.array(np.flatnonzero(lengths == d)))
                found = bucket_codes(matrix(some.column("vector")), tables)
                ends = pa.array(np.arange(0, found.size + 1, found.shape[1], np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
                length = pa.array(np.full(len(found), d, np.int32))
                yield pa.RecordBatch.from_arrays([some.column("id"), length, lists], ["id", "d", "codes"])

    coded = records.select("id", "vector").mapInArrow(codes, "id long, d int, codes array<long>")
    buckets = coded.select("id", F.explode(F.array_distinct("codes")).alias("code"), "d")
    buckets = stored(buckets.select("id", F.xxhash64("d", "code").alias("key")), "buckets")
    keys = stored(blocks(buckets), "buckets")

    def link(rows: list[np.ndarray]) -> np.ndarray:
        if len({len(r) for r in rows}) > 1:
            return np.zeros((len(rows), len(rows)), bool)
        directions = unit(np.stack(rows))
        return directions @ directions.T >= threshold

    linked = link_records(records, keys, "vector", link).withColumnRenamed("id", "first")
    per_copy = hashed.select(F.col("id").alias("key"), *same).join(copies.join(linked, "first", "left"), same)
    found = per_copy.select(
        "key",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("root"),
    )
    named = with_smallest_id(vectors.select(key.alias("key"), F.col("vec_id").alias("id")), found)
    return named.select(
        F.col("id").alias("vec_id"), "n_links", F.col("first").alias("component_id"), F.col("id").eqNullSafe(F.col("first")).alias("kept")
    )
