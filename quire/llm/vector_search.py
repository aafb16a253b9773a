"""Nearest neighbours by inner product from randomly rotated one-bit codes.

Equal vectors are one entry of the index, with the few smallest ids that can be
among the nearest.  An entry is the signs of its components in four random
rotations, packed into bits, and two numbers: the scale that makes the product
of a query with the signs an unbiased estimate of the inner product, and the
standard error of that estimate.

Only codes meet the queries, block by block.  Vectors whose estimate, raised by
its error bound, reaches the k-th largest estimate are then fetched and compared in
full; all others never leave their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.stored import stored
from quire.llm.vectors import comparable, matrix, unit
from quire.operators.skew import join_counted

BLOCK = 65_536
QUERY_BLOCK = 2048
ROTATIONS = 4
# Standard errors by which an estimate is raised; a neighbour at the border is missed about once in 50 times.
ERRORS = 2.5
VECTOR = ["h1", "h2"]


def rotations(d: int) -> np.ndarray:
    """Random rotations of ``d`` dimensions side by side, the same on every machine."""
    rng = np.random.default_rng(d)
    return np.concatenate([np.linalg.qr(rng.normal(size=(d, d)))[0] for _ in range(ROTATIONS)], axis=1)


def encode(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, scale and standard error (for a query of length 1) of each vector."""
    d = rows.shape[1]
    turned = unit(rows) @ rotations(d)
    sums, length = np.abs(turned).sum(axis=1), np.linalg.norm(rows, axis=1)
    # Share of a code's length that lies along its vector.
    along = sums / (ROTATIONS * np.sqrt(d))
    error = length * np.sqrt(np.maximum(1 / along**2 - 1, 0) / max(d - 1, 1) / ROTATIONS)
    return np.packbits(turned > 0, axis=1), length / sums, error


def promising(codes: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """Entries of a block whose raised estimate reaches the ``k``-th largest estimate, for each query."""
    asked = np.stack(queries["vector"].to_numpy())
    turned = (asked @ rotations(asked.shape[1])).astype(np.float32)
    length = np.linalg.norm(asked, axis=1)
    bits = np.frombuffer(b"".join(codes["bits"]), np.uint8).reshape(len(codes), -1)
    scale, error = (codes[c].to_numpy().astype(np.float32) for c in ("scale", "error"))
    for start in range(0, len(asked), 256):
        some = turned[start : start + 256]
        about = np.empty((len(some), len(codes)), np.float32)
        for at in range(0, len(codes), 8192):
            signs = np.unpackbits(bits[at : at + 8192], axis=1, count=turned.shape[1]).astype(np.float32) * 2 - 1
            about[:, at : at + 8192] = some @ signs.T
        about *= scale
        least = np.partition(about, -k, axis=1)[:, -k, None] if len(codes) > k else np.float32(-np.inf)
        raised = ERRORS * length[start : start + 256, None].astype(np.float32) * error
        query, entry = np.nonzero(about + raised >= least)
        keys = queries["key"].to_numpy()[start + query], codes["key"].to_numpy()[entry]
        yield pd.DataFrame({"query": keys[0], "key": keys[1], "about": about[query, entry], "raised": raised[query, entry]})


def distinct_vectors(vectors: DataFrame, ids: int, name: str) -> DataFrame:
    """``key, h1, h2, vector, d, ids, copies``: each distinct vector once, with its ``ids`` smallest ids."""
    vector = F.col("embedding").cast("array<double>").alias("vector")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector).where(comparable(F.col("vector")))
    rows = rows.withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit("second"), F.col("vector"))})
    copies = rows.groupBy(*VECTOR).agg(F.count(F.lit(1)).alias("copies"))
    first = F.dense_rank().over(Window.partitionBy(*VECTOR).orderBy("vec_id"))
    few = rows.withColumn("place", first).where(F.col("place") <= ids)
    # Null ids are kept as a missing value inside a struct, which collect_set would drop otherwise.
    grouped = few.groupBy(*VECTOR).agg(F.first("vector").alias("vector"), F.collect_set(F.struct("vec_id")).alias("ids"))
    return stored(
        grouped.join(copies, VECTOR).select(
            F.monotonically_increasing_id().alias("key"), *VECTOR, "vector", F.size("vector").alias("d"), "ids", "copies"
        ),
        name,
    )


def index(entries: DataFrame) -> DataFrame:
    """``key, d, bits, scale, error`` of every distinct vector."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("d").to_numpy()
            for d in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == d))
                bits, scale, error = encode(matrix(rows.column("vector")))
                packed = pa.array([b.tobytes() for b in bits], pa.binary())
                columns = [rows.column("key"), rows.column("d"), packed, pa.array(scale), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "d", "bits", "scale", "error"])

    codes = entries.select("key", "d", "vector").mapInArrow(coded, "key long, d int, bits binary, scale double, error double")
    return stored(codes, "search-codes")


def scored(pairs: DataFrame) -> DataFrame:
    """``query, ids, score``: exact inner products of the columns ``vector`` and ``asked``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("d").to_numpy()
            for d in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == d))
                # Row sums, unlike a matrix product, give equal vectors equal scores.
                score = (matrix(rows.column("vector")) * matrix(rows.column("asked"))).sum(axis=1)
                yield pa.RecordBatch.from_arrays([rows.column("query"), rows.column("key"), pa.array(score)], ["query", "key", "score"])

    return pairs.select("query", "key", "d", "vector", "asked").mapInArrow(multiply, "query long, key long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner product for each query.

    Both tables have ``vec_id`` (a number) and ``embedding``; a vector is no candidate
    for the query of its own ``vec_id``.  Scores are exact, in double
    precision; equal scores go to the smaller ``vec_id``.  Vectors that are
    null, empty, zero or hold a null or non-finite component take no part,
    and only vectors of a query's length are its candidates.  A row that stands
    twice is one candidate, and as a query gives its neighbours once.
    """
    # One more than k everywhere, as the query itself may be among them.
    wanted = k + 1
    entries = distinct_vectors(vectors, wanted, "search-vectors")
    asked = distinct_vectors(queries, 1, "search-queries").select("key", *VECTOR, "vector", "d", "copies")
    codes = index(entries)
    n_blocks, n_query_blocks = -(-codes.count() // BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1

    def blocked(frame: DataFrame, n: int, name: str, others: int, other: str) -> DataFrame:
        own = F.pmod(F.xxhash64("key"), F.lit(n)).cast("int").alias(name)
        return frame.select("*", own, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(codes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query": [], "key": [], "about": [], "raised": []})
        return none if codes.empty or queries.empty else pd.concat(promising(codes, queries, wanted))

    block = ["d", "block", "query_block"]
    found = (
        blocked(codes, n_blocks, "block", n_query_blocks, "query_block")
        .groupBy(*block)
        .cogroup(blocked(asked.select("key", "d", "vector"), n_query_blocks, "query_block", n_blocks, "block").groupBy(*block))
        .applyInPandas(search, "query long, key long, about float, raised float")
    )
    # The k-th largest estimate of all blocks leaves fewer than that of each.
    estimates = Window.partitionBy("query").orderBy(F.desc("about")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    least = F.coalesce(F.nth_value("about", wanted).over(estimates), F.lit(float("-inf")))
    pairs = found.withColumn("least", least).where(F.col("about") + F.col("raised") >= F.col("least")).select("query", "key")
    full = pairs.join(entries.select("key", "d", "vector"), "key").join(
        asked.select(F.col("key").alias("query"), F.col("vector").alias("asked")), "query"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("vec_id"))
    ranked = (
        scored(full)
        .join(entries.select("key", "ids"), "key")
        .select("query", "score", F.explode("ids.vec_id").alias("vec_id"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= wanted)
    )
    lists = ranked.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    groups = lists.join(asked.select(F.col("key").alias("query"), *VECTOR, "copies"), "query").select(*VECTOR, "copies", "found")
    ids = queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("v"))
    ids = ids.select("query_id", F.xxhash64("v").alias("h1"), F.xxhash64(F.lit("second"), F.col("v")).alias("h2"))
    joined = join_counted(ids, stored(groups, "search-results"), VECTOR, "copies").dropDuplicates(["query_id", *VECTOR])
    others = F.slice(F.filter("found", lambda n: ~n["vec_id"].eqNullSafe(F.col("query_id"))), 1, k)
    return joined.select("query_id", F.posexplode(others).alias("at", "n")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("n.vec_id").alias("vec_id"), F.col("n.score").alias("score")
    )
