"""Whitening of embeddings: principal components scaled to unit variance.

Components become whole numbers (steps of 1/1024), and equal vectors are grouped
first.  Each distinct vector then counts with its number of copies: in the sums,
in the covariance and in the check of the result.  It is whitened once and joined
back to its rows.

Only one matrix of dimensions by dimensions reaches the driver, added up by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import ragged
from quire.llm.stored import stored
from quire.llm.vectors import finite
from quire.operators.skew import join_counted

KEY = ["h1", "h2"]
STEPS = 1024
ORIGIN = 100_000
# Larger components have no exact step in double precision.
LARGEST = 2.0**42


def whole_numbers(vector: Column) -> Column:
    def step(c: Column) -> Column:
        return F.floor(F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST)) * STEPS).cast("long") + ORIGIN

    return F.transform(vector.cast("array<double>"), step)


@dataclass
class Sums:
    """Number of vectors and exact sum of each dimension."""

    n: int
    totals: list[int]

    def deviations(self, vectors: pa.Array) -> np.ndarray:
        """``n * x - sum`` of every component, exact: in 64 bits where they suffice."""
        x = ragged(vectors)[0].reshape(-1, len(self.totals))
        if max(np.abs(x).max(initial=0) * float(self.n), *map(abs, self.totals)) < 2**61:
            return x * self.n - np.array(self.totals)
        return x.astype(object) * self.n - np.array(self.totals, object)

    def squares(self, deviations: np.ndarray) -> pa.Array:
        """Sum of squared deviations per vector; null where it exceeds 64 bits."""
        about = (deviations.astype(float) ** 2).sum(axis=1)
        if about.max(initial=0) < 2**62:
            return pa.array((deviations * deviations).sum(axis=1).astype(np.int64), pa.int64())
        exact = (deviations.astype(object) ** 2).sum(axis=1)
        return pa.array([s if s < 2**63 else None for s in exact], pa.int64())


def covariance(distinct: DataFrame, sums: Sums) -> np.ndarray:
    """Covariance of all vectors around their mean, each distinct one weighing as many as its copies."""
    d = len(sums.totals)
    upper = np.triu_indices(d)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            centred = sums.deviations(batch.column("x")).astype(float) / sums.n
            total += (centred * batch.column("copies").to_numpy()[:, None]).T @ centred
        columns = [pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array(total[upper])]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", "v"])

    added = distinct.select("x", "copies").mapInArrow(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    rows = added.toPandas()
    found = np.zeros((d, d))
    found[rows["i"], rows["j"]] = found[rows["j"], rows["i"]] = rows["v"] / sums.n
    return found


def identity_error(whitened: DataFrame, n: int, k: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    weight, y = F.col("copies"), lambda i: F.col("whitened")[i]
    means = whitened.agg(*[(F.sum(weight * y(i)) / n).alias(f"m{i}") for i in range(k)]).first()
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    products = [(F.sum(weight * (y(i) - means[i]) * (y(j) - means[j])) / n).alias(f"c{i}_{j}") for i, j in pairs]
    return max(abs(c - (i == j)) for c, (i, j) in zip(whitened.agg(*products).first(), pairs, strict=True))


SCHEMA = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, empty, or hold
    a null or non-finite component take no part; of several lengths only the
    most frequent one does (the longest of equally frequent ones).  Rows that
    stand twice count twice and return twice.  Components run from 1 by falling
    variance; directions without variance are left out, so equal vectors
    alone, or a single one, give no rows.
    """
    spark = vectors.sparkSession
    valid = vectors.where(finite(F.col("embedding").cast("array<double>")) & (F.size("embedding") > 0))
    lengths = valid.groupBy(F.size("embedding").alias("d")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    if usual is None:
        return spark.createDataFrame([], SCHEMA)
    rows = valid.where(F.size("embedding") == usual["d"]).select("vec_id", whole_numbers(F.col("embedding")).alias("x"))
    key = [F.xxhash64("x").alias("h1"), F.xxhash64(F.lit("second"), F.col("x")).alias("h2")]
    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).select(*key, "x", "copies"), "distinct-vectors")
    entry = F.col("entry").cast("decimal(18,0)") * F.col("copies").cast("decimal(18,0)")
    totals = distinct.select("copies", F.posexplode("x").alias("i", "entry")).groupBy("i").agg(F.sum(entry).alias("total"))
    sums = Sums(usual["count"], [int(r["total"]) for r in totals.orderBy("i").collect()])
    values, directions = np.linalg.eigh(covariance(distinct, sums))
    trace = values.sum()
    order = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * trace]
    if not order:
        return spark.createDataFrame([], SCHEMA)
    scaled = directions[:, order] / np.sqrt(values[order])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = sums.deviations(batch.column("x"))
            y = (deviations.astype(float) / sums.n) @ scaled
            starts = pa.array(np.arange(len(y) + 1) * len(order), pa.int32())
            columns = [*map(batch.column, [*KEY, "copies"]), sums.squares(deviations), pa.ListArray.from_arrays(starts, pa.array(y.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "copies", "deviation", "whitened"])

    schema = "h1 long, h2 long, copies long, deviation long, whitened array<double>"
    whitened = stored(distinct.mapInArrow(projected, schema), "whitened-vectors")
    error = identity_error(whitened, sums.n, len(order))
    explained = F.array(*[F.lit(float(values[i] / trace)) for i in order])
    joined = join_counted(rows.select("vec_id", *key), whitened, KEY, "copies")
    return joined.select(
        "vec_id", F.lit(sums.n).cast("long").alias("n"), "deviation", F.posexplode("whitened").alias("i", "whitened")
    ).select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"),
    )
