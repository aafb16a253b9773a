"""Similarity self-join of documents on word n-grams, by chosen paths.

A document is the set of its five-word shingles, and two documents link when the
Jaccard similarity of their sets is at least 0.8.  The join splits the corpus
recursively: each node of a run's tree picks positions of the MinHash signature
at random and sends a set down to the children named by its values there, so
similar sets tend to travel together.  Small nodes are compared in full; nodes
that are still large at the last level are compared in blocks.  Runs are
repeated until a pair at the threshold is found with the wanted probability.

Equal shingle sets are joined as one class first, so thousands of copies cost as
much as one document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.arrays import gather, slices, words
from quire.llm.links import blocks, bucket_links, link_records, with_smallest_id
from quire.llm.stored import stored

SIGNATURE = 64
DEPTH = 4
SMALL_NODE = 256
SECOND_CHILD = 0.25
MIX = np.uint64(0x9E3779B97F4A7C15)
# Sets with this share of equal signature values are compared in full.  At a similarity of
# 0.8 a signature stays below it about once in a thousand million pairs.
LIKELY = 0.5


def mixed(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and the offsets of each text's words."""
    from pandas.util import hash_array

    parts = words(texts)
    coded = parts.flatten().dictionary_encode()
    hashes = hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return (hashes[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)), offsets - offsets[0]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and offsets; a shorter text is one shingle of all its words."""
    codes, at = word_codes(texts)
    n_words = np.diff(at)
    counts = np.where(n_words >= size, n_words - size + 1, (n_words > 0).astype(np.int64))
    starts = gather(at[:-1], counts)
    text = np.repeat(np.arange(len(counts)), counts)
    end = np.repeat(at[1:], counts)
    padded = np.concatenate([codes, np.zeros(size, np.uint64)])
    value = np.zeros(len(starts), np.uint64)
    for k in range(size):
        value = mixed(value + MIX) + np.where(starts + k < end, padded[starts + k], np.uint64(0))
    value = mixed(value) >> np.uint64(32)
    combined = np.unique((text.astype(np.uint64) << np.uint64(32)) | value)
    offsets = np.searchsorted(combined, np.arange(len(counts) + 1).astype(np.uint64) << np.uint64(32))
    return (combined & np.uint64(0xFFFFFFFF)), offsets


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values, a row of ``SIGNATURE`` per set; sets must not be empty."""
    factors = np.random.default_rng(7).integers(1 << 62, 1 << 63, SIGNATURE).astype(np.uint64) | np.uint64(1)
    scrambled = mixed(shingles + MIX)
    columns = [np.minimum.reduceat(scrambled * f, offsets[:-1]) >> np.uint64(32) for f in factors]
    return np.stack(columns, axis=1).astype(np.uint32).view(np.int32)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def some_sets(batches, shingle_words: int):
    """Ids, shingle hashes and offsets of the documents with a word, slice by slice."""
    for batch in slices(batches, "text"):
        shingles, offsets = shingle_sets(batch.column("text"), shingle_words)
        some = np.flatnonzero(np.diff(offsets))
        if len(some):
            yield batch.column("doc_id").take(pa.array(some)).cast(pa.int64()), shingles, np.append(offsets[some], offsets[-1])


def document_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, two sums that identify the set and MinHash signature of every document with a word."""

    def signed(batches):
        for ids, shingles, offsets in some_sets(batches, shingle_words):
            scrambled = mixed(shingles + MIX)
            sums = [np.add.reduceat(x, offsets[:-1]).view(np.int64) for x in (scrambled, mixed(scrambled))]
            rows = np.arange(len(ids) + 1) * SIGNATURE
            columns = [ids, np.diff(offsets).astype(np.int32), *sums, lists(signatures(shingles, offsets).ravel(), rows)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:4]), columns[4]], ["doc_id", "n", "s1", "s2", "signature"])

    schema = "doc_id long, n int, s1 long, s2 long, signature array<int>"
    return docs.select("doc_id", "text").mapInArrow(signed, schema)


def document_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``id, shingles`` of every document with a word."""

    def shingled(batches):
        for ids, shingles, offsets in some_sets(batches, shingle_words):
            yield pa.RecordBatch.from_arrays([ids, lists(shingles.astype(np.uint32).view(np.int32), offsets)], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(shingled, "id long, shingles array<int>")


def children(node: Column) -> Column:
    """Keys of the children of a tree node that a set with ``signature`` goes to: one, sometimes two."""
    child = lambda salt: F.xxhash64(
        node, F.get("signature", F.pmod(F.xxhash64(F.lit(salt), node), F.lit(SIGNATURE)).cast("int")), F.lit(salt)
    )
    twice = F.pmod(F.xxhash64(F.lit("second"), node), F.lit(1000)) < int(1000 * SECOND_CHILD)
    return F.when(twice, F.array(child(1), child(2))).otherwise(F.array(child(1)))


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at ``similarity`` has met in a node of the last level with probability ``recall``."""
    together = 1.0
    for _ in range(DEPTH):
        down = similarity * together
        together = 1 - (1 - down) * (1 - SECOND_CHILD * down)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def chosen_paths(classes: DataFrame, runs: int) -> DataFrame:
    """``id, key``: the tree leaves of every class in all runs."""
    roots = F.transform(F.sequence(F.lit(1), F.lit(runs)), lambda run: children(run.cast("long")))
    level = stored(classes.select("id", F.explode(F.flatten(roots)).alias("key")), "paths")
    leaves = []
    for _ in range(1, DEPTH):
        large = level.groupBy("key").count().where(F.col("count") > SMALL_NODE).select("key")
        leaves.append(level.join(large, "key", "left_anti"))
        split = level.join(large, "key", "left_semi").join(classes, "id")
        level = stored(split.select("id", F.explode(children(F.col("key"))).alias("key")), "paths")
        if level.isEmpty():
            break
    for leaf in leaves:
        level = level.unionByName(leaf)
    return level


def likely(signed: list[np.ndarray]) -> np.ndarray:
    """Which signatures of a bucket agree often enough for their sets to be compared."""
    rows = np.stack(signed)
    if len(rows) <= 64:
        return (rows[:, None] == rows[None]).sum(axis=2) >= LIKELY * SIGNATURE
    equal = np.zeros((len(rows), len(rows)), np.int16)
    for column in rows.T:
        equal += column[:, None] == column[None, :]
    return equal >= LIKELY * SIGNATURE


def similar(threshold: float):
    """Compares the shingle sets of a bucket: which pairs reach the threshold."""

    def link(sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(s) for s in sets])
        rows = np.repeat(np.arange(len(sets)), sizes)
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts > 1
        column = (np.cumsum(shared) - 1)[codes]
        kept = shared[codes]
        rows, column = rows[kept], column[kept]
        order = np.argsort(column, kind="stable")
        rows, column = rows[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        width = 4096
        for start in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(column, [start, start + width])
            has = np.zeros((len(sets), min(width, int(column[b - 1]) - start + 1)), np.float32)
            has[rows[a:b], column[a:b] - start] = 1
            common += has @ has.T
        return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3

    return link


def similarity_join(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, recall: float = 0.999
) -> DataFrame:
    """``doc_id, class_id, n_links`` of every document.

    Documents link when their sets of ``shingle_words``-word shingles (words
    are runs of letters and digits, in lower case) have a Jaccard similarity
    of at least ``threshold``.  ``n_links`` counts the other documents linked
    directly, copies included; ``class_id`` is the smallest ``doc_id``
    reachable over links.  A text without words links with nothing, and one
    of fewer words than a shingle is a single shingle.  Only ``doc_id`` and
    ``text`` are read.  Shingles are 32-bit hashes, which moves a similarity
    by less than a ten-thousandth.  Every row of ``docs`` has one in the
    result; rows with the same ``doc_id`` and text are one document.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("doc_id"), "text")
    sets = stored(document_signatures(keyed, shingle_words).dropDuplicates(["doc_id"]), "signatures")
    same = ["n", "s1", "s2"]
    grouped = sets.groupBy(*same).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("weight"))
    grouped = stored(grouped, "classes")
    classes = sets.select(F.col("doc_id").alias("id"), "signature").join(grouped.select("id", "weight"), "id")
    keys = stored(blocks(chosen_paths(classes, runs_needed(threshold, recall))), "buckets")
    near = stored(bucket_links(classes, keys, "signature", likely).select("id").distinct(), "likely")
    texts = keyed.join(near.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    shingled = document_shingles(texts, shingle_words).dropDuplicates(["id"]).join(grouped.select("id", "weight"), "id")
    linked = link_records(shingled, keys.join(near, "id", "left_semi"), "shingles", similar(threshold))
    per_class = grouped.join(linked, "id", "left").select(
        *same,
        F.coalesce("component", "id").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    found = sets.select(F.col("doc_id").alias("key"), *same).join(per_class, same).select("key", "root", "n_links")
    rows = with_smallest_id(docs.select(key.alias("key"), F.col("doc_id").alias("id")), found)
    return rows.select(F.col("id").alias("doc_id"), F.col("first").alias("class_id"), "n_links")
