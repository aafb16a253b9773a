"""Assignment of documents to shards by best-fit-decreasing bin packing.

Documents with equal texts form one indivisible group.  Groups are taken by
falling size, each into the shard whose remaining capacity fits it most
tightly, found in a balanced tree.  The smallest capacity that needs no more
than the wanted number of shards makes their sizes nearly equal.

Only the few large groups are placed one by one.  Small groups are joined by
hash into bundles first, so the packing step sees a bounded number of
pieces (``PIECES`` bundles and at most as many large groups), however large
the corpus is.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.stored import stored
from quire.operators.skew import number_within_key

PIECES = 8192


class Openings:
    """Remaining capacities of open bins in a two-level balanced tree (leaves of at most 256)."""

    LEAF = 256

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.firsts: list[tuple[int, int]] = [(-1, -1)]

    def add(self, room: int, which: int) -> None:
        i = max(0, bisect_left(self.firsts, (room, which)) - 1)
        leaf = self.leaves[i]
        insort(leaf, (room, which))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[i : i + 1] = [leaf[:half], leaf[half:]]
            self.firsts.insert(i + 1, leaf[half])

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest opening of at least ``size``, or None."""
        i = max(0, bisect_left(self.firsts, (size, -1)) - 1)
        for leaf in range(i, len(self.leaves)):
            at = bisect_left(self.leaves[leaf], (size, -1))
            if at < len(self.leaves[leaf]):
                found = self.leaves[leaf].pop(at)
                if not self.leaves[leaf] and leaf:
                    del self.leaves[leaf], self.firsts[leaf]
                return found
        return None


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each size, in the given order; a size beyond ``capacity`` has a bin of its own."""
    bins, openings, n_bins = [0] * len(sizes), Openings(), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = openings.take(sizes[i])
        if found is None:
            found, n_bins = (max(capacity, sizes[i]), n_bins), n_bins + 1
        bins[i] = found[1]
        openings.add(found[0] - sizes[i], found[1])
    return bins


def even_bins(sizes: list[int], n_bins: int) -> list[int]:
    """Best-fit-decreasing bins at the smallest capacity, by bisection, that needs at most ``n_bins``."""
    low, high = max(-(-sum(sizes) // n_bins), max(sizes, default=0)), sum(sizes)
    best = [0] * len(sizes)
    while low < high:
        capacity = (low + high) // 2
        bins = best_fit_decreasing(sizes, capacity)
        if max(bins) < n_bins:
            best, high = bins, capacity
        else:
            low = capacity + 1
    return best


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, none for a null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def assign_shards(docs: DataFrame, n_shards: int, overhead: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: shards 0 to ``n_shards - 1`` of nearly equal bytes.

    ``size`` is the text's bytes plus ``overhead``.  Equal texts (a null
    counts as empty) share a shard, so only a group larger than an even share
    can make its shard larger than the others.  ``slot`` numbers the
    documents of a shard from 0 without gaps, by ``doc_id``.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (text_bytes(F.col("text")) + overhead).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("h"),
        ),
        "document-sizes",
    )
    key = ["size", "text_crc32", "h"]
    groups = rows.groupBy(*key).agg(F.sum("size").alias("total"))
    corpus = groups.agg(F.sum("total")).first()[0] or 0
    # A group of more than 1 / PIECES of the corpus is a piece of its own: there are fewer than PIECES.
    own = F.col("total") * PIECES > F.lit(corpus)
    bundle = F.pmod(F.xxhash64(*key), F.lit(PIECES)).cast("string")
    piece = F.when(own, F.concat_ws("/", *key)).otherwise(bundle)
    pieces = groups.groupBy(piece.alias("piece")).agg(F.sum("total").alias("total")).orderBy("piece").collect()
    placed = list(zip([p.piece for p in pieces], even_bins([p.total for p in pieces], n_shards), strict=True))
    shards = docs.sparkSession.createDataFrame(placed, "piece string, shard int")
    big = groups.where(own).select(*key, F.concat_ws("/", *key).alias("own_piece"))
    named = rows.join(F.broadcast(big), key, "left").withColumn("piece", F.coalesce("own_piece", bundle))
    sharded = named.join(F.broadcast(shards), "piece").select("doc_id", "size", "text_crc32", "shard")
    numbered = number_within_key(sharded, "shard", ["doc_id"], "slot", dtype="long")
    return numbered.withColumn("slot", F.col("slot") - 1)
