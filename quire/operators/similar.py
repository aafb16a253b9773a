"""Near-duplicate detail pages under different book ids (editions, mirrored records).

1. Each accepted detail page becomes its visible text (scripts and tags
   removed, entities decoded, white space collapsed), cut into character
   5-grams; Spark ML hashes the 5-gram set (``HashingTF``) and computes a
   MinHash signature (``MinHashLSH``), all inside the JVM.
2. Each book id keeps the signature of its latest page.  Of the pages with equal
   signatures only the one with the smallest book id goes on; the others get its cluster.
3. Locality-sensitive banding: the signature is cut into bands; pages sharing a
   band are a bucket.  Its head, picked at random per band, is compared with
   every other member, and the link is kept when the signatures agree on at
   least ``threshold`` of their positions (an estimate of the 5-gram Jaccard
   similarity).  Of the members that no head resembles, the next is a head too.
   So a group of m copies gives about m links per band, never m * (m - 1) / 2,
   and as heads differ from band to band, pages that resemble some member but
   not the first one are found as well.  A signature travels once to each of its
   buckets, where all heads are picked and compared in one go.
4. Connected components over the kept links give clusters.

Output: one row per page in a cluster of two or more book ids, with the
cluster id (its smallest book id), the cluster size and the estimated
similarity to the cluster's representative page.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, MinHashLSH, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import decode_entities, ustrip
from quire.llm.arrays import ragged
from quire.llm.links import components, whole_groups
from quire.operators.extract import book_ids, detail_pages
from quire.operators.skew import join_counted
from quire.profile import BOOK_SITE, SiteProfile
from quire.sources.workspace import new_run_dir, write_table

# Members of a bucket compared in one task.  A larger bucket is cut into blocks of this
# size, which all meet about HEADS of its members first.
BLOCK = 8192
HEADS = 1024


def visible_text(html):
    """Page text: scripts and styles dropped, tags removed, entities decoded, white space collapsed."""
    no_code = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1\s*>|$)", " ")
    text = decode_entities(F.regexp_replace(no_code, r"<[^>]*>", " "))
    return ustrip(F.regexp_replace(text, r"[\s\p{Z}]+", " "))


def page_signatures(
    captures: DataFrame, num_hashes: int = 128, ngram: int = 5, features: int = 1 << 20, seed: int = 7,
    profile: SiteProfile = BOOK_SITE,
) -> DataFrame:
    """book_id, seq and MinHash signature (array of ``num_hashes`` ints) of each book id's latest page."""
    pages = detail_pages(captures, profile).select(
        "seq", "fetched_at", book_ids(F.col("url"), profile).alias("book_id"), visible_text(F.col("html")).alias("text")
    )
    # MinHash rejects empty sets, and a pushed-down filter may run after it.  So a text
    # without n-grams, whose row is dropped, is padded to one.
    text = F.coalesce("text", F.lit(""))
    padded = F.rpad(text, F.greatest(F.length(text), F.lit(ngram)), F.lit(" "))
    pages = pages.filter(F.length("text") >= ngram).withColumn("chars", F.split(padded, "")).drop("text")
    grams = NGram(n=ngram, inputCol="chars", outputCol="grams").transform(pages)
    tf = HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features").transform(grams)
    model = MinHashLSH(numHashTables=num_hashes, seed=seed, inputCol="features", outputCol="hashes").fit(tf)
    sig = model.transform(tf).select(
        "seq", "fetched_at", "book_id", F.transform("hashes", lambda h: vector_to_array(h)[0].cast("int")).alias("signature")
    )
    latest = sig.groupBy("book_id").agg(F.max(F.struct("fetched_at", "seq", "signature")).alias("m"))
    return latest.select("book_id", F.col("m.seq").alias("seq"), F.col("m.signature").alias("signature"))


def agreement(a, b, n: int):
    """Fraction of positions where two signatures agree (estimated Jaccard similarity)."""
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, v: acc + v) / F.lit(float(n))


def compare_with_heads(threshold: float):
    """Compares the members of each group of equal ``key``, which come in the order of ``place``.

    The first member is a head.  Those that resemble it get it as ``head``; the first of the
    others is the next head, as long as it may ``lead``.  Members that resemble none
    return without a ``head`` and wait.
    """

    def compared(batches):
        for table in whole_groups(batches):
            keys, home, lead = (table.column(c).to_numpy() for c in ("key", "home", "lead"))
            signed = ragged(table.column("signature").chunk(0))[0].reshape(len(keys), -1)
            head, waits = np.full(len(keys), -1), np.zeros(len(keys), bool)
            borders = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for a, b in zip(borders[:-1], borders[1:], strict=True):
                left, rows = np.arange(a, b), signed[a:b]
                while len(left) and lead[left[0]]:
                    first, left, shown, rows = left[0], left[1:], rows[0], rows[1:]
                    alike = np.count_nonzero(rows == shown, axis=1) / signed.shape[1] >= threshold
                    if alike.any():
                        head[left[alike]] = first
                        left, rows = left[~alike], rows[~alike]
                waits[left] = True
            kept = np.flatnonzero(home & (waits | (head >= 0)))
            found = table.select(["book_id", "bucket", "place"]).take(pa.array(kept)).combine_chunks()
            heads = table.column("book_id").take(pa.array(head[kept], mask=head[kept] < 0))
            yield from found.append_column("head", heads).to_batches()

    return compared


def with_first_copy(signatures: DataFrame) -> DataFrame:
    """``book_id, seq, first``: every page and the smallest book id that has the same signature."""
    # Two independent fingerprints stand for the signature, which need not travel.
    prints = [F.xxhash64(F.lit(i), "signature").alias(f"print{i}") for i in range(2)]
    pages = signatures.select("book_id", "seq", *prints)
    groups = pages.groupBy("print0", "print1").agg(F.min("book_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    return join_counted(pages, groups, ["print0", "print1"], "copies").select("book_id", "seq", "first")


def bucket_links(bands: DataFrame, signatures: DataFrame, threshold: float, work: str) -> DataFrame:
    """``a, b``: members of buckets (``book_id, bucket, place``) and the heads they resemble.

    ``place`` is a random number that gives the order in a bucket.  A bucket may hold a large
    share of all pages.  Its first ``HEADS`` members then go to all its blocks and only they
    can lead; what resembles none of them meets again in another round.
    """
    spark, rounds, waiting = bands.sparkSession, 0, bands
    while True:
        sizes = waiting.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        sizes = write_table(sizes, f"{work}/sizes/{rounds}")
        if rounds and sizes.isEmpty():
            return spark.read.parquet(f"{work}/compared").where("head IS NOT NULL").select(
                F.col("book_id").alias("a"), F.col("head").alias("b")
            ).distinct()
        blocks = F.ceil(F.col("members") / BLOCK)
        lead = (blocks == 1) | (F.col("place") / 2.0**64 + 0.5 < HEADS / F.col("members"))
        met = join_counted(waiting, sizes, ["bucket"], "members").select(
            "book_id", "bucket", "place", blocks.alias("blocks"), lead.alias("lead"), F.pmod("place", blocks).alias("own")
        )
        every = F.when(F.col("lead"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own"))
        members = met.join(signatures.select("book_id", "signature"), "book_id").withColumn("block", F.explode(every))
        members = members.select(
            F.when(F.col("blocks") == 1, F.col("bucket")).otherwise(F.xxhash64("bucket", "block")).alias("key"),
            "place", "book_id", "bucket", "lead", (F.col("block") == F.col("own")).alias("home"), "signature",
        )
        grouped = members.repartition("key").sortWithinPartitions("key", "place", "book_id")
        compared = grouped.mapInArrow(compare_with_heads(threshold), "book_id string, bucket long, place long, head string")
        compared = write_table(compared, f"{work}/compared/round={rounds}")
        waiting = compared.where("head IS NULL").select("book_id", "bucket", F.xxhash64("place").alias("place"))
        rounds += 1


def near_duplicate_detail_pages(
    captures: DataFrame,
    threshold: float = 0.8,
    num_hashes: int = 128,
    band_size: int = 4,
    profile: SiteProfile = BOOK_SITE,
    work_dir: str | None = None,
) -> DataFrame:
    """Clusters of book ids whose latest detail pages are nearly the same (see module notes).

    Intermediate tables go to ``work_dir`` (a new folder under the shared
    checkpoint folder by default).
    """
    work = (work_dir or new_run_dir(captures.sparkSession, "near_duplicates")).rstrip("/")
    sigs = write_table(page_signatures(captures, num_hashes, profile=profile), f"{work}/signatures")
    books = write_table(with_first_copy(sigs), f"{work}/copies")
    firsts = sigs.join(books.where("book_id = first"), "book_id", "left_semi").select("book_id", "signature")
    firsts = write_table(firsts, f"{work}/firsts")
    banded = F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes // band_size - 1)),
        lambda b: F.struct(
            F.xxhash64(b, F.slice("signature", b * band_size + 1, band_size)).alias("bucket"),
            F.xxhash64(b, "book_id").alias("place"),
        ),
    )
    bands = firsts.select("book_id", F.explode(banded).alias("band")).select("book_id", "band.*")
    links = bucket_links(bands, firsts, threshold, work)
    labels = components(links.select(F.col("a").alias("id"), F.col("b").alias("root")))
    labels = labels.select(F.col("id").alias("first"), F.col("component").alias("cluster"))
    # Copies share the signature of their first, so only firsts are compared with the representative.
    rep = firsts.select(F.col("book_id").alias("cluster"), F.col("signature").alias("rep_sig"))
    compared = labels.join(firsts.withColumnRenamed("book_id", "first"), "first").join(rep, "cluster").select(
        "first", "cluster", F.round(agreement(F.col("signature"), F.col("rep_sig"), num_hashes), 4).alias("similarity")
    )
    clustered = books.join(compared, "first", "left").select(
        F.coalesce("cluster", "first").alias("cluster"), "book_id", "seq", F.coalesce("similarity", F.lit(1.0)).alias("similarity")
    )
    clustered = write_table(clustered, f"{work}/clustered")
    sized = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size")).where("cluster_size > 1")
    return clustered.join(sized, "cluster").select("cluster", "book_id", "seq", "cluster_size", "similarity")
