"""Removal of lines that repeat across documents.

Only hashes and positions of lines travel.  They are range-partitioned by
hash, document and position, so even a line that stands in a third of all
documents spreads over many tasks.  Within a partition the sorted rows are
read in order and the first document of every line comes first; the few lines
whose run crosses partitions (at most one per partition border) take their
first document from the earliest of them.

The answer per document is a bitmap of dropped lines, and texts are cut
where they lie next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.stored import stored

WORD = 62
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, with A-Z in lower case."""
    stripped = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.translate(stripped, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_lines(text: Column) -> Column:
    """Lines of a text split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``h1, h2, doc_id, pos`` of every line whose key has at least ``min_chars`` code points."""
    lines = docs.select("doc_id", F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))
    keys = lines.select("doc_id", "pos", line_key(F.col("line")).alias("key"))
    hashes = [F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), F.col("key")).alias("h2")]
    return keys.where(F.char_length("key") >= min_chars).select(*hashes, "doc_id", "pos")


def dropped_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Bitmaps of the lines each document loses: ``doc_id``, ``dropped`` array of longs.

    Bit ``i % 62`` of ``dropped[i div 62]`` is set when the key of line ``i``
    has at least ``min_chars`` code points and a document with a smaller
    ``doc_id`` holds it too.  Repeats inside the first document stay, and
    documents that lose nothing have no row.  Only ``doc_id`` (a unique
    number) and ``text`` are read, so other columns may have any name.
    """
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = line_hashes(docs, min_chars).repartitionByRange(slices, *KEY, "doc_id", "pos")
    run = Window.partitionBy(*KEY, "slice").orderBy("doc_id", "pos")
    lines = stored(
        ranged.withColumn("slice", F.spark_partition_id()).withColumn("first_doc", F.first("doc_id").over(run)),
        "repeated-lines",
    )
    crossing = (
        lines.groupBy(*KEY)
        .agg(F.min("first_doc").alias("first_of_all"), F.min("slice").alias("a"), F.max("slice").alias("b"))
        .where("a < b")
        .drop("a", "b")
    )
    # At most one line per border between slices, so this side is always small.
    later = lines.join(F.broadcast(crossing), KEY, "left").where(
        F.col("doc_id") > F.coalesce("first_of_all", "first_doc")
    )
    words = later.groupBy("doc_id", F.floor(F.col("pos") / WORD).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD})")).alias("bits")
    )
    found = words.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"), F.max("word").alias("last")
    )
    dense = F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.col("found")[w], F.lit(0)))
    return found.select("doc_id", dense.alias("dropped"))


def cut_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` (before) and ``n_dropped`` added.

    ``kept_text`` is the text without the lines marked in ``dropped``, the
    rest joined by line feeds; a null text counts as empty.
    """
    marks = dropped.select(F.col("doc_id"), F.col("dropped").alias("_dropped"))
    lines = text_lines(F.col("text"))
    keep = F.filter(
        lines,
        lambda _, i: F.coalesce(F.get("_dropped", F.floor(i / WORD).cast("int")), F.lit(0)).bitwiseAND(
            F.expr("1L") * F.call_function("shiftleft", F.lit(1).cast("long"), i % WORD)
        )
        == 0,
    )
    n_dropped = F.aggregate("_dropped", F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w))
    return (
        docs.join(marks, "doc_id", "left")
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.coalesce(n_dropped, F.lit(0).cast("long")))
        .withColumn(
            "kept_text",
            F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(keep, "\n")),
        )
        .drop("_dropped")
    )
