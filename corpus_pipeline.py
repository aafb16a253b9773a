"""From crawled documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps with
their own columns; the last one returns token pieces.  ``run`` writes every result
as Parquet in the shared folder and reads it again for the next stage, so a
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import jobs, line_dedup, ngram_join, packing, secrets, toxicity
from quire.llm.stored import stored


def content_key() -> Column:
    """Tells documents apart by their content, as ids may be null or repeated."""
    return F.xxhash64("doc_id", "text")


def keyed(docs: DataFrame, key: Column) -> DataFrame:
    """``doc_id`` (the ``key``), ``text`` and all other columns as ``row``."""
    return docs.select(key.alias("doc_id"), "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows of ``changed`` (``text, row``) with the columns of ``docs`` in their places and the length of the new text."""

    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        old = F.length("text").cast(docs.schema[name].dataType) if name == "n_chars" else F.col("row")[name]
        return old.alias(name)

    return changed.select(*map(column, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity, learnt from the labels, is below 0.3."""
    model = toxicity.fit(docs, jobs.table(spark, tables_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds too."""
    # Still in the order of the ids; documents without one come first.
    rows = keyed(docs, F.struct("doc_id", F.xxhash64("text").alias("content")))
    cut = line_dedup.cut_lines(rows, line_dedup.dropped_lines(rows))
    return with_text(docs, cut.select(F.col("kept_text").alias("text"), "row"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every near-duplicate class, once."""
    rows = keyed(docs, content_key())
    classes = stored(ngram_join.similarity_join(rows).select("doc_id", "class_id").distinct(), "document-classes")
    given = F.col("row")["doc_id"]
    order = F.struct(given.isNull().alias("last"), given.alias("given"), "doc_id")
    first = rows.select("doc_id", order.alias("order")).join(classes, "doc_id").groupBy("class_id").agg(F.min("order").alias("order"))
    kept = rows.join(first.select(F.col("order")["doc_id"].alias("doc_id")), "doc_id", "left_semi")
    return with_text(docs, kept.dropDuplicates(["doc_id"]))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    path = "row.source" if "source" in docs.columns else None
    rows = keyed(docs, content_key())
    return with_text(docs, secrets.redacted(rows, secrets.scan(rows, path)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return packing.pack(docs, jobs.tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("similarity join", keep_one_of_similar),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table after all stages."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
