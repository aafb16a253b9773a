"""Corpus jobs: each reads the tables it needs from a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    lexical,
    line_dedup,
    ngram_join,
    packing,
    passages,
    pieces,
    secrets,
    sharding,
    toxicity,
    vector_dedup,
    vector_search,
    warc,
    whitening,
)
from quire.sources.tables import table_path
from quire.sources.workspace import new_run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> bytes:
    """A public tokenizer file from the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 24 shards of nearly equal bytes, equal texts together."""
    sharded = sharding.assign_shards(table(spark, tables_dir, "documents"), n_shards=24)
    law = [F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")]
    return sharded.select("doc_id", "size", "text_crc32", law[0], "shard", "slot", law[1])


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document before and after removal of repeated ones, with a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = line_dedup.cut_lines(docs, line_dedup.dropped_lines(docs))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 1,024 tokens."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer)


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return ngram_join.similarity_join(table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with its payload's length and digest."""
    path = new_run_dir(spark, "warc")
    warc.write_archive(table(spark, tables_dir, "pages"), path)
    return warc.restored(spark, path)


def dedupe_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and keep flag of every embedding at a cosine of 0.95 or more."""
    return vector_dedup.near_vectors(table(spark, tables_dir, "embeddings"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth one, by inner product."""
    vectors = table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the last quarter is held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, their number and digest, and whether they decode to its text."""
    return pieces.encode_documents(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate credential in every document with its score, its value replaced by a digest."""
    found = secrets.scan(table(spark, tables_dir, "documents"), path="source")
    return found.select("doc_id", "start", "stop", F.sha2("candidate", 256).alias("candidate_sha256"), "score", "secret")


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item, to find leaked items."""
    return lexical.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight whitened components of every embedding."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"))


def remove_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document, those in passages of 20 words that stand earlier in the corpus, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents")
    kept = passages.without_passages(docs, passages.repeated_passages(docs))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
