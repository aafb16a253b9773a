"""Packing of documents that have no id of their own."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa

from quire.llm import packing


def test_documents_without_ids_spread_over_cells(spark):
    rows = [(None if i % 3 else 7, "a few words " * (i % 5)) for i in range(30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        pieces = packing.pack(docs, file.read(), capacity=64).toPandas()
    firsts = pieces[pieces.start == 0]
    assert len(firsts) == len(rows) and firsts.doc_id.isna().sum() == 20_000
    assert pieces.length.sum() == firsts.doc_tokens.sum()
    sequences = pieces.groupby("sequence_id").length.sum()
    assert sequences.max() <= 64 and sequences.mean() > 58
    # A cell's windows have neighbouring numbers.
    assert pieces.groupby(pieces.sequence_id // (1 << 25)).size().max() < len(pieces) / 10


def test_memory_of_encoding_does_not_follow_the_batch():
    # Made-up words for the test, each one a single token.
    encode = lambda words: (np.zeros(len(words), np.int32), np.ones(len(words), np.int64))
    texts = ["some words of a text " * 500] * 1200
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    lengths = [n for pieces in packing.cut_documents([batch], encode, 1024) for n in pieces.column("length").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(lengths) == len(texts) * (500 * 5 + 2) and peak < 40 << 20, (sum(lengths) / len(texts), peak >> 20)
