"""The whole pipeline on the smallest tables."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline


def test_all_stages_from_documents_to_sequences(spark, small):
    pieces = corpus_pipeline.run(spark, small).collect()
    documents = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    cut, sequences = defaultdict(list), defaultdict(int)
    for p in pieces:
        cut[p.doc_id].append((p.start, p.length, p.doc_tokens))
        sequences[p.sequence_id] += p.length
    assert set(cut) < documents and max(sequences.values()) <= 1024
    for parts in cut.values():
        parts.sort()
        assert [start for start, *_ in parts] == [sum(n for _, n, _ in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n, _ in parts) == parts[0][2]
