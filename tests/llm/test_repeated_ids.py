"""Documents and vectors whose ids are null or repeated.  Texts and the password are made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from quire.llm import ngram_join, vector_dedup

LINE = "a line that several documents hold"
SECRET = "password=Zx9kQ2mT7p"
ROWS = [
    *[(1, f"{LINE}\nfirst of its kind {SECRET}", "a", 0)] * 3,
    (1, f"other words under the same id\n{LINE}", "b", 0),
    (None, f"nobody gave this one an id {SECRET}", "c", 0),
    (2, f"{LINE}\nsecond of another kind", None, 0),
    (3, None, "d", 0),
]


def test_stages_keep_every_document(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string, n_chars int")
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert Counter((r.doc_id, r.source) for r in cut) == Counter((r[0], r[2]) for r in ROWS)
    assert len({r.text for r in cut if LINE in r.text}) == 1 and all(r.n_chars == len(r.text) for r in cut)
    one = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert Counter((r.doc_id, r.source) for r in one) == Counter({(r[0], r[2]) for r in ROWS})
    clean = corpus_pipeline.redact_secrets(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in clean) == Counter(
        (i, t and t.replace(SECRET, "password=[SECRET]")) for i, t, *_ in ROWS
    )


def test_similarity_join_has_one_row_per_row(spark):
    docs = spark.createDataFrame([(5, "one two three")] * 3 + [(7, "one two three"), (None, "four"), (8, "")], "doc_id long, text string")
    got = Counter(tuple(r) for r in ngram_join.similarity_join(docs).collect())
    assert got == Counter({(5, 5, 1): 3, (7, 5, 1): 1, (None, None, 0): 1, (8, 8, 0): 1})


def test_near_vectors_have_one_row_per_row(spark):
    rows = [(5, [1.0, 2.0])] * 3 + [(7, [1.0, 2.1]), (None, [-3.0, 1.0]), (8, None)]
    got = Counter(tuple(r) for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect())
    assert got == Counter({(5, 1, 5, True): 3, (7, 1, 5, False): 1, (None, 0, None, True): 1, (8, 0, 8, True): 1})
