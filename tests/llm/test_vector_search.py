"""Vector search against an exact one.  All vectors are made up."""

from __future__ import annotations

import numpy as np

from quire.llm import vector_search


def exact(rows: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    score = lambda i: float((rows[i] * rows[query]).sum())
    return sorted((i for i in rows if i != query), key=lambda i: (-score(i), i))[:k]


def test_nearest_are_found_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 500)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(6)
    rows = {i: v for i, v in enumerate(rng.normal(size=(1500, 32)) * rng.uniform(0.5, 2, size=(1500, 1)))}
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in rows.items()], "vec_id long, embedding array<double>, key int")
    got = vector_search.nearest(frame, frame.where("vec_id % 15 = 0"), 10).collect()
    assert len(got) == 100 * 10
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        assert r.score == float((rows[r.query_id] * rows[r.vec_id]).sum())
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = sum(len(set(found[q]) & set(exact(rows, q, 10))) for q in found)
    assert hits >= 0.97 * len(got)


def test_few_vectors_are_compared_in_full():
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(20_000, 64))
    bits, scale, error = vector_search.encode(rows)
    codes = vector_search.pd.DataFrame({"key": range(len(rows)), "bits": [b.tobytes() for b in bits], "scale": scale, "error": error})
    queries = vector_search.pd.DataFrame({"key": range(50), "vector": list(rng.normal(size=(50, 64)))})
    left = sum(map(len, vector_search.promising(codes, queries, 21)))
    assert left < 0.05 * 50 * len(rows)


def test_equal_vectors_repeated_rows_and_missing_ids(spark):
    same, other = [1.0, 2.0], [0.5, 0.5]
    rows = [(i, same) for i in range(100, 160)] + [(7, other), (7, other), (None, same), (8, [0.0, 0.0]), (9, None), (10, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(frame, frame.where("vec_id IN (7, 8, 9, 10, 101, 159)"), 4).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        lists.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert lists == {
        7: [(1, None), (2, 100), (3, 101), (4, 102)],
        101: [(1, None), (2, 100), (3, 102), (4, 103)],
        159: [(1, None), (2, 100), (3, 101), (4, 102)],
    }
