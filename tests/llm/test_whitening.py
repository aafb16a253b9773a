"""Whitening against a plain covariance of all rows.  All vectors are made up."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from quire.llm import whitening


def test_whitened_rows_equal_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 10)) * np.arange(1, 11) * 0.05).tolist()
    vectors = [(i, v, 7) for i, v in enumerate(rows + [rows[0]] * 150 + [rows[1]] * 2)]
    odd = [(900, None, 0), (901, [], 0), (902, [1.0] * 9 + [None], 0), (903, [float("nan")] * 10, 0), (904, [float("inf")] * 10, 0), (905, [1.0, 2.0], 0), (None, rows[2], 0)]
    got = whitening.whiten(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, n int")).collect()
    kept = {i: v for i, v, _ in vectors} | {None: rows[2]}
    x = np.floor(1024 * np.array(list(kept.values()))).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    exact = dict(zip(kept, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist(), strict=True))
    found = defaultdict(dict)
    for r in got:
        assert r.n == n and r.deviation == exact[r.vec_id] and r.identity_error < 1e-9
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
        found[r.component][r.vec_id] = r.whitened
    assert sorted(found) == list(range(1, 9)) and len(got) == 8 * n
    for component, column in found.items():
        want = centred @ directions[:, component - 1] / np.sqrt(values[component - 1])
        have = np.array([column[i] for i in kept])
        assert np.allclose(have, want * np.sign(have @ want), atol=1e-9)


def test_directions_without_variance_are_left_out(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whiten(frame([])).collect() == []
    assert whitening.whiten(frame([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert {r.component for r in whitening.whiten(frame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (2, [3.0, 4.0])])).collect()} == {1}


def test_huge_components_stay_exact_or_null(spark):
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 1.0]), (3, [1e300, 2.0])]
    got = {r.vec_id: r.deviation for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {1: None, 2: None, 3: None}
