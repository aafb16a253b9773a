"""Removal of repeated passages, against plain Python.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quire.llm import fingerprints, passages


def expected(rows: list[tuple[int, str | None]], size: int) -> dict[int, tuple[int, int, str]]:
    """Every window of every text, in order, against a set of those before it."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in gone]
        found[doc_id] = (len(words), len(gone), " ".join(kept))
    return found


def made_up(rng: random.Random) -> list[tuple[int, str | None]]:
    word = lambda: "".join(rng.choice("abçde日 ") for _ in range(rng.randint(1, 12)))
    shared = [[word() for _ in range(rng.randint(15, 90))] for _ in range(6)]
    rows: list[tuple[int, str | None]] = [(-3, None), (0, ""), (1, " \n\t "), (2, "la " * 300), (3, "la " * 30), (4, "x y " * 50)]
    for i in range(10, 70):
        words = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            piece = list(rng.choice(shared))
            if rng.random() < 0.5:
                piece[rng.randrange(len(piece))] = word()
            at = rng.randint(0, len(words))
            words[at:at] = piece[rng.randint(0, 5) :]
        rows.append((i, "".join(w + rng.choice([" ", "\n", "  ", "\x0b\t"]) for w in words)))
    return rows + [(90, rows[20][1]), (91, rows[20][1]), (92, " ".join(word() for _ in range(20_000)))]


@pytest.mark.parametrize(("seed", "slice_bytes"), [(1, 8 << 20), (2, 2000)])
def test_same_words_stay_as_with_a_set_of_windows(spark, monkeypatch, seed, slice_bytes):
    monkeypatch.setattr(passages, "SLICE_BYTES", slice_bytes)
    rows = made_up(random.Random(seed))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, doc string, start int").repartition(5)
    got = passages.without_passages(docs, passages.repeated_passages(docs)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected(rows, 20)
    assert len(got) == len(rows)


def test_small_windows_and_batches(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abc") for _ in range(rng.randint(0, 40)))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        got = passages.without_passages(docs, passages.repeated_passages(docs, 5), 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected(rows, 5)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(7, text), (7, text), (7, text + " end"), (None, "other"), (None, None), (9, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = passages.without_passages(docs, passages.repeated_passages(docs)).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    # The repeated row keeps its words or loses them as one; the other text of the id is judged against it.
    sevens = Counter(r.n_removed for r in got if r.doc_id == 7)
    assert sevens in (Counter({0: 2, 25: 1}), Counter({25: 2, 0: 1}))
    assert [r.n_removed for r in got if r.doc_id == 9] == [25]


def test_sources_hold_the_same_words(spark):
    rows = made_up(random.Random(8))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    found = passages.repeated_passages(docs).collect()
    assert found
    for r in found:
        assert (r.source_doc, r.source_start) < (r.doc, r.start)
        n = r.length + 19
        assert words[r.doc][r.start : r.start + n] == words[r.source_doc][r.source_start : r.source_start + n]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.without_passages(docs, passages.repeated_passages(docs)).collect() == []


def test_equal_runs_have_equal_fingerprints():
    words = pa.array([["a", "bb", "a", "bb", "", "a long word of more than eight bytes", "a long word of more than eight bytes!"]])
    (h,) = fingerprints.word_hashes(words, (3,))
    assert h[0] == h[2] and len(set(h.tolist())) == 5
    assert [g for g in fingerprints.grams(h, 2)][0] == fingerprints.grams(h, 2)[2]
    x = np.array([5, 3, 9, 1, 7, 8, 2])
    for size in range(1, 8):
        assert fingerprints.smallest(x, size).tolist() == [min(x[i : i + size]) for i in range(8 - size)]
