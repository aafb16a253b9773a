"""Corpus operators on small made-up tables, against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quire.llm import jobs, line_dedup, ngram_join, packing, pieces, secrets, sharding, toxicity, vector_dedup, vector_search, warc

DOCS = "doc_id long, text string, id string, key int"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: nulls, empty ones, copies, near copies, shared lines, odd white space and one long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeiou") for _ in range(rng.randint(2, 8)))
    found: dict[int, str | None] = {1: None, 2: "", 3: "  \n\n", 4: "one", 5: "tab\t\t two  spaces 　 end ", 6: "a▁b <|endoftext|> 日本"}
    base = [word() for _ in range(120)]
    for i in range(10, 50):
        changed = list(base)
        for _ in range(rng.randint(0, 4)):
            changed[rng.randrange(120)] = word()
        found[i] = " ".join(changed[:60]) + "\n A line that many hold\n" + " ".join(changed[60:])
    found |= {50: found[10], 51: found[10], 60: " ".join(word() for _ in range(30_000))}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], DOCS)


def components(ids, linked):
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_repeated_lines_stay_in_the_first_document(docs, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    first: dict[str, int] = {}
    for i in sorted(texts):
        for line in (texts[i] or "").split("\n"):
            first.setdefault(key(line), i)
    for row in line_dedup.cut_lines(docs, line_dedup.dropped_lines(docs)).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == row.doc_id]
        assert (row.n_lines, row.n_dropped, row.kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_similar_documents_link_as_in_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0
    linked = [(a, b) for a, b in itertools.combinations(texts, 2) if near(a, b)]
    classes = components(texts, linked)
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similarity_join(docs).collect()}
    assert got == {i: (classes[i], sum(i in pair for pair in linked)) for i in texts}


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = sharding.assign_shards(docs.where("doc_id <> 60"), 4).collect()
    assert sorted(r.doc_id for r in rows) == sorted(set(texts) - {60})
    shards = defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    assert len({r.shard for r in rows if r.doc_id in (10, 50, 51)}) == 1
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 3 * max(r.size for r in rows)


def test_packed_pieces_hold_every_token_once(docs, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    with open(path) as file:
        rows = packing.pack(docs, file.read(), capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for s in sequences.values():
        at = 0
        for r in sorted(s, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_pieces_decode_to_the_text(docs, texts):
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        rows = pieces.encode_documents(docs, file.read()).collect()
    assert len(rows) == len(texts) and all(r.round_trip and len(r.ids) == r.n_pieces for r in rows)


def test_encoded_corpus_holds_the_ids_themselves(spark, tmp_path):
    # Made-up texts for the test.
    spark.createDataFrame([(1, "one small text"), (2, ""), (3, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = {r.doc_id: r for r in jobs.encode_pieces(spark, str(tmp_path)).collect()}
    assert len(rows[1].ids) == rows[1].n_pieces > 0 and rows[2].ids == rows[3].ids == []
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows.values())


def test_archives_give_back_every_payload(spark, scratch):
    long = "é" * 450 + " WARC/1.1\r\nContent-Length: 3\r\n\r\n" + "z" * 200
    pages = {1: None, 2: "", 3: "short", 4: "short", 5: long, 6: long, 7: "x\r\n\r\n" * 50}
    frame = spark.createDataFrame([(i, "http://a b/\n", h) for i, h in pages.items()], "page_id long, url string, html string")
    warc.write_archive(frame, scratch + "/archive", segment=100)
    got = {r.page_id: r for r in warc.restored(spark, scratch + "/archive").collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 5) if i == 6 else ("response", None))


@pytest.fixture(scope="module")
def vectors() -> dict[int, list[float] | None]:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 24))
    near = centres[rng.integers(0, 6, 300)] + 0.15 * rng.normal(size=(300, 24))
    odd = {0: None, 1: [0.0] * 24, 2: [float("nan")] * 24, 3: [], 4: near[0].tolist()}
    return odd | {10 + i: v.tolist() for i, v in enumerate(near)}


def test_near_vectors_and_neighbours(spark, vectors):
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    good = {i: np.array(v) for i, v in vectors.items() if v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b])
    linked = [(a, b) for a, b in itertools.combinations(good, 2) if cosine(a, b) >= 0.95]
    classes = components(vectors, linked)
    rows = vector_dedup.near_vectors(frame).collect()
    assert {r.vec_id: r.component_id for r in rows} == classes
    assert sum(r.n_links for r in rows) >= 0.99 * 2 * len(linked)
    found = vector_search.nearest(frame, frame.where("vec_id % 20 = 0"), k=5).collect()
    hits = 0
    queries = [i for i in good if i % 20 == 0]
    for q in queries:
        best = sorted((-(good[q] @ good[i]), i) for i in good if i != q)[:5]
        hits += len({i for _, i in best} & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 5 * len(queries) and hits >= 0.9 * 5 * len(queries)


def test_insults_are_found_with_gaps_and_on_unseen_texts():
    # The insults and the texts around them are made up for the test.
    rng = random.Random(5)
    plain = ["".join(rng.choice(["ka", "lo", "mi", "re", "su", "to"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    bad = ["zwibbleck", "grumphnix", "vexxhorn"]
    made = []
    for i in range(400):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(bad)
        made.append((" ".join(words), i % 4 == 0))
    train, rest = made[:300], made[300:]
    model = toxicity.train(pa.array([t for t, _ in train]), np.array([y for _, y in train]))
    scores = model.scores(pa.array([t for t, _ in rest]))
    assert np.mean((scores >= 0.3) == np.array([y for _, y in rest])) >= 0.97
    gapped = model.scores(pa.array(["kalo zwib-bleck mi", "kalo z w i b b l e c k", "kalo gruumphnix", None, ""]))
    assert (gapped[:3] >= 0.3).all() and (gapped[3:] < 0.3).all()


def test_secrets_are_told_from_other_long_values(spark):
    # Keys and numbers here are made up for the test.
    rng = random.Random(2)
    digits = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"some words here password={digits(18)} and more" if i % 2 else f"see commit {digits(40)} for it") for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, None), (101, "")], "doc_id long, text string")
    found = secrets.scan(docs).collect()
    assert len(found) == 80 and np.mean([r.secret == bool(r.doc_id % 2) for r in found]) >= 0.95
    clean = {r.doc_id: r.text for r in secrets.redacted(docs, secrets.scan(docs)).collect()}
    assert len(clean) == 82 and clean[1] == "some words here password=[SECRET] and more" and clean[100] is None


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    with open(tokenizer_path("byte_bpe_50k.json")) as file:
        tokenizer = file.read()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    results = [
        line_dedup.dropped_lines(docs), ngram_join.similarity_join(docs), sharding.assign_shards(docs, 4),
        packing.pack(docs, tokenizer), secrets.scan(docs), vector_dedup.near_vectors(vectors), vector_search.nearest(vectors, vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)
