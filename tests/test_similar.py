"""Near-duplicate detail pages: copies under other ids cluster, distinct pages do not."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

from quire.operators import similar
from quire.operators.extract import book_ids, detail_pages
from quire.operators.similar import near_duplicate_detail_pages, visible_text
from quire.sources import tables
from tests.pages import capture, captures_df

random.seed(11)
# Made-up intro texts for the test: three distinct texts of random letters.
TEXTS = ["".join(random.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(3000)) for _ in range(3)]


def page(text: str, title: str) -> str:
    return f"<html><body><h1><span>{title}</span></h1><div class='intro'><p>{text}</p></div></body></html>"


def test_copies_cluster_and_distinct_pages_stay_apart(spark):
    base = TEXTS[0]
    edited = base[:1500] + "XYZ" + base[1503:]  # a near copy: three characters changed
    rows = [
        capture(1, "https://shelf.example.com/subject/11/", page(base, "A")),
        capture(2, "https://shelf.example.com/subject/12/", page(edited, "A (2nd edition)")),
        capture(3, "https://shelf.example.com/subject/13/", page(base, "A")),
        capture(4, "https://shelf.example.com/subject/14/", page(TEXTS[1], "B")),
        capture(5, "https://shelf.example.com/subject/15/", page(TEXTS[2], "C")),
        capture(6, "https://shelf.example.com/subject/11/", page(base, "A")),  # re-crawl of the same book
    ]
    got = {r.book_id: (r.cluster, r.cluster_size) for r in near_duplicate_detail_pages(captures_df(spark, rows)).collect()}
    assert got == {"11": ("11", 3), "12": ("11", 3), "13": ("11", 3)}


def test_editions_equal_an_exact_comparison(spark, medium):
    captures = tables.read_table(spark, medium, "edition_captures")
    pages = detail_pages(captures)
    rows = pages.select("fetched_at", "seq", book_ids(pages.url).alias("book"), visible_text(pages.html).alias("text")).collect()
    latest = {r.book: r.text for r in sorted(rows, key=lambda r: (r.fetched_at, r.seq))}
    grams = {book: {text[i : i + 5] for i in range(len(text) - 4)} for book, text in latest.items()}
    root = {book: book for book in grams}

    def top(book):
        return book if root[book] == book else top(root[book])

    for a, b in itertools.combinations(sorted(grams), 2):
        if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            root[top(b)] = top(a)
    groups = defaultdict(set)
    for book in grams:
        groups[top(book)].add(book)
    pairs = lambda groups: {p for g in groups for p in itertools.combinations(sorted(g), 2)}
    want = pairs(groups.values())
    found = defaultdict(set)
    for r in near_duplicate_detail_pages(captures).collect():
        found[r.cluster].add(r.book_id)
    got = pairs(found.values())
    assert want and len(got & want) >= 0.9 * len(want) and len(got & want) >= 0.9 * len(got)


def test_unlike_pages_of_a_bucket_are_compared_in_one_round(spark, tmp_path):
    # Made-up pages for the test: half of each text is the same, so many share a bucket and none is a copy.
    own = ["".join(random.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(1000)) for _ in range(40)]
    rows = [capture(i, f"https://shelf.example.com/subject/{i + 100}/", page(TEXTS[0] + text, "A")) for i, text in enumerate(own)]
    near_duplicate_detail_pages(captures_df(spark, rows), threshold=0.95, work_dir=f"{tmp_path}/work").collect()
    assert len([name for name in os.listdir(f"{tmp_path}/work/compared") if name.startswith("round=")]) == 1


def test_buckets_cut_into_blocks_lose_no_copy(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 8)
    monkeypatch.setattr(similar, "HEADS", 4)
    rows = [capture(i, f"https://shelf.example.com/subject/{i + 100}/", page(TEXTS[i % 2], "A")) for i in range(60)]
    got = {r.book_id: (r.cluster, r.cluster_size) for r in near_duplicate_detail_pages(captures_df(spark, rows)).collect()}
    assert got == {str(i + 100): (str(i % 2 + 100), 30) for i in range(60)}


def test_equal_pages_meet_no_other_bucket_member(spark, tmp_path):
    rows = [capture(i, f"https://shelf.example.com/subject/{i + 100}/", page(TEXTS[i % 2], "A")) for i in range(60)]
    found = near_duplicate_detail_pages(captures_df(spark, rows), work_dir=f"{tmp_path}/work")
    assert {(r.book_id, r.cluster, r.cluster_size, r.similarity) for r in found.collect()} == {
        (str(i + 100), str(i % 2 + 100), 30, 1.0) for i in range(60)
    }
    assert spark.read.parquet(f"{tmp_path}/work/compared").isEmpty()


def test_near_copies_in_blocks_stay_together(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK", 8)
    monkeypatch.setattr(similar, "HEADS", 4)
    # Made-up endings for the test make every page a little different.
    rows = [capture(i, f"https://shelf.example.com/subject/{i + 100}/", page(f"{TEXTS[i % 2]} copy {i * 7919}", "A")) for i in range(60)]
    got = {r.book_id: (r.cluster, r.cluster_size) for r in near_duplicate_detail_pages(captures_df(spark, rows)).collect()}
    assert got == {str(i + 100): (str(i % 2 + 100), 30) for i in range(60)}
