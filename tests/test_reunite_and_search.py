"""Records under fallback ids, and title search through the index, against plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quire.operators import catalog, merge
from quire.plans import batch
from quire.sources import tables
from quire.sources.schemas import BOOK_COLUMNS, BOOKS

FAILED = {"请求失败", "解析出错"}


def expected(books) -> dict:
    groups = defaultdict(list)
    for r in books:
        number = re.search(r"/subject/([0-9]+)(?:[/?#]|\Z)", r.url or "")
        alias = not re.fullmatch("[0-9]+", r.book_id) and number is not None
        groups[number[1] if alias else r.book_id].append((alias, r))
    found = {}
    for book, rows in groups.items():
        if any(alias for alias, _ in rows):
            rows.sort(key=lambda p: p[1].book_id)
            rows.sort(key=lambda p: p[1].crawl_time or "", reverse=True)
            rows.sort(key=lambda p: p[1].title in FAILED)
            record = {c: next((r[c] for _, r in rows if r[c] is not None), None) for c in BOOK_COLUMNS}
            record |= {"book_id": book, "error_info": rows[0][1].error_info}
            found[book] = record | {"aliases": sorted(r.book_id for alias, r in rows if alias)}
    return found


def test_aliases_are_merged_and_the_catalogue_is_whole(spark, medium, scratch):
    got = {r.book_id: r.asDict() for r in batch.reunite_book_records(spark, medium, f"{scratch}/catalogue").collect()}
    writes = batch.capture_writes(tables.captures(spark, medium))
    before = merge.load_book_writes(tables.books(spark, medium), writes).collect()
    want = expected(before)
    assert want and got == want
    (snapshot,) = batch.snapshots.complete_snapshots(spark, f"{scratch}/catalogue")
    after = spark.read.schema(BOOKS).parquet(snapshot)
    assert merge.reunited_books(after).isEmpty()
    gone = {alias for r in want.values() for alias in r["aliases"]}
    assert {r.book_id for r in after.collect()} == {r.book_id for r in before} - gone | set(want)


@pytest.mark.parametrize(
    "keyword", ["sol", "SOLar", "s.l", "so+l", "sola?r", "the.*of", "^The ", "a|b", "(sol|luna)r", "[st]ol", r"\d+", "小说", "", "σας", "no such title"]
)
def test_index_finds_what_the_scan_finds(spark, medium, keyword):
    books = tables.books(spark, medium)
    more = books.limit(4).drop("title", "book_id").withColumn("n", F.monotonically_increasing_id())
    titles = F.element_at(F.array(*map(F.lit, ["ΟΔΟΣ ΣΑΣ", "SOOOL", "Straße solr", None])), (more.n % 4 + 1).cast("int"))
    books = books.unionByName(more.select("*", titles.alias("title"), F.concat(F.lit("x"), "n").alias("book_id")).drop("n"))
    found = {tuple(r) for r in catalog.search_with_index(books, catalog.title_index(books), keyword).collect()}
    assert found == {tuple(r) for r in catalog.search_books(books, keyword).collect()}
