"""Web archives of pages that stand twice or have no id."""

from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from quire.llm import warc

PAGES = "page_id long, url string, html string"


def restored(spark, path, rows):
    warc.write_archive(spark.createDataFrame(rows, PAGES), path, segment=100)
    return Counter(tuple(r) for r in warc.restored(spark, path).collect())


def expected(page_id, html, refers_to=None):
    data = html.encode()
    return page_id, "response" if refers_to is None else "revisit", refers_to, len(data), hashlib.sha256(data).hexdigest()


def test_repeated_pages_stay_apart(spark, scratch):
    long, other = "x" * 250, "y" * 130
    rows = [(1, "a", long), (1, "a", long), (1, "a", other), (2, "b", long), (2, "b", long), (3, "c", other), (None, "d", "short")]
    found = [(1, long), (1, long), (1, other), (2, long, 1), (2, long, 1), (3, other, 1), (None, "short")]
    assert restored(spark, scratch + "/archive", rows) == Counter(expected(*x) for x in found)


def test_version_lines_never_arise_at_ends(spark, scratch):
    texts = ["ends in WARC/1.1", "z" * 92 + "WARC/1.1" + "z" * 40, "WARC/", "WARC/1.1\r\n"]
    rows = [(i, "http://host/WARC/1.1", t) for i, t in enumerate(texts)]
    assert restored(spark, scratch + "/archive", rows) == Counter(expected(i, t) for i, t in enumerate(texts))


def test_copies_of_a_frequent_page_are_spread(spark):
    pages = [(i, "a", "an error page " * 20 if i % 3 == 0 else f"page {i // 2} " * 20) for i in range(6000)]
    found = warc.with_originals(spark.createDataFrame(pages, PAGES).repartition(8), 100)
    first = {}
    for i, _, html in pages:
        first.setdefault(html, i)
    assert {r.page_id: r.original for r in found.collect()} == {i: first[h] if first[h] < i else None for i, _, h in pages}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = found.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        assert sizes.max() < 3 * sizes.median()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
