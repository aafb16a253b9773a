"""URL resolution (RFC 3986 examples), canonical form laws and host matching."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.functions.urls import canonical_url, fingerprint, resolve_many, url_parts, with_canonical, with_resolved
from quire.operators.links import onsite

BASE = "http://a/b/c/d;p?q"
# Reference resolution examples of RFC 3986 section 5.4 (normal and abnormal).
RFC_EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
    "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s",
    "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x",
    "g;x?y#s": "http://a/b/c/g;x?y#s", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/",
    "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g", "/./g": "http://a/g",
    "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h",
    "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y",
    "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x", "g#s/./x": "http://a/b/c/g#s/./x",
    "g#s/../x": "http://a/b/c/g#s/../x", "http:g": "http:g",
}


def test_rfc_examples_column_form(spark):
    df = spark.createDataFrame([(h, BASE) for h in RFC_EXAMPLES], "href string, base string")
    got = {r.href: r.url for r in with_resolved(df, "href", "base", "url").collect()}
    assert got == RFC_EXAMPLES


def test_rfc_examples_array_form(spark):
    df = spark.createDataFrame([(list(RFC_EXAMPLES), BASE)], "hrefs array<string>, base string")
    out = df.select(F.inline(resolve_many(F.col("hrefs"), url_parts(F.col("base"))))).collect()
    assert {r.href: r.url for r in out} == RFC_EXAMPLES


def canon(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    return [r.c for r in df.select(canonical_url(F.col("url")).alias("c")).collect()]


def test_spellings_of_one_request_are_equal(spark):
    spellings = [
        "https://shelf.example.com/tag/小说?b=2&a=1",
        "  https://SHELF.Example.com:443/tag/小说?a=1&b=2#frag ",
        "HTTPS://shelf.example.com/tag/%E5%B0%8F%E8%AF%B4?a=1&b=2",
    ]
    out = canon(spark, spellings)
    assert out == ["https://shelf.example.com/tag/%E5%B0%8F%E8%AF%B4?a=1&b=2"] * 3


def test_significant_differences_stay(spark):
    out = canon(spark, ["http://h/a", "https://h/a", "https://h/A", "https://h/a/", "https://h/a?x=1", "https://h/a?x=2", "https://h"])
    assert len(set(out)) == 7
    assert out[-1] == "https://h/"


def test_fingerprint_is_hex_sha1(spark):
    df = spark.createDataFrame([("https://h/a",)], "c string")
    fp = df.select(fingerprint(F.col("c")).alias("f")).first().f
    assert len(fp) == 40 and set(fp) <= set(string.hexdigits.lower())


url_text = st.text(alphabet=st.sampled_from(list("aZ09/?&=#.:%-_ @[]\t") + ["é", "小", "　"]), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["http://", "https://", "HTTPS://", "", "//"]), st.sampled_from(["H.example.com", "h:80", "h:443", "h:8080", "u@H:443", "[::1]:80", ""]), url_text), min_size=1, max_size=40))
def test_canonical_is_idempotent(spark, parts):
    urls = [a + b + c for a, b, c in parts]
    df = with_canonical(spark.createDataFrame([(u,) for u in urls], "url string"), "url", "c1")
    df = with_canonical(df, "c1", "c2")
    for r in df.collect():
        assert r.c1 == r.c2, r.url


def test_onsite_host_rules(spark):
    rows = [
        ("https://shelf.example.com/x", False, True),
        ("https://SHELF.EXAMPLE.COM:443/x", False, True),
        ("https://img.shelf.example.com/x", False, True),
        ("https://notshelf.example.com/x", False, False),
        ("https://mirror.example.org/x", False, False),
        ("https://mirror.example.org/x", True, True),
        ("/relative", False, False),
    ]
    df = spark.createDataFrame(rows, "url string, dont_filter boolean, expected boolean")
    got = df.select(onsite(F.col("url"), F.col("dont_filter"), ("shelf.example.com",)).alias("k"), "expected").collect()
    assert all(r.k == r.expected for r in got)
