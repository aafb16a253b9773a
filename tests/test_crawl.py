"""The crawl over a tiny made-up site: follows every link kind, records depth and kind, stops on a cycle."""

from __future__ import annotations

import os

from quire.operators import crawl as C
from quire.operators import frontier as fr
from quire.operators import links as L
from quire.profile import SiteProfile
from tests.pages import DETAIL, INDEX, INDEX_URL, LIST, capture, captures_df

PROFILE = SiteProfile(domains=("books.example.com",), detail_url_pattern=r"^https://books\.example\.com/subject/([0-9]+)/")

# Made-up second list page whose next link points back to the first page (a cycle).
PAGE2 = (
    '<html><body><div class="info"><h2><a href="/subject/1002/">B</a></h2></div>'
    '<span class="next"><a href="/tag/novel">back</a></span></body></html>'
)
# Made-up list page with a next link but no books: the next link is not followed.
EMPTY_LIST = '<html><body><span class="next"><a href="/tag/history?start=20">next</a></span></body></html>'


def site(spark):
    rows = [
        capture(1, INDEX_URL, INDEX, kind="index", dont_filter=True),
        capture(2, "https://books.example.com/tag/novel", LIST, kind="list", dont_filter=True),
        capture(3, "https://books.example.com/tag/novel?type=T&start=20", PAGE2, kind="list"),
        capture(4, "https://books.example.com/subject/1001/", DETAIL),
        capture(5, "https://books.example.com/tag/history", EMPTY_LIST, kind="list", dont_filter=True),
        capture(6, "https://books.example.com/subject/1002/", "short"),
    ]
    starts = spark.createDataFrame([(INDEX_URL,), ("  https://BOOKS.example.com/tag/#x",), ("",)], "url string")
    return starts, captures_df(spark, rows)


def test_crawl_reaches_every_linked_page_once(spark):
    starts, caps = site(spark)
    got = {r.canonical_url: (r.kind, r.depth, r.outcome, r.seq) for r in C.crawl(starts, caps, PROFILE).collect()}
    assert got == {
        "https://books.example.com/tag/": ("index", 0, "parse", 1),
        "https://books.example.com/tag/novel": ("list", 1, "parse", 2),
        "https://books.example.com/tag/history": ("list", 1, "parse", 5),
        "https://books.example.com/subject/1001/": ("detail", 2, "parse", 4),
        "https://books.example.com/tag/novel?start=20&type=T": ("list", 2, "parse", 3),
        "https://books.example.com/subject/1002/": ("detail", 3, "retry", 6),
    }


def page(next_url: str, *books: str) -> str:
    """Made-up list page with book links and a next link."""
    items = "".join(f'<h2><a href="{b}">B</a></h2>' for b in books)
    return f'<div class="info">{items}</div><span class="next"><a href="{next_url}">next</a></span>'


def test_long_chain_takes_few_rounds(spark, scratch):
    url = lambda i: f"https://books.example.com/tag/novel{f'?start={i}' if i else ''}"
    rows = [capture(0, INDEX_URL, INDEX, kind="index", dont_filter=True)]
    rows += [capture(i + 1, url(i), page(url(i + 1), f"/subject/{i // 2}/"), kind="list", dont_filter=not i) for i in range(1000)]
    starts = spark.createDataFrame([(INDEX_URL,)], "url string")
    got = {r.canonical_url: r for r in C.crawl_visits(starts, captures_df(spark, rows), PROFILE, work_dir=f"{scratch}/crawl").collect()}
    assert all(got[url(i)].depth == i + 1 and got[url(i)].chain == url(0) for i in range(1001))
    assert got[url(1000)].outcome == "pending"
    assert all(got[f"https://books.example.com/subject/{i}/"].depth == 2 * i + 2 for i in range(500))
    assert sum(name.startswith("known-") for name in os.listdir(f"{scratch}/crawl/paths-0")) < 15


def test_page_that_is_first_reached_as_a_book_is_no_list(spark):
    url = lambda name: f"https://books.example.com/tag/{name}"
    rows = [
        capture(1, INDEX_URL, INDEX, kind="index", dont_filter=True),
        # "x" is a book of the first page and also the next page of the second one.
        capture(2, url("novel"), page("/tag/b", "/tag/x"), kind="list", dont_filter=True),
        capture(3, url("b"), page("/tag/c", "/tag/k1"), kind="list"),
        capture(4, url("c"), page("/tag/x", "/tag/k2"), kind="list"),
        capture(5, url("x"), page("/tag/y", "/tag/k3") + " " * 1000, kind="list"),
        capture(6, url("y"), page("/tag/novel", "/tag/k4"), kind="list"),
    ]
    starts = spark.createDataFrame([(INDEX_URL,)], "url string")
    got = {r.canonical_url.rsplit("/", 1)[1]: (r.kind, r.depth) for r in C.crawl(starts, captures_df(spark, rows), PROFILE).collect()}
    assert got == {
        "": ("index", 0), "novel": ("list", 1), "history": ("list", 1), "b": ("list", 2), "x": ("detail", 2),
        "c": ("list", 3), "k1": ("detail", 3), "k2": ("detail", 4),
    }


def test_pagination_chains(spark):
    starts, caps = site(spark)
    got = {r.first_page: (r.pages, r.books) for r in C.pagination_depth(starts, caps, PROFILE).collect()}
    assert got == {"https://books.example.com/tag/novel": (2, 2), "https://books.example.com/tag/history": (1, 0)}


def test_links_and_dedupe(spark):
    _, caps = site(spark)
    tags = L.extract_tag_links(caps, PROFILE).orderBy("pos").collect()
    assert [(t.href, t.url) for t in tags] == [
        ("/tag/novel", "https://books.example.com/tag/novel"),
        ("history", "https://books.example.com/tag/history"),
    ]
    nxt = {r.src_seq: r.url for r in L.extract_next_page(caps, PROFILE).collect()}
    assert nxt == {2: "https://books.example.com/tag/novel?start=20&type=T", 3: "https://books.example.com/tag/novel"}
    seen = caps.sparkSession.createDataFrame([("https://BOOKS.example.com/subject/1002/#c", "detail")], "url string, kind string")
    kept = L.drop_seen(L.filter_onsite(L.extracted_requests(caps, PROFILE), profile=PROFILE), seen).collect()
    canon = sorted(r.canonical_url for r in kept if not r.dont_filter)
    assert canon == [
        "https://books.example.com/subject/1001/",
        "https://books.example.com/tag/novel",
        "https://books.example.com/tag/novel?start=20&type=T",
    ]
    assert all(r.new_seen == (not r.dont_filter) for r in kept)


def test_match_and_pending(spark):
    _, caps = site(spark)
    spark_ = caps.sparkSession
    queue = spark_.createDataFrame(
        [("https://books.example.com/tag/novel#top", "list", 0, 1, None, True, None),
         ("https://books.example.com/subject/9/", "detail", 1, 2, None, False, None)],
        "url string, kind string, priority int, depth int, referer string, dont_filter boolean, enqueued_at timestamp_ntz",
    )
    got = {r.canonical_url: (r.seq, r.pending) for r in fr.match_captures(queue, caps).collect()}
    assert got == {"https://books.example.com/tag/novel": (2, False), "https://books.example.com/subject/9/": (None, True)}
    pend = [r.canonical_url for r in fr.pending_requests(queue, caps).collect()]
    assert pend == ["https://books.example.com/subject/9/"]


def test_next_batch_and_pacing(spark):
    rows = [(f"https://h{i % 2}.example.com/p{i}", "detail" if i % 3 else "list", 1 if i % 3 else 0, i % 4, None, False, None) for i in range(10)]
    queue = spark.createDataFrame(rows + rows[:2], "url string, kind string, priority int, depth int, referer string, dont_filter boolean, enqueued_at timestamp_ntz")
    batch = fr.next_batch(queue, 5).collect()
    assert [r.rank for r in batch] == [1, 2, 3, 4, 5]
    assert all(r.priority == 1 for r in batch)
    paced = fr.pace_by_host(queue, 5, 5).orderBy("rank").collect()
    per_host = {}
    for r in paced:
        per_host.setdefault(r.host, []).append(r.offset_s)
    assert all(v == [5 * i for i in range(len(v))] for v in per_host.values())
