"""Tag, book and next-page links of real captures against a DOM-based brute force."""

from __future__ import annotations

from quire.operators import links, triage
from quire.sources import tables
from tests.dom import Dom, find
from tests.test_generic_pages import resolve


def base_of(dom, url):
    base = next((b.attrs.get("href") for b in find(dom.root.walk(), "base") if b.attrs.get("href")), None)
    return resolve(base.strip(), url) if base else url


def hrefs(anchors):
    return [a.attrs["href"].strip() for a in anchors if a.attrs.get("href") is not None]


def test_link_extractors_match(spark, medium):
    caps = tables.captures(spark, medium)
    routed = triage.routed_rows(caps).filter("outcome = 'parse' AND html IS NOT NULL AND kind IN ('index', 'list')")
    pages = {r.seq: (r.url, r.kind, r.html) for r in routed.select("seq", "url", "kind", "html").collect()}
    want_tags, want_books, want_next = set(), set(), set()
    for seq, (url, kind, html) in pages.items():
        dom = Dom(html)
        nodes = list(dom.root.walk())
        base = base_of(dom, url)
        if kind == "index":
            found = hrefs(a for t in find(nodes, "table", cls="tagCol") for td in find(t.walk(), "td") for a in find(td.walk(), "a"))
            if not found:
                found = hrefs(
                    a for d in find(nodes, "div", cls="article") for t in find(d.walk(), "table")
                    for td in find(t.walk(), "td") for a in find(td.walk(), "a")
                )
            want_tags |= {(seq, i, h, resolve(h, base)) for i, h in enumerate(found)}
        else:
            books = hrefs(a for d in find(nodes, "div", cls="info") for h2 in find(d.elements(), "h2") for a in find(h2.elements(), "a"))
            want_books |= {(seq, i, h, resolve(h, base)) for i, h in enumerate(books)}
            nxt = hrefs(a for s in find(nodes, "span", cls="next") for a in find(s.walk(), "a"))
            if books and nxt:
                want_next.add((seq, nxt[0], resolve(nxt[0], base)))
    got_tags = {(r.src_seq, r.pos, r.href, r.url) for r in links.extract_tag_links(caps).collect()}
    got_books = {(r.src_seq, r.pos, r.href, r.url) for r in links.extract_book_links(caps).collect()}
    got_next = {(r.src_seq, r.href, r.url) for r in links.extract_next_page(caps).collect()}
    assert got_tags == want_tags
    assert got_books == want_books
    assert got_next == want_next


def test_link_yield_counts(spark, medium):
    caps = tables.captures(spark, medium)
    routed = {r.seq: r.outcome for r in triage.route_responses(caps).collect()}
    rows = {r.seq: r for r in caps.collect()}
    want = {}
    for seq, r in rows.items():
        if r.kind not in ("index", "list") or routed[seq] != "parse":
            continue
        try:
            html = bytes(r.body).decode("utf-8") if r.body is not None else None
        except UnicodeDecodeError:
            html = None
        count = 0
        if html is not None:
            nodes = list(Dom(html).root.walk())
            if r.kind == "index":
                tags = hrefs(a for t in find(nodes, "table", cls="tagCol") for td in find(t.walk(), "td") for a in find(td.walk(), "a"))
                if not tags:
                    tags = hrefs(
                        a for d in find(nodes, "div", cls="article") for t in find(d.walk(), "table")
                        for td in find(t.walk(), "td") for a in find(td.walk(), "a")
                    )
                count = len(tags)
            else:
                books = hrefs(a for d in find(nodes, "div", cls="info") for h2 in find(d.elements(), "h2") for a in find(h2.elements(), "a"))
                nxt = hrefs(a for s in find(nodes, "span", cls="next") for a in find(s.walk(), "a"))
                count = len(books) + (1 if books and nxt else 0)
        want[seq] = (count, len(r.body) if r.body is not None else 0, r.status)
    got = {r.seq: (r.links, r.body_bytes, r.status) for r in links.link_yield(caps).collect()}
    assert got == want
