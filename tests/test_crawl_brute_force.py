"""The crawl over real captures against a breadth-first crawl written directly in Python.

Independent pieces: a Python canonicaliser written from the canonical-form
rules, the routing rule, and the DOM-based link extraction of the link test.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from quire.operators import crawl as C
from quire.sources import tables
from tests.dom import Dom, find
from tests.test_generic_pages import PARTS, resolve

KIND_RANK = {"index": 0, "list": 1, "detail": 2}


def pct(text: str) -> str:
    return "".join(c if 0x20 <= ord(c) <= 0x7E else "".join(f"%{b:02X}" for b in c.encode()) for c in text)


def canonical(url: str) -> str:
    m = PARTS.match(url.strip())
    scheme = (m.group(1) or "").lower()
    out = scheme + ":" if m.group(1) else ""
    if m.group(2):
        a = re.match(r"(?s)^(.*@)?(.*?)((?::[0-9]*)*)\Z", m.group(3))
        digits = re.findall(r"[0-9]+", a.group(3))
        port = digits[-1] if digits else ""
        default = port == "" or (scheme, port) in {("http", "80"), ("https", "443")}
        out += "//" + (a.group(1) or "") + a.group(2).lower() + ("" if default else ":" + port)
    path = "/" if m.group(2) and m.group(4) == "" else m.group(4)
    out += pct(path)
    if m.group(5):
        out += "?" + "&".join(sorted(pct(m.group(6)).split("&")))
    return out.strip()


def route(kind, dont_filter, c):
    status = 200 if c["status"] is None and c["error_kind"] is None else c["status"]
    body = c["body"]
    if c["error_kind"] is not None:
        return "fail"
    if c["final_url"] and ("login" in c["final_url"] or "accounts.example.com" in c["final_url"]):
        return "retry"
    allowed = {"index": {302, 403, 404, 429}, "detail": {403, 404, 429}}.get(kind, set())
    if kind == "list":
        allowed = {302, 403, 404, 429} if dont_filter else {403, 404}
    if not (200 <= status <= 299) and status not in allowed:
        return "fail"
    challenge = body is not None and ("验证码".encode() in body or "人机验证".encode() in body)
    if kind == "index" and (status == 403 or challenge):
        return "retry"
    if kind == "detail" and (body is None or len(body) < 1000):
        return "retry"
    return "parse"


def onsite(url, dont_filter):
    m = re.match(r"(?i)^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", url.strip())
    host = m.group(1).lower() if m else ""
    return dont_filter or host == "shelf.example.com" or host.endswith(".shelf.example.com")


def links_of(c):
    """Requests a capture yields: tag links from index captures, book and next links from list captures."""
    try:
        html = bytes(c["body"]).decode("utf-8")
    except (UnicodeDecodeError, TypeError):
        return []
    dom = Dom(html)
    nodes = list(dom.root.walk())
    base = next((b.attrs["href"].strip() for b in find(nodes, "base") if b.attrs.get("href")), None)
    base = resolve(base, c["url"]) if base else c["url"]

    def hrefs(anchors):
        return [a.attrs["href"].strip() for a in anchors if a.attrs.get("href") is not None]

    out = []
    if c["kind"] == "index":
        tags = hrefs(a for t in find(nodes, "table", cls="tagCol") for td in find(t.walk(), "td") for a in find(td.walk(), "a"))
        if not tags:
            tags = hrefs(
                a for d in find(nodes, "div", cls="article") for t in find(d.walk(), "table")
                for td in find(t.walk(), "td") for a in find(td.walk(), "a")
            )
        out += [("index", resolve(h, base), "list", True) for h in tags]
    if c["kind"] == "list":
        books = hrefs(a for d in find(nodes, "div", cls="info") for h2 in find(d.elements(), "h2") for a in find(h2.elements(), "a"))
        out += [("list", resolve(h, base), "detail", False) for h in books]
        nxt = hrefs(a for s in find(nodes, "span", cls="next") for a in find(s.walk(), "a"))
        if books and nxt:
            out.append(("list", resolve(nxt[0], base), "list", False))
    return [(via, u, k, d) for via, u, k, d in out if onsite(u, d)]


def test_crawl_matches_python_bfs(spark, medium):
    caps = {r.seq: r.asDict() for r in tables.captures(spark, medium).collect()}
    latest = {}
    for c in caps.values():
        key = canonical(c["url"])
        if key not in latest or (c["fetched_at"], c["seq"]) > (latest[key]["fetched_at"], latest[key]["seq"]):
            latest[key] = c
    seeds = {u.strip() for u in (r.url for r in tables.start_urls(spark, medium).collect()) if u.strip()}
    frontier = {canonical(u): ("index", True) for u in seeds}
    visited, depth = {}, 0
    while frontier:
        reached = defaultdict(list)
        for key, (kind, dont_filter) in frontier.items():
            c = latest.get(key)
            outcome = "pending" if c is None else route(kind, dont_filter, c)
            visited[key] = (kind, depth, outcome, None if c is None else c["seq"])
            if outcome == "parse":
                for via, url, target_kind, target_df in links_of(c):
                    if via == kind:
                        reached[canonical(url)].append((KIND_RANK[target_kind], not target_df, target_kind, target_df))
        frontier = {k: min(v)[2:] for k, v in reached.items() if k not in visited}
        depth += 1
    got = {r.canonical_url: (r.kind, r.depth, r.outcome, r.seq) for r in C.crawl(
        tables.start_urls(spark, medium), tables.captures(spark, medium)).collect()}
    assert got == visited


def test_pagination_depth_matches_python_bfs(spark, medium):
    caps = {r.seq: r.asDict() for r in tables.captures(spark, medium).collect()}
    latest = {}
    for c in caps.values():
        key = canonical(c["url"])
        if key not in latest or (c["fetched_at"], c["seq"]) > (latest[key]["fetched_at"], latest[key]["seq"]):
            latest[key] = c
    seeds = {u.strip() for u in (r.url for r in tables.start_urls(spark, medium).collect()) if u.strip()}
    frontier = {canonical(u): ("index", True, None) for u in seeds}
    visited = {}
    while frontier:
        reached = defaultdict(list)
        for key, (kind, dont_filter, chain) in frontier.items():
            c = latest.get(key)
            outcome = "pending" if c is None else route(kind, dont_filter, c)
            visited[key] = (kind, chain, outcome, c)
            if outcome == "parse":
                for via, url, target_kind, target_df in links_of(c):
                    if via == kind:
                        target = canonical(url)
                        new_chain = target if (via == "index" and target_kind == "list") else chain
                        reached[target].append((KIND_RANK[target_kind], not target_df, new_chain is None, new_chain or "", target_kind, target_df, new_chain))
        frontier = {k: min(v)[4:] for k, v in reached.items() if k not in visited}
    pages, books = Counter(), defaultdict(set)
    for key, (kind, chain, outcome, c) in visited.items():
        if kind == "list" and chain is not None:
            pages[chain] += 1
            if outcome == "parse":
                books[chain] |= {canonical(u) for via, u, k, _ in links_of(c) if via == "list" and k == "detail"}
    got = {r.first_page: (r.pages, r.books) for r in C.pagination_depth(tables.start_urls(spark, medium), tables.captures(spark, medium)).collect()}
    assert got == {k: (n, len(books[k])) for k, n in pages.items()}


def test_crawl_coverage_matches(spark, medium):
    visits = C.crawl(tables.start_urls(spark, medium), tables.captures(spark, medium)).collect()
    reached = set()
    for v in visits:
        m = re.match(r"^https://shelf\.example\.com/subject/([0-9]+)/", v.canonical_url)
        if v.kind == "detail" and m:
            reached.add(m.group(1))
    stored = {r.book_id for r in tables.books(spark, medium).collect() if re.fullmatch(r"[0-9]+", r.book_id)}
    got = C.crawl_coverage(tables.start_urls(spark, medium), tables.captures(spark, medium), tables.books(spark, medium)).first()
    assert (got.reached, got.stored, got.both, got.missing, got.unreached) == (
        len(reached), len(stored), len(reached & stored), len(reached - stored), len(stored - reached)
    )
