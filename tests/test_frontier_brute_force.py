"""Request identity and frontier jobs on real tables against Python computations."""

from __future__ import annotations

from collections import defaultdict

from quire.operators import frontier as fr
from quire.operators import links
from quire.sources import tables
from tests.test_crawl_brute_force import canonical, links_of


def test_fingerprints(spark, medium):
    urls = {r.url for t in ("frontier", "seen_requests", "captures") for r in tables.read_table(spark, medium, t).select("url").collect()}
    got = {r.url: (r.canonical_url, r.fingerprint) for r in links.fingerprint_requests(
        tables.frontier(spark, medium), tables.seen_requests(spark, medium), tables.captures(spark, medium)).collect()}
    assert got.keys() == urls
    assert all(got[u][0] == canonical(u) for u in urls)
    by_canon = defaultdict(set)
    for c, f in got.values():
        by_canon[c].add(f)
    assert all(len(fs) == 1 for fs in by_canon.values())
    assert len({f for fs in by_canon.values() for f in fs}) == len(by_canon)


def test_compact_seen(spark, medium):
    rows = {(r.url, r.kind, r.seen_at) for r in tables.seen_requests(spark, medium).collect()}
    want = defaultdict(lambda: [None, set(), set()])
    for url, kind, seen_at in rows:
        w = want[canonical(url)]
        w[0] = seen_at if w[0] is None else min(w[0], seen_at)
        w[1].add(url)
        w[2].add(kind)
    got = {r.canonical_url: (r.first_seen, r.spellings, r.kinds) for r in fr.compact_seen(tables.seen_requests(spark, medium)).collect()}
    assert got == {k: (v[0], len(v[1]), sorted(v[2])) for k, v in want.items()}


def test_pending_and_match(spark, medium):
    queue = [r.asDict() for r in tables.frontier(spark, medium).collect()]
    caps = {r.seq: r for r in tables.captures(spark, medium).select("seq", "url", "fetched_at").collect()}
    answered = {}
    for c in caps.values():
        k = canonical(c.url)
        if k not in answered or (c.fetched_at, c.seq) > answered[k]:
            answered[k] = (c.fetched_at, c.seq)
    wanted = {canonical(q["url"]) for q in queue}
    got = {r.canonical_url: (r.seq, r.pending) for r in fr.match_captures(tables.frontier(spark, medium), tables.captures(spark, medium)).collect()}
    assert got == {k: ((answered[k][1], False) if k in answered else (None, True)) for k in wanted}
    pend = defaultdict(list)
    for q in queue:
        if canonical(q["url"]) not in answered:
            pend[canonical(q["url"])].append(q)
    want = {k: (min(q["url"] for q in v), max(q["priority"] for q in v), min(q["depth"] for q in v), min(q["enqueued_at"] for q in v)) for k, v in pend.items()}
    got = {r.canonical_url: (r.url, r.priority, r.depth, r.oldest) for r in fr.pending_requests(tables.frontier(spark, medium), tables.captures(spark, medium)).collect()}
    assert got == want


def test_drop_seen(spark, medium):
    from quire.operators import triage

    caps = tables.captures(spark, medium)
    routed = {r.seq: r.outcome for r in triage.route_responses(caps).collect()}
    rows = {r.seq: r.asDict() for r in caps.collect()}
    seen = {canonical(r.url) for r in tables.seen_requests(spark, medium).collect()}
    kept_exempt, first = set(), {}
    for seq, c in rows.items():
        if routed[seq] != "parse" or c["kind"] not in ("index", "list"):
            continue
        per_via = defaultdict(int)
        for via, url, kind, dont_filter in links_of(c):
            is_next = via == "list" and kind == "list"
            pos = None if is_next else per_via[kind]
            if not is_next:
                per_via[kind] += 1
            key = canonical(url)
            if dont_filter:
                kept_exempt.add((key, url, seq, pos))
            elif key not in seen:
                order = (seq, pos is None, pos if pos is not None else 0)
                if key not in first or order < first[key][0]:
                    first[key] = (order, url, seq, pos)
    got = links.drop_seen(links.filter_onsite(links.extracted_requests(caps)), tables.seen_requests(spark, medium)).collect()
    assert {(r.canonical_url, r.url, r.src_seq, r.pos) for r in got if r.dont_filter} == kept_exempt
    assert {(r.canonical_url, r.url, r.src_seq, r.pos) for r in got if not r.dont_filter} == {(k, v[1], v[2], v[3]) for k, v in first.items()}


def test_advance_frontier(spark, medium):
    from quire.operators import triage

    caps = tables.captures(spark, medium)
    seen_rows = tables.seen_requests(spark, medium)
    found = fr.new_requests(caps, seen_rows).collect()
    finished = {canonical(r.url) for r in triage.route_responses(caps).collect() if r.outcome in ("parse", "fail")}
    seen = {canonical(r.url) for r in seen_rows.collect()} | {r.canonical_url for r in found if r.new_seen}
    candidates = [(canonical(q.url), q.url, q.kind, q.priority, q.depth, q.dont_filter) for q in tables.frontier(spark, medium).collect()]
    candidates += [(r.canonical_url, r.url, r.kind, r.priority, None, r.dont_filter) for r in found]
    best = {}
    for key, url, kind, priority, depth, dont_filter in candidates:
        if key in finished:
            continue
        order = (-priority, depth is None, depth or 0, url)
        if key not in best or order < best[key][0]:
            best[key] = (order, url, kind, priority, dont_filter)
    nxt, _ = fr.advance_frontier(tables.frontier(spark, medium), seen_rows, caps)
    got = {r.canonical_url: (r.url, r.kind, r.priority, r.dont_filter, r.seen_after) for r in nxt.collect()}
    assert got == {k: (v[1], v[2], v[3], v[4], k in seen) for k, v in best.items()}
