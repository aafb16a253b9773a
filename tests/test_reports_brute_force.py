"""Capture reports on real tables against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from quire.operators import catalog, triage
from quire.sources import tables
from tests.test_crawl_brute_force import canonical, route


def distinct_captures(spark, folder):
    return {r.seq: r.asDict() for r in tables.captures(spark, folder).collect()}


def test_daily_outcomes_and_retry_numbers(spark, medium):
    caps = distinct_captures(spark, medium)
    outcome = {s: route(c["kind"], c["dont_filter"], c) for s, c in caps.items()}
    daily = defaultdict(lambda: [0, 0])
    for s, c in caps.items():
        key = (c["fetched_at"].date(), c["kind"], outcome[s])
        daily[key][0] += 1
        daily[key][1] += len(c["body"]) if c["body"] is not None else 0
    got = {(r.day, r.kind, r.outcome): [r.captures, r.bytes] for r in triage.capture_outcome_daily(tables.captures(spark, medium)).collect()}
    assert got == dict(daily)
    per_url = defaultdict(list)
    for s, c in caps.items():
        if outcome[s] == "retry":
            per_url[c["url"]].append((c["fetched_at"], s))
    want = {s: n for rows in per_url.values() for n, (_, s) in enumerate(sorted(rows), 1)}
    got = {r.seq: r.attempt for r in triage.retry_budget(tables.captures(spark, medium)).collect()}
    assert got == want


def test_distinct_requests_and_body_quantiles(spark, medium):
    caps = distinct_captures(spark, medium)
    per_kind = defaultdict(set)
    sizes = defaultdict(list)
    for c in caps.values():
        per_kind[c["kind"]].add(canonical(c["url"]))
        if c["body"] is not None:
            sizes[c["kind"]].append(len(c["body"]))
    got = {r.kind: r.distinct_requests for r in catalog.approx_distinct_requests(tables.captures(spark, medium)).collect()}
    assert got == {k: len(v) for k, v in per_kind.items()}
    for r in catalog.approx_body_size_quantiles(tables.captures(spark, medium)).collect():
        values = sorted(sizes[r.kind])
        n = len(values)
        assert r.bodies == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(q * n - 0.01 * n - 1 <= k <= q * n + 0.01 * n + 1 for k in ranks), (r.kind, q)


def test_failure_records(spark, medium):
    caps = distinct_captures(spark, medium)
    want_fail, want_parse = {}, {}
    for s, c in caps.items():
        outcome = route(c["kind"], c["dont_filter"], c)
        m = re.match(r"^https://shelf\.example\.com/subject/([0-9]+)/", c["url"])
        digest = hashlib.md5(c["url"].encode()).hexdigest()
        if outcome == "fail":
            info = {"dns": "DNS解析失败", "timeout": "请求超时"}.get(c["error_kind"], c["error_message"]) if c["error_kind"] else f"HTTP {c['status']}"
            want_fail[s] = (m.group(1) if m else "failed_" + digest, info, c["fetched_at"].strftime("%Y-%m-%d %H:%M:%S"))
        if outcome == "parse" and c["kind"] == "detail" and c["body"] is not None:
            try:
                bytes(c["body"]).decode("utf-8")
            except UnicodeDecodeError:
                want_parse[s] = m.group(1) if m else "error_" + digest
    got = {r.seq: (r.book_id, r.error_info, r.crawl_time) for r in triage.fetch_error_records(tables.captures(spark, medium)).collect()}
    assert got == want_fail
    got = {r.seq: r.book_id for r in triage.parse_error_records(tables.captures(spark, medium)).collect()}
    assert got == want_parse
    assert Counter(triage.fetch_error_records(tables.captures(spark, medium)).select("title").toPandas().title) == Counter({"请求失败": len(want_fail)})
