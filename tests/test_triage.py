"""Routing rules, page flags, retry budget and failure records."""

from __future__ import annotations

import hashlib

import pandas as pd

from quire.operators import triage
from quire.sources import tables
from tests.pages import T0, capture, captures_df

OK = "<p>" + "x" * 1200 + "</p>"
CAPTCHA = "<p>请输入验证码</p>" + "x" * 1200  # made-up challenge page


def outcomes(spark, rows, strict=False):
    df = triage.route_responses(captures_df(spark, rows), strict=strict)
    return {r.seq: r.outcome for r in df.collect()}


def test_route_rules_in_order(spark):
    rows = [
        capture(1, "https://shelf.example.com/subject/1/", None, error_kind="dns", status=None),
        capture(2, "https://shelf.example.com/subject/2/", OK, final_url="https://accounts.example.com/login"),
        capture(3, "https://shelf.example.com/subject/3/", OK, status=500),
        capture(4, "https://shelf.example.com/tag/", OK, kind="index", status=403, dont_filter=True),
        capture(5, "https://shelf.example.com/tag/", CAPTCHA, kind="index", dont_filter=True),
        capture(6, "https://shelf.example.com/subject/6/", "short"),
        capture(7, "https://shelf.example.com/subject/7/", CAPTCHA),
        capture(8, "https://shelf.example.com/tag/a?start=20", OK, kind="list", status=302),
        capture(9, "https://shelf.example.com/tag/a", OK, kind="list", status=302, dont_filter=True),
        capture(10, "https://shelf.example.com/subject/10/", OK, status=None),
        capture(11, "https://shelf.example.com/subject/11/", OK, status=404),
        capture(12, "https://shelf.example.com/subject/12/", "x" * 1000),
    ]
    assert outcomes(spark, rows) == {
        1: "fail", 2: "retry", 3: "fail", 4: "retry", 5: "retry", 6: "retry", 7: "parse",
        8: "fail", 9: "parse", 10: "parse", 11: "parse", 12: "parse",
    }
    strict = outcomes(spark, rows, strict=True)
    assert strict[7] == "retry" and strict[9] == "fail" and strict[11] == "fail" and strict[10] == "parse"
    # Everything the strict rules parse, the normal rules parse too.
    normal = outcomes(spark, rows)
    assert all(normal[s] == "parse" for s, o in strict.items() if o == "parse")


def test_fetch_error_records(spark):
    url = "https://shelf.example.com/tag/x"
    rows = [
        capture(1, "https://shelf.example.com/subject/42/", None, error_kind="timeout", status=None),
        capture(2, url, OK, kind="list", status=500),
        capture(3, url, None, error_kind="other", error_message="boom", status=None, kind="list"),
    ]
    got = {r.seq: r for r in triage.fetch_error_records(captures_df(spark, rows)).collect()}
    assert got[1].book_id == "42" and got[1].error_info == "请求超时" and got[1].title == "请求失败"
    assert got[2].book_id == "failed_" + hashlib.md5(url.encode()).hexdigest() and got[2].error_info == "HTTP 500"
    assert got[3].error_info == "boom" and got[3].record_kind == "fetch_error"


def test_parse_error_records_only_for_undecodable_detail_pages(spark):
    bad = b"\xff\xfe" + b"x" * 1200  # made-up body that is deliberately not valid UTF-8
    rows = [capture(1, "https://shelf.example.com/subject/5/", bad), capture(2, "https://shelf.example.com/subject/6/", OK)]
    got = triage.parse_error_records(captures_df(spark, rows)).collect()
    assert [(r.seq, r.book_id, r.title) for r in got] == [(1, "5", "解析出错")]
    assert got[0].error_info


def test_retry_budget_numbers_per_url_in_time_order(spark):
    url = "https://shelf.example.com/tag/"
    rows = [capture(s, url, OK, kind="index", status=403, dont_filter=True, fetched_at=T0.replace(hour=10 + s % 5)) for s in range(1, 9)]
    rows.append(capture(20, url, OK, kind="index", dont_filter=True))
    got = triage.retry_budget(captures_df(spark, rows + rows[:2])).toPandas()
    expected = pd.DataFrame(rows[:8], columns=["seq", "url", "f", "s", "b", "fetched_at", "n", "e", "m", "k", "d"])
    expected = expected.sort_values(["fetched_at", "seq"]).reset_index(drop=True)
    expected["attempt"] = range(1, 9)
    merged = got.merge(expected[["seq", "attempt"]], on="seq", suffixes=("", "_want"))
    assert len(got) == 8 and (merged.attempt == merged.attempt_want).all()
    assert set(got[got.attempt > 3].decision) == {"drop"} and set(got[got.attempt <= 3].decision) == {"retry"}


def test_routing_matches_brute_force_on_tables(spark, medium):
    caps = tables.captures(spark, medium)
    got = triage.route_responses(caps).toPandas().set_index("seq").outcome.to_dict()
    raw = caps.select("seq", "url", "final_url", "status", "body", "error_kind", "kind", "dont_filter").toPandas()
    raw = raw.drop_duplicates("seq")

    def rule(r):
        status = 200 if pd.isna(r.status) and r.error_kind is None else r.status
        body = bytes(r.body) if r.body is not None else None
        if r.error_kind is not None:
            return "fail"
        if r.final_url is not None and ("login" in r.final_url or "accounts.example.com" in r.final_url):
            return "retry"
        allowed = {"index": {302, 403, 404, 429}, "detail": {403, 404, 429}}.get(r.kind)
        if r.kind == "list":
            allowed = {302, 403, 404, 429} if r.dont_filter else {403, 404}
        if not (200 <= status <= 299) and status not in allowed:
            return "fail"
        challenge = body is not None and ("验证码".encode() in body or "人机验证".encode() in body)
        if r.kind == "index" and (status == 403 or challenge):
            return "retry"
        if r.kind == "detail" and (body is None or len(body) < 1000):
            return "retry"
        return "parse"

    want = {r.seq: rule(r) for r in raw.itertuples()}
    assert got == want


def test_success_rate_matches_pandas(spark, medium):
    caps = tables.captures(spark, medium)
    got = {r.node: (r.attempts, r.successes, r.pct) for r in triage.fetch_success_rate(caps).collect()}
    pdf = caps.select("seq", "node", "status", "error_kind").distinct().toPandas()
    pdf["ok"] = pdf.error_kind.isna() & (pdf.status.fillna(200) == 200)
    for node, g in pdf.groupby(pdf.node.fillna("<null>")):
        key = None if node == "<null>" else node
        a, s = len(g), int(g.ok.sum())
        assert got[key][:2] == (a, s)
        assert abs(got[key][2] - round(100 * s / a + 1e-9, 1)) < 1e-9


def test_short_page_actions(spark):
    rows = [
        capture(1, "https://shelf.example.com/subject/1/", "x" * 999),
        capture(2, "https://shelf.example.com/subject/2/", "x" * 1000),
        capture(3, "https://shelf.example.com/tag/", "", kind="index"),
        capture(4, "https://shelf.example.com/tag/a", "x", kind="list"),
        capture(5, "https://shelf.example.com/subject/5/", None, error_kind="dns", status=None),
    ]
    got = {r.seq: (r.body_bytes, r.is_short, r.action) for r in triage.flag_short_pages(captures_df(spark, rows)).collect()}
    assert got == {1: (999, True, "retry"), 2: (1000, False, "none"), 3: (0, True, "warn"), 4: (1, True, "none")}


def test_strict_parse_implies_normal_parse_on_tables(spark, medium):
    caps = tables.captures(spark, medium)
    normal = {r.seq: r.outcome for r in triage.route_responses(caps).collect()}
    strict = {r.seq: r.outcome for r in triage.route_responses(caps, strict=True).collect()}
    assert normal.keys() == strict.keys()
    assert all(normal[s] == "parse" for s, o in strict.items() if o == "parse")
    assert any(o != normal[s] for s, o in strict.items())
