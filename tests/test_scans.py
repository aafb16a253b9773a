"""Capture scan and challenge flags against plain Python."""

from __future__ import annotations

import os

from quire.operators.similar import near_duplicate_detail_pages
from quire.plans import batch
from quire.sources import tables


def text_of(body: bytes | None) -> str | None:
    try:
        return None if body is None else bytes(body).decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_scan_decodes_each_capture_once_and_sets_the_rest_aside(spark, medium, scratch):
    rows = {r.seq: r for r in tables.captures(spark, medium).collect()}
    aside = os.path.join(scratch, "aside")
    got = batch.scan_captures(spark, medium, aside).collect()
    assert len(got) == len(rows)
    for r in got:
        body = rows[r.seq].body
        assert (r.html, r.body_bytes) == (text_of(body), None if body is None else len(body))
        assert r.bad_encoding == (body is not None and r.html is None)
    kept = {r.seq: bytes(r.body) for r in spark.read.parquet(aside).collect()}
    assert kept == {s: bytes(r.body) for s, r in rows.items() if r.body is not None and text_of(r.body) is None}


def test_challenge_flags(spark, medium):
    rows = {r.seq: r for r in tables.captures(spark, medium).collect()}
    got = batch.flag_challenge_pages(spark, medium).collect()
    assert got and len(got) == len({r.seq for r in got})
    marks = ["验证码".encode(), "人机验证".encode()]
    flag = next(c for c in got[0].asDict() if isinstance(got[0][c], bool))
    for r in got:
        assert r[flag] == any(m in bytes(rows[r.seq].body or b"") for m in marks)


def test_pages_without_copies_give_no_cluster(spark, small):
    assert near_duplicate_detail_pages(tables.captures(spark, small).where("seq < 0")).collect() == []
