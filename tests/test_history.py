"""Record versions and block periods against plain Python that applies rows one by one."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from quire.operators import history, merge, triage
from quire.operators.skew import running_last
from quire.sources import tables
from quire.sources.schemas import BOOK_WRITES
from pyspark.sql import functions as F


def expected_versions(rows):
    books = defaultdict(list)
    writes = {r.seq: r for r in rows}.values()
    for w in sorted(writes, key=lambda w: (w.crawl_time is None, w.crawl_time or "", w.seq)):
        versions = books[w.book_id]
        record = dict(versions[-1][1]) if versions else dict.fromkeys(history.RECORD_FIELDS)
        for f in history.RECORD_FIELDS:
            if w[f] is not None or (f == "rating_score" and w.record_kind == "ok"):
                record[f] = w[f]
        if not versions or record != versions[-1][1]:
            versions.append((w.crawl_time, record))
    found = {}
    for book, versions in books.items():
        for n, (start, record) in enumerate(versions, 1):
            end = versions[n][0] if n < len(versions) else None
            found[book, n] = (start, end, n == len(versions), record)
    return found


def versions(frame):
    rows = frame.collect()
    found = {(r.book_id, r.version): (r.valid_from, r.valid_to, r.is_current, {f: r[f] for f in history.RECORD_FIELDS}) for r in rows}
    assert len(found) == len(rows)
    return found


def test_versions_of_the_write_log(spark, medium):
    writes = tables.book_writes(spark, medium)
    assert versions(history.record_history(writes)) == expected_versions(writes.collect())


def test_last_version_is_the_merged_record(spark, medium):
    writes, none = tables.book_writes(spark, medium), tables.books(spark, medium).limit(0)
    last = history.record_history(writes).where("is_current").select("book_id", *history.RECORD_FIELDS)
    merged = merge.load_book_writes(none, writes, "2100-01-01 00:00:00").select("book_id", *history.RECORD_FIELDS)
    assert last.exceptAll(merged).isEmpty() and merged.exceptAll(last).isEmpty()


def test_one_book_with_most_writes(spark):
    rng = random.Random(2)
    rows = []
    for seq in range(1500):
        kind = rng.choice(["ok", "ok", "fetch_error"])
        row = dict.fromkeys(BOOK_WRITES.fieldNames()) | {
            "seq": seq, "book_id": "hot" if rng.random() < 0.8 else f"b{seq % 7}", "record_kind": kind, "url": "u",
            "title": rng.choice("AB") if kind == "ok" else "failed",
            "crawl_time": rng.choice([None, f"2026-01-0{rng.randint(1, 9)} 00:00:00"]),
            "rating_score": rng.choice([None, "7.0"]) if kind == "ok" else None,
            "js_tags": rng.choice([None, [], ["x"]]) if kind == "ok" else None,
        }
        rows.append(tuple(row[f] for f in BOOK_WRITES.fieldNames()))
    frame = spark.createDataFrame(rows + rows[:20], BOOK_WRITES)
    assert versions(history.record_history(frame)) == expected_versions(frame.collect())


def test_running_values_go_on_from_partition_to_partition(spark):
    rows = [(None if i % 3 == 0 else "hot" if i % 3 == 1 else f"k{i % 50}", i, i if i % 97 == 0 else None) for i in range(2000)]
    frame = spark.createDataFrame(rows, "k string, i int, v int")
    got = running_last(frame, "k", ["i"], {"v": F.col("v")}, num_partitions=9).collect()
    last, before = {}, {}
    want = {}
    for k, i, v in rows:
        before = (last[k],) if k in last else None
        last[k] = v if v is not None else last.get(k)
        want[i] = (last[k], before)
    assert {r.i: (r.now.v, r.before and tuple(r.before)) for r in got} == want


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_block_periods(spark, request, folder):
    captures = tables.captures(spark, request.getfixturevalue(folder))
    by_node = defaultdict(list)
    for r in triage.routed_captures(captures, strict=True).collect():
        by_node[r.node].append(r)
    want = set()
    for node, rows in by_node.items():
        period: list = []
        for r in sorted(rows, key=lambda r: (r.fetched_at, r.seq)):
            if r.status in (403, 429) or r.login_redirect or r.challenge:
                period.append(r)
            elif r.outcome == "parse":
                want |= {(node, period[0].seq, period[0].fetched_at, len(period), r.fetched_at)} if period else set()
                period = []
        want |= {(node, period[0].seq, period[0].fetched_at, len(period), None)} if period else set()
    got = [tuple(r) for r in history.block_periods(captures).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_worker_that_never_gets_through(spark, small):
    captures = tables.captures(spark, small)
    blocked = captures.where("status = 403").withColumn("node", F.lit(None).cast("string"))
    rows = history.block_periods(blocked).collect()
    assert len(rows) == 1 and rows[0].resumed_at is None and isinstance(rows[0].started_at, dt.datetime)
