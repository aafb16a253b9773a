"""Field-level merge: the worked sequence, idempotence, batch independence and a brute-force check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quire.operators import merge
from quire.sources import tables
from quire.sources.schemas import BOOK_COLUMNS, BOOK_WRITES, BOOKS

RUN = dt.datetime(2026, 6, 1, 0, 0, 0)


def write(seq, kind, t, **fields):
    row = {c: None for c in BOOK_WRITES.fieldNames()}
    row.update(book_id="1", url="https://shelf.example.com/subject/1/", seq=seq, record_kind=kind, crawl_time=t)
    row.update(fields)
    return tuple(row[c] for c in BOOK_WRITES.fieldNames())


def test_worked_sequence(spark):
    writes = [
        write(1, "ok", "2026-01-01 00:00:01", title="A", rating_score="8.0", ebook_price="9.99"),
        write(2, "fetch_error", "2026-01-01 00:00:02", title="请求失败", error_info="HTTP 500"),
        write(3, "ok", "2026-01-01 00:00:03", title="B", rating_score=None),
    ]
    df = spark.createDataFrame(writes, BOOK_WRITES)
    empty = spark.createDataFrame([], BOOKS)
    after = {}
    for n in range(1, 4):
        after[n] = merge.load_book_writes(empty, df.filter(F.col("seq") <= n), RUN).first()
    assert (after[1].title, after[1].rating_score, after[1].ebook_price, after[1].error_info) == ("A", "8.0", "9.99", None)
    assert (after[2].title, after[2].rating_score, after[2].ebook_price, after[2].error_info) == ("请求失败", "8.0", "9.99", "HTTP 500")
    assert (after[3].title, after[3].rating_score, after[3].ebook_price, after[3].error_info) == ("B", None, "9.99", "HTTP 500")


def test_late_row_does_not_override_newer(spark):
    writes = [
        write(1, "ok", "2026-01-02 00:00:00", title="new"),
        write(2, "ok", "2026-01-01 00:00:00", title="old"),  # delivered later, crawled earlier
        write(3, "ok", None, title="stamped"),
    ]
    df = spark.createDataFrame(writes, BOOK_WRITES)
    got = merge.load_book_writes(spark.createDataFrame([], BOOKS), df, RUN).first()
    assert got.title == "stamped" and got.crawl_time == "2026-06-01 00:00:00"
    got = merge.load_book_writes(spark.createDataFrame([], BOOKS), df.filter("seq < 3"), RUN).first()
    assert got.title == "new"


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*BOOK_COLUMNS).collect())


def test_merge_twice_is_idempotent_and_batches_commute(spark, medium):
    books = tables.books(spark, medium)
    writes = tables.book_writes(spark, medium)
    once = merge.load_book_writes(books, writes, RUN)
    twice = merge.load_book_writes(once, writes, RUN)
    assert rows_of(once) == rows_of(twice)
    prepared = merge.prepare_writes(writes, RUN)
    parts = [merge.latest_fields(prepared.filter(F.col("seq") % 3 == k)) for k in (2, 0, 1)]
    state = merge.combine_latest(merge.combine_latest(parts[0], parts[1]), parts[2])
    assert rows_of(merge.apply_latest(books, state)) == rows_of(once)


def test_matches_brute_force(spark, medium):
    books = {r.book_id: r.asDict() for r in tables.books(spark, medium).collect()}
    log = sorted({r.seq: r.asDict() for r in tables.book_writes(spark, medium).collect()}.values(),
                 key=lambda w: (w["crawl_time"] or RUN.strftime("%Y-%m-%d %H:%M:%S"), w["seq"]))
    want = {k: dict(v) for k, v in books.items()}
    for w in log:
        w = dict(w)
        if w["crawl_time"] is None:
            w["crawl_time"] = RUN.strftime("%Y-%m-%d %H:%M:%S")
        rec = want.setdefault(w["book_id"], {c: None for c in BOOK_COLUMNS})
        for c in BOOK_COLUMNS:
            if w[c] is not None or (c == "rating_score" and w["record_kind"] == "ok"):
                rec[c] = w[c]
    got = {r.book_id: r.asDict() for r in merge.load_book_writes(tables.books(spark, medium), tables.book_writes(spark, medium), RUN).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_upsert_stats_and_changes_agree(spark, medium):
    books, writes = tables.books(spark, medium), tables.book_writes(spark, medium)
    stats = merge.upsert_stats(books, writes, RUN).first()
    changes = merge.catalogue_changes(books, writes, RUN)
    assert stats.modified == changes.count()
    assert stats.operations == writes.select("seq").distinct().count()
    written = writes.select("book_id").distinct()
    stored = books.select("book_id")
    assert stats.inserted == written.join(stored, "book_id", "left_anti").count()
    assert stats.modified + stats.unchanged == written.join(stored, "book_id", "left_semi").count()
    assert changes.filter(F.size("changed_fields") == 0).count() == 0


def test_validation_reasons(spark):
    rows = [
        write(1, "ok", "2026-01-01 00:00:00"),
        write(2, "ok", "2026-02-30 00:00:00"),
        write(3, "OK", "2026-01-01 00:00:00"),
        write(4, "ok", "2026-1-01 00:00:00"),
        write(5, "ok", None),
    ]
    rows.append(tuple(" " if c == "book_id" else v for c, v in zip(BOOK_WRITES.fieldNames(), write(6, "bad", "x"))))
    got = {r.seq: r.reason for r in merge.validate_book_writes(spark.createDataFrame(rows, BOOK_WRITES)).collect()}
    assert got == {1: None, 2: "bad_time", 3: "bad_kind", 4: "bad_time", 5: None, 6: "blank_id"}


def test_stages_run_in_priority_order(spark, medium):
    writes = tables.book_writes(spark, medium).limit(3)
    stages = [
        (20, lambda df: df.withColumn("title", F.concat("title", F.lit("-b")))),
        (10, lambda df: df.withColumn("title", F.concat("title", F.lit("-a")))),
    ]
    out = merge.apply_stages(writes, stages)
    assert all(r.title.endswith("-a-b") for r in out.collect())


def test_validation_job_quarantines_and_merges_valid_rows(spark, scratch):
    import os

    from quire.plans import batch as jobs
    from quire.sources import snapshots

    folder = os.path.join(scratch, "tables")
    # Made-up catalogue and write log for the test: one good write, one with a blank id.
    spark.createDataFrame([], BOOKS).write.parquet(os.path.join(folder, "books.parquet"))
    rows = [write(1, "ok", "2026-01-01 00:00:00", title="Good")]
    rows.append(tuple(" " if c == "book_id" else v for c, v in zip(BOOK_WRITES.fieldNames(), write(2, "ok", None, title="Bad"))))
    spark.createDataFrame(rows, BOOK_WRITES).write.parquet(os.path.join(folder, "book_writes.parquet"))
    checks, catalogue = os.path.join(scratch, "checks"), os.path.join(scratch, "catalogue")
    out = {r.seq: r.reason for r in jobs.validate_book_writes(spark, folder, checks, catalogue).collect()}
    assert out == {1: None, 2: "blank_id"}
    assert [r.seq for r in spark.read.parquet(os.path.join(checks, "quarantine")).collect()] == [2]
    merged = spark.read.parquet(snapshots.latest_snapshot(spark, catalogue)).collect()
    assert [(r.book_id, r.title) for r in merged] == [("1", "Good")]


def test_changes_and_stats_match_brute_force(spark, medium):
    stored = {r.book_id: r.asDict() for r in tables.books(spark, medium).collect()}
    log = sorted({r.seq: r.asDict() for r in tables.book_writes(spark, medium).collect()}.values(),
                 key=lambda w: (w["crawl_time"] or RUN.strftime("%Y-%m-%d %H:%M:%S"), w["seq"]))
    merged = {k: dict(v) for k, v in stored.items()}
    for w in log:
        w = dict(w, crawl_time=w["crawl_time"] or RUN.strftime("%Y-%m-%d %H:%M:%S"))
        rec = merged.setdefault(w["book_id"], {c: None for c in BOOK_COLUMNS})
        for c in BOOK_COLUMNS:
            if w[c] is not None or (c == "rating_score" and w["record_kind"] == "ok"):
                rec[c] = w[c]
    changed = {k: sorted(c for c in BOOK_COLUMNS if stored[k][c] != merged[k][c]) for k in stored}
    want_changes = {k: v for k, v in changed.items() if v}
    got = {r.book_id: r.changed_fields for r in merge.catalogue_changes(tables.books(spark, medium), tables.book_writes(spark, medium), RUN).collect()}
    assert got == want_changes
    written = {w["book_id"] for w in log}
    stats = merge.upsert_stats(tables.books(spark, medium), tables.book_writes(spark, medium), RUN).first()
    assert (stats.operations, stats.inserted) == (len(log), len(written - stored.keys()))
    assert stats.modified == len([k for k in written & stored.keys() if changed[k]])
    assert stats.unchanged == len([k for k in written & stored.keys() if not changed[k]])
