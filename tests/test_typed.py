"""Typed catalogue columns, field fill rates and repaired records, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quire.operators import merge, typed
from quire.sources.schemas import BOOK_WRITES, BOOKS


def rows_of(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_reads_values_from_free_text(spark):
    books = rows_of(
        spark, BOOKS,
        dict(book_id="1", rating_score=" 9.5 ", publish_date="2012年8月", pages="1,191页", price="CNY 1,035.005",
             isbn="978-0-306-40615-7", author="A / B"),
        dict(book_id="2", rating_score="good", publish_date="20125", pages="N/A", price="¥ 35", isbn="0-8044-2957-X", author="未知"),
        dict(book_id="3", price="35元", isbn="9780306406158", pages="99999999999", author=""),
        dict(book_id="4", price="EURO 12345678901", isbn="0306406153"),
    )
    got = {r.book_id: tuple(r)[1:] for r in typed.typed_catalogue(books).collect()}
    assert got == {
        "1": (9.5, 2012, 1191, Decimal("1035.01"), "CNY", "9780306406157", ["A", "B"]),
        "2": (None, None, None, Decimal("35.00"), "CNY", "9780804429573", []),
        "3": (None, None, None, Decimal("35.00"), "CNY", None, []),
        "4": (None, None, None, None, None, None, None),
    }


def test_counts_found_fields_per_day(spark):
    records = spark.createDataFrame(
        [
            (1, "2026-01-05 23:59:59", "未知标题", 0, ["a"], 0, "1页"),
            (2, "2026-01-05 00:00:00", "Title", 3, [], None, ""),
            (3, "2026-01-06 00:00:00", "", 1, None, 7, None),
        ],
        "seq long, crawl_time string, title string, rating_people long, js_tags array<string>, comments_count long, pages string",
    )
    got = {(r.day.day, r.field): (r.pages, r.found, r.share) for r in typed.field_fill_daily(records).collect()}
    first, second = (2, 1, 0.5), (1, 1, 1.0)
    assert got == {
        (5, "title"): first, (5, "rating_people"): first, (5, "js_tags"): first, (5, "comments_count"): first,
        (5, "pages"): first, (6, "pages"): (1, 0, 0.0),
        (6, "title"): (1, 0, 0.0), (6, "rating_people"): second, (6, "js_tags"): (1, 0, 0.0), (6, "comments_count"): second,
    }


def test_repairs_overwritten_titles(spark):
    failed = "请求失败"
    books = rows_of(
        spark, BOOKS,
        dict(book_id="1", title="Stored"), dict(book_id="2", title="Fine", error_info="old"),
        dict(book_id="3", title=failed, error_info="dns"), dict(book_id="4", title="Same"),
    )
    write = lambda seq, book, title, error=None: dict(
        seq=seq, book_id=book, title=title, error_info=error, crawl_time="2026-01-05 00:00:00",
        record_kind="fetch_error" if error else "ok",
    )
    writes = rows_of(
        spark, BOOK_WRITES,
        write(1, "1", failed, "timeout"), write(2, "5", "Older"), write(3, "5", "Newer"), write(4, "5", failed, "dns"),
    )
    prepared = merge.prepare_writes(writes, dt.datetime(2026, 6, 1))
    repaired = merge.repaired_books(books, prepared)
    got = {r.book_id: (r.title, r.error_info, r.merged_title, r.removed_error) for r in repaired.where("repaired").collect()}
    assert got == {
        "1": ("Stored", None, failed, "timeout"),
        "2": ("Fine", None, "Fine", "old"),
        "5": ("Newer", None, failed, "dns"),
    }
    again = merge.repaired_books(repaired.select(*books.columns), prepared.limit(0))
    assert again.where("repaired").isEmpty()
