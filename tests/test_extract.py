"""Record extraction on hand-written pages: every field, defaults and the known quirks."""

from __future__ import annotations

import dataclasses

import pytest

from quire.operators import extract
from quire.profile import SiteProfile
from tests.pages import DETAIL, DETAIL_URL, capture, captures_df

PROFILE = SiteProfile(domains=("books.example.com",), detail_url_pattern=r"^https://books\.example\.com/subject/([0-9]+)/")


def one_record(spark, body, url=DETAIL_URL, same_line=False):
    df = captures_df(spark, [capture(1, url, body)])
    if same_line:
        return extract.extract_people(df, PROFILE, same_line=True).collect()[0].asDict()
    rows = extract.extract_books(df, PROFILE).collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_golden_detail_page(spark):
    r = one_record(spark, DETAIL)
    expected = {
        "book_id": "1001",
        "title": "Salt & Stone",
        "subtitle": "Ebb &amp; Flow",
        "original_title": "Sel et pierre",
        "author": "[美]A.Writer / 李四",
        "translator": "王五",
        "publisher": "Example Press",
        "series": "Shore Series",
        "publish_date": "2012-8",
        "pages": "191",
        "price": "20.00元",
        "binding": "平装",
        "isbn": "9780000001001",
        "rating_score": "9.4",
        "rating_people": 1234,
        "cover_url": "https://img.example.com/1001.jpg",
        "js_tags": ["小说", "b"],
        "comments_count": 56,
        "reviews_count": None,
        "ebook_price": "12.99",
        "ebook_url": "/e/1001",
        "error_info": None,
        "record_kind": "ok",
    }
    for k, v in expected.items():
        assert r[k] == v, k
    assert r["crawl_time"] == "2026-01-05 10:01:00"


UNWRAPPED_AUTHOR = DETAIL.replace(
    '<span><span class="pl"> 作者</span>: <a href="/a/1">[美] A. Writer</a> / <a href="/a/2">李四</a></span><br>',
    '<span class="pl">作者:</span> <a href="/a/1">X</a><br>',
).replace('<span><span class="pl"> 译者</span>: <a href="/a/3">王 五</a></span><br>\n', "")


def test_unwrapped_author_takes_later_links(spark):
    # The label span is not wrapped, so publisher and series links count as authors.
    assert one_record(spark, UNWRAPPED_AUTHOR)["author"] == "X / ExamplePress / ShoreSeries"


def test_same_line_authors_stop_at_line_break(spark):
    r = one_record(spark, UNWRAPPED_AUTHOR, same_line=True)
    assert r["author"] == "X"
    assert one_record(spark, DETAIL, same_line=True)["author"] == "[美]A.Writer / 李四"


def test_plain_text_author_after_wrapped_label(spark):
    body = DETAIL.replace(
        '<span><span class="pl"> 作者</span>: <a href="/a/1">[美] A. Writer</a> / <a href="/a/2">李四</a></span><br>',
        '<span><span class="pl">作者:</span> A B</span><br>',
    )
    assert one_record(spark, body)["author"] == "AB"


def test_wrapped_label_with_colon_outside_and_plain_text_is_unknown(spark):
    body = DETAIL.replace(
        '<span><span class="pl"> 作者</span>: <a href="/a/1">[美] A. Writer</a> / <a href="/a/2">李四</a></span><br>',
        '<span><span class="pl"> 作者</span>: A B</span><br>',
    )
    assert one_record(spark, body)["author"] == "未知"


@pytest.mark.parametrize(
    "old,new,field,value",
    [
        ("<span>1234</span>人评价", "<span>1,234</span>人评价", ("rating_score", "rating_people"), (None, 0)),
        (
            '<span><a class="rating_people" href="#"><span>1234</span>人评价</a></span>',
            "<span>少于10人评价</span>",
            ("rating_people",),
            (10,),
        ),
        ('<span class="pl">出版社:</span> <a href="/p/1">Example Press</a><br>\n', "", ("publisher",), ("未知",)),
        ('<a href="/p/1">Example Press</a><br>', " <br>", ("publisher",), ("",)),
        ('&nbsp;<a href="/s/1">Shore Series</a>', " Shore Series", ("series",), ("",)),
        ("¥ 12.99", "¥ 12", ("ebook_price", "ebook_url"), (None, "/e/1001")),
        ("¥ 12.99", "￥12.99", ("ebook_price", "ebook_url"), (None, "/e/1001")),
        ("<strong class=\"ll rating_num\"> 9.4 </strong>", "<strong class=\"ll rating_num\">  </strong>", ("rating_score",), (None,)),
        ("<h1><span> Salt &amp; Stone </span></h1>", "<h1>nothing</h1>", ("title",), ("未知标题",)),
        ("<script>var criteria = '7:小说|7:a:b|plain|3:/subject/1001/';</script>", "", ("js_tags",), ([],)),
    ],
)
def test_variants(spark, old, new, field, value):
    assert old in DETAIL
    r = one_record(spark, DETAIL.replace(old, new))
    assert tuple(r[f] for f in field) == value


@pytest.mark.parametrize(
    "url",
    ["https://books.example.com/subject/1001", "http://books.example.com/subject/1001/", "https://BOOKS.example.com/subject/1001/"],
)
def test_fallback_id_is_stable(spark, url):
    r = one_record(spark, DETAIL, url=url)
    import hashlib

    assert r["book_id"] == "unknown_" + hashlib.md5(url.encode("utf-8")).hexdigest()


def test_short_detail_is_not_extracted(spark):
    df = captures_df(spark, [capture(1, DETAIL_URL, "x" * 999), capture(2, DETAIL_URL, "<h1><span>T</span></h1>" + "y" * 1000)])
    rows = extract.extract_books(df, PROFILE).collect()
    assert [r.seq for r in rows] == [2]
    assert rows[0].title == "T" and rows[0].author == "未知" and rows[0].rating_score is None


def test_copies_give_one_record(spark):
    row = capture(7, DETAIL_URL, DETAIL)
    assert extract.extract_books(captures_df(spark, [row, row]), PROFILE).count() == 1


def test_profile_is_frozen():
    with pytest.raises(dataclasses.FrozenInstanceError):
        PROFILE.min_body_bytes = 5
