"""Hand-written pages and capture rows for tests.

The pages are made up for the tests; they follow the book site's markup.
"""

from __future__ import annotations

import datetime as dt

from quire.sources.schemas import CAPTURES

DETAIL_URL = "https://books.example.com/subject/1001/"

# Made-up detail page following the catalogue layout (padded past 1,000 bytes).
DETAIL = """<html><head><title>t</title></head><body>
<h1><span> Salt &amp; Stone </span></h1>
<div id="mainpic"><a class="nbg" href="#"><img src="https://img.example.com/1001.jpg"></a></div>
<div id="info">
<span><span class="pl"> 作者</span>: <a href="/a/1">[美] A. Writer</a> / <a href="/a/2">李四</a></span><br>
<span class="pl">出版社:</span> <a href="/p/1">Example Press</a><br>
<span class="pl">副标题:</span> Ebb &amp; Flow<br>
<span class="pl">原作名:</span> Sel et pierre<br>
<span><span class="pl"> 译者</span>: <a href="/a/3">王 五</a></span><br>
<span class="pl">出版年:</span> 2012-8<br>
<span class="pl">页数:</span> 191<br>
<span class="pl">定价:</span> 20.00元<br>
<span class="pl">装帧:</span> 平装<br>
<span class="pl">丛书:</span>&nbsp;<a href="/s/1">Shore Series</a><br>
<span class="pl">ISBN:</span> 9780000001001
</div>
<strong class="ll rating_num"> 9.4 </strong>
<div class="rating_sum"><span><a class="rating_people" href="#"><span>1234</span>人评价</a></span></div>
<div class="mod-hd"><h2><a href="/subject/1001/comments/"><span>全部56条</span></a></h2></div>
<div class="mod-hd"><h2><a href="/subject/1001/reviews"><span>全部 7 条</span></a></h2></div>
<div id="buyinfo-printed"><ul><li class="ebook"><span class="buy-info"><a href="/e/1001">¥ 12.99</a></span></li></ul></div>
<script>var criteria = '7:小说|7:a:b|plain|3:/subject/1001/';</script>
<p>""" + "padding " * 80 + """</p></body></html>"""

INDEX_URL = "https://books.example.com/tag/"
# Made-up tag index page.
INDEX = (
    '<html><body><table class="tagCol"><tr><td><a href="/tag/novel">novel</a></td>'
    '<td><a href="history">history</a></td></tr></table>' + "<p>" + "x" * 1000 + "</p></body></html>"
)

LIST_URL = "https://books.example.com/tag/novel"
# Made-up list page with one book and a next link.
LIST = (
    '<html><body><ul><li class="subject-item"><div class="info"><h2>'
    '<a href="https://books.example.com/subject/1001/">A</a></h2></div></li></ul>'
    '<span class="next"><a href="/tag/novel?start=20&amp;type=T">next</a></span></body></html>'
)

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def capture(seq, url, body, kind="detail", status=200, final_url=None, error_kind=None, error_message=None,
            node="worker-a", dont_filter=False, fetched_at=None):
    raw = body.encode("utf-8") if isinstance(body, str) else body
    return (
        seq, url, final_url if final_url is not None else (None if error_kind else url), status, raw,
        fetched_at or T0 + dt.timedelta(minutes=seq), node, error_kind, error_message, kind, dont_filter,
    )


def captures_df(spark, rows):
    return spark.createDataFrame(rows, CAPTURES)
