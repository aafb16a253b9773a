"""Declared schemas of the crawler's tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()

START_URLS = T.StructType([T.StructField("url", S)])

CAPTURES = T.StructType(
    [
        T.StructField("seq", L),
        T.StructField("url", S),
        T.StructField("final_url", S),
        T.StructField("status", I),
        T.StructField("body", T.BinaryType()),
        T.StructField("fetched_at", TS),
        T.StructField("node", S),
        T.StructField("error_kind", S),
        T.StructField("error_message", S),
        T.StructField("kind", S),
        T.StructField("dont_filter", B),
    ]
)

# The 24 catalogue fields, in stored order.
BOOK_FIELDS = [
    ("book_id", S),
    ("title", S),
    ("subtitle", S),
    ("original_title", S),
    ("author", S),
    ("translator", S),
    ("publisher", S),
    ("series", S),
    ("publish_date", S),
    ("pages", S),
    ("price", S),
    ("binding", S),
    ("isbn", S),
    ("rating_score", S),
    ("rating_people", L),
    ("url", S),
    ("cover_url", S),
    ("crawl_time", S),
    ("js_tags", T.ArrayType(S)),
    ("error_info", S),
    ("comments_count", L),
    ("reviews_count", L),
    ("ebook_price", S),
    ("ebook_url", S),
]
BOOK_COLUMNS = [name for name, _ in BOOK_FIELDS]
BOOKS = T.StructType([T.StructField(n, t) for n, t in BOOK_FIELDS])

BOOK_WRITES = T.StructType(
    BOOKS.fields + [T.StructField("record_kind", S), T.StructField("seq", L)]
)

FRONTIER = T.StructType(
    [
        T.StructField("url", S),
        T.StructField("kind", S),
        T.StructField("priority", I),
        T.StructField("depth", I),
        T.StructField("referer", S),
        T.StructField("dont_filter", B),
        T.StructField("enqueued_at", TS),
    ]
)

SEEN_REQUESTS = T.StructType(
    [T.StructField("url", S), T.StructField("kind", S), T.StructField("seen_at", TS)]
)

TABLES = {
    "start_urls": START_URLS,
    "captures": CAPTURES,
    "edition_captures": CAPTURES,
    "books": BOOKS,
    "book_writes": BOOK_WRITES,
    "frontier": FRONTIER,
    "seen_requests": SEEN_REQUESTS,
}
