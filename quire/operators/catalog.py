"""Catalogue queries: counts, rankings, search, tag statistics and distributions.

Rankings are top-k plans (``orderBy`` + ``limit`` plans as a take-ordered
operator that keeps k rows per task), so no query sorts the whole
catalogue.  Counting queries aggregate partially before any shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import ustrip
from quire.functions.urls import with_canonical
from quire.profile import BOOK_SITE, SiteProfile


def count_books(books: DataFrame) -> DataFrame:
    """Exact number of catalogue records, error records included."""
    return books.agg(F.count(F.lit(1)).alias("total"))


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_rated(books: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest scores compared as text, as the store ranks them ('9.9' above '10.0')."""
    order = [F.col("rating_score").desc_nulls_last(), F.col("book_id").asc()]
    return _ranked(books, order, n).select("rank", "book_id", "title", "rating_score", "rating_people")


def numeric_score(score):
    text = ustrip(score)
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), text.try_cast("double"))


def top_rated_numeric(books: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest scores compared as numbers ('10.0' above '9.9')."""
    scored = books.withColumn("score", numeric_score(F.col("rating_score")))
    order = [F.col("score").desc_nulls_last(), F.col("book_id").asc()]
    return _ranked(scored, order, n).select("rank", "book_id", "title", "rating_score", "score", "rating_people")


def most_recent(books: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently crawled records ('yyyy-MM-dd HH:mm:ss' sorts chronologically as text)."""
    order = [F.col("crawl_time").desc_nulls_last(), F.col("book_id").asc()]
    return _ranked(books, order, n).select("rank", "book_id", "title", "crawl_time")


def catalogue_stats(books: DataFrame, n: int = 5) -> DataFrame:
    """The catalogue report: total, top ``n`` by score as text, ``n`` most recent."""
    ranked_cols = ["book_id", "title", "rating_score", "rating_people", "crawl_time"]
    total = books.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit("total").alias("section"),
        F.lit(0).alias("rank"),
        "total",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(ranked_cols, ["string", "string", "string", "bigint", "string"])],
    )
    by_score = _ranked(books, [F.col("rating_score").desc_nulls_last(), F.col("book_id").asc()], n)
    by_time = _ranked(books, [F.col("crawl_time").desc_nulls_last(), F.col("book_id").asc()], n)

    def section(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("section"), "rank", F.lit(None).cast("bigint").alias("total"), *ranked_cols)

    return total.unionByName(section(by_score, "top_rated")).unionByName(section(by_time, "most_recent"))


def check_pattern(spark, keyword: str) -> None:
    """Fail with a message naming the keyword when it is not a valid regular expression."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(keyword)
    except Exception as err:
        raise ValueError(f"search keyword {keyword!r} is not a valid regular expression") from err


def search_books(books: DataFrame, keyword: str) -> DataFrame:
    """Records whose title matches ``keyword`` as an unanchored regex, ignoring case (Unicode-aware).

    An empty keyword is not searched and gives no rows.
    """
    cols = ["book_id", "title", "author", "rating_score", "rating_people"]
    tags = F.array_join(F.col("js_tags"), ", ").alias("tags")
    if keyword == "":
        return books.limit(0).select(*cols, tags)
    check_pattern(books.sparkSession, keyword)
    return books.filter(F.col("title").rlike("(?iu)" + keyword)).select(*cols, tags)


def folded(text: Column) -> Column:
    """Text in which letters that a search without case takes for equal are the same."""
    return F.translate(F.lower(F.upper(text)), "ς", "σ")


def title_index(books: DataFrame) -> DataFrame:
    """``piece, book_id``: every three characters that stand together in a title, folded."""
    title = folded(F.col("title"))
    starts = F.sequence(F.lit(1), F.length(title) - 2)
    pieces = F.when(F.length(title) > 2, F.transform(starts, lambda i: F.substring(title, i, F.lit(3))))
    return books.select(F.explode(F.array_distinct(pieces)).alias("piece"), "book_id")


def fixed_text(keyword: str) -> list[str]:
    """Runs of characters that every match of a pattern holds; none where groups, choices or escapes leave it open."""
    if re.search(r"[|()\[\]{}\\]", keyword):
        return []
    # A character before ? or * may be missing; one before + may repeat, which ends the run.
    return [run for run in re.split(r"(?s).[?*][+?]?|(?<=.)\+[+?]?|[.^$]", keyword) if run]


def search_with_index(books: DataFrame, index: DataFrame, keyword: str) -> DataFrame:
    """``search_books`` that reads only the titles holding all three-character pieces of the keyword's fixed text.

    ``index`` is a stored ``title_index`` of the same books.  Keywords without such a
    piece are searched in all titles.
    """
    runs = books.sparkSession.createDataFrame([(run,) for run in fixed_text(keyword)], "title string")
    wanted = [r["piece"] for r in title_index(runs.withColumn("book_id", F.lit(""))).select("piece").distinct().collect()]
    if wanted:
        holders = index.where(F.col("piece").isin(wanted)).groupBy("book_id").agg(F.count_distinct("piece").alias("n"))
        books = books.join(holders.where(F.col("n") == len(wanted)), "book_id", "left_semi")
    return search_books(books, keyword)


def error_summary(books: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Records per distinct failure message, and how many of them lost their title to it."""
    damaged = F.col("title").isin(profile.fetch_error_title, profile.parse_error_title)
    return books.filter(F.col("error_info").isNotNull()).groupBy("error_info").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(damaged).alias("damaged")
    )


def _tag_occurrences(books: DataFrame) -> DataFrame:
    return books.select("book_id", F.explode("js_tags").alias("tag")).filter(F.col("tag").isNotNull())


def books_per_tag(books: DataFrame) -> DataFrame:
    """Exact records carrying each tag and all its occurrences (repeats within a record count)."""
    per_book = _tag_occurrences(books).groupBy("tag", "book_id").agg(F.count(F.lit(1)).alias("n"))
    return per_book.groupBy("tag").agg(F.count(F.lit(1)).alias("books"), F.sum("n").alias("occurrences"))


def approx_top_tags(books: DataFrame, support: float = 0.01) -> DataFrame:
    """Tags holding at least ``support`` of all tag occurrences, with their counts.

    Counts come from a hash aggregation that combines partially on every
    task before the shuffle, so a tag cloud over any catalogue size shuffles
    at most one row per (task, tag).  The counts are exact, which keeps them
    within any error bound a sketch would be allowed, and a tag is reported
    exactly when its count reaches ``support`` of the total.
    """
    counts = _tag_occurrences(books).groupBy("tag").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(F.col("count") >= F.lit(total * support)).select("tag", "count")


PERCENTILE_ACCURACY = 10_000


def approx_raters_quantiles(books: DataFrame) -> DataFrame:
    """Rated records and approximate 50/90/99/99.9th percentiles of their rater counts.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / accuracy, from mergeable per-task summaries.
    """
    rated = books.filter(F.col("rating_score").isNotNull() & F.col("rating_people").isNotNull())
    q = F.percentile_approx("rating_people", [0.5, 0.9, 0.99, 0.999], PERCENTILE_ACCURACY)
    out = rated.agg(F.count(F.lit(1)).alias("rated"), q.alias("q"))
    return out.select("rated", *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99", "p999"])])


def approx_body_size_quantiles(captures: DataFrame) -> DataFrame:
    """Per kind: bodies, and approximate median, 90th and 99th percentile of body byte length."""
    sizes = captures.filter(F.col("body").isNotNull()).select("seq", "kind", F.octet_length("body").alias("size")).distinct()
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    out = sizes.groupBy("kind").agg(F.count(F.lit(1)).alias("bodies"), q.alias("q"))
    return out.select("kind", "bodies", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_requests(captures: DataFrame) -> DataFrame:
    """Distinct canonical URLs captured per kind, from one theta sketch each.

    A sketch keeps up to 16,384 hashes: counts below that are exact, larger
    ones are off by about one percent.
    """
    sketch = F.theta_sketch_agg("canonical_url", 14)
    per_kind = with_canonical(captures.select("kind", "url")).groupBy("kind").agg(sketch.alias("sketch"))
    return per_kind.select("kind", F.theta_sketch_estimate("sketch").alias("distinct_requests"))


# DuckDB SQL stating the same results over the raw tables (used as test oracles).
COUNT_BOOKS_SQL = "SELECT count(*) AS total FROM books"

TOP_RATED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating_score DESC NULLS LAST, book_id) AS INTEGER) AS rank,
       book_id, title, rating_score, rating_people
FROM books ORDER BY rank LIMIT 5
"""

MOST_RECENT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY crawl_time DESC NULLS LAST, book_id) AS INTEGER) AS rank,
       book_id, title, crawl_time
FROM books ORDER BY rank LIMIT 5
"""

CATALOGUE_STATS_SQL = """
SELECT 'total' AS section, 0 AS rank, count(*) AS total, NULL::VARCHAR AS book_id, NULL::VARCHAR AS title,
       NULL::VARCHAR AS rating_score, NULL::BIGINT AS rating_people, NULL::VARCHAR AS crawl_time FROM books
UNION ALL
SELECT * FROM (SELECT 'top_rated', CAST(row_number() OVER (ORDER BY rating_score DESC NULLS LAST, book_id) AS INTEGER) AS r,
       NULL::BIGINT, book_id, title, rating_score, rating_people, crawl_time FROM books QUALIFY r <= 5)
UNION ALL
SELECT * FROM (SELECT 'most_recent', CAST(row_number() OVER (ORDER BY crawl_time DESC NULLS LAST, book_id) AS INTEGER) AS r,
       NULL::BIGINT, book_id, title, rating_score, rating_people, crawl_time FROM books QUALIFY r <= 5)
"""

SEARCH_SOL_SQL = """
SELECT book_id, title, author, rating_score, rating_people, array_to_string(js_tags, ', ') AS tags
FROM books WHERE regexp_matches(title, 'sol', 'i')
"""

ERROR_SUMMARY_SQL = """
SELECT error_info, count(*) AS records,
       count(*) FILTER (WHERE title IN ('请求失败', '解析出错')) AS damaged
FROM books WHERE error_info IS NOT NULL GROUP BY error_info
"""

BOOKS_PER_TAG_SQL = """
SELECT tag, count(DISTINCT book_id) AS books, count(*) AS occurrences
FROM (SELECT book_id, unnest(js_tags) AS tag FROM books) WHERE tag IS NOT NULL GROUP BY tag
"""

SCAN_BOOKS_SQL = "SELECT * FROM books"


def recrawl_candidates(books: DataFrame, stale_days: int = 30, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Catalogue records worth fetching again, with the reason, most urgent first.

    Reasons: ``failed`` (a failure overwrote the title), ``no_time`` (no
    readable crawl time) and ``stale`` (crawled more than ``stale_days``
    before the newest crawl in the catalogue).  A failure message beside a good
    title is from before the last success and is no reason.  The newest crawl
    time is one aggregate value, read once.
    """
    parsed = F.col("crawl_time").try_cast("timestamp_ntz")
    newest = books.agg(F.max(parsed)).first()[0]
    cutoff = F.lit(str(newest) if newest else None).cast("timestamp_ntz") - F.make_interval(days=F.lit(stale_days))
    reason = (
        F.when(F.col("title").isin(profile.fetch_error_title, profile.parse_error_title), F.lit("failed"))
        .when(parsed.isNull(), F.lit("no_time"))
        .when(parsed < cutoff, F.lit("stale"))
    )
    urgency = F.when(reason == "failed", 0).when(reason == "no_time", 1).otherwise(2)
    return books.select("book_id", "url", "crawl_time", reason.alias("reason"), urgency.alias("urgency")).filter(
        F.col("reason").isNotNull()
    )


def publisher_stats(books: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Records, rated records and average numeric score per publisher; records that show a failure are left out."""
    ok = books.filter(~F.col("title").isin(profile.fetch_error_title, profile.parse_error_title))
    score = numeric_score(F.col("rating_score"))
    return ok.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(score).alias("rated"),
        F.round(F.avg(score), 2).alias("avg_score"),
        F.sum(F.coalesce(F.col("rating_people"), F.lit(0))).alias("raters"),
    )


def rating_histogram(books: DataFrame) -> DataFrame:
    """Records per whole-point score bin (0-1, 1-2, ... 9-10; 10.0 falls in the top bin) and unrated."""
    score = numeric_score(F.col("rating_score"))
    bin_ = F.when(score.isNull(), F.lit(None)).otherwise(F.least(F.floor(score), F.lit(9))).cast("int")
    return books.groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("records"))


PUBLISHER_STATS_SQL = """
SELECT publisher, count(*) AS records,
       count(TRY_CAST(trim(rating_score) AS DOUBLE)) AS rated,
       round(avg(TRY_CAST(trim(rating_score) AS DOUBLE)), 2) AS avg_score,
       sum(coalesce(rating_people, 0)) AS raters
FROM books WHERE title NOT IN ('请求失败', '解析出错') GROUP BY publisher
"""

RATING_HISTOGRAM_SQL = """
SELECT CASE WHEN s IS NULL THEN NULL ELSE CAST(least(floor(s), 9) AS INTEGER) END AS bin, count(*) AS records
FROM (SELECT TRY_CAST(trim(rating_score) AS DOUBLE) AS s FROM books) GROUP BY 1
"""
