"""Record extraction: one catalogue record per accepted detail page.

Each page is read into a tree once, which gives the parts that hold the fields.
Each field group is made from these parts, so a group can run alone or all of
them together in one ``select``.  The parse runs where each capture lies;
redelivered copies are removed on the parsed records, never by shuffling page
bodies.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.elements import Element, Page, all_text, first_text, has, read_pages, text_of
from quire.functions.text import WS, bind, digits_to_ascii, first_group, first_match, parse_int, remove_spaces, strip_tags, ustrip
from quire.operators.triage import crawl_time_of, fallback_book_id, routed_rows
from quire.profile import BOOK_SITE, SiteProfile

_CRITERIA = r"criteria" + WS + r"*=" + WS + r"""*['"]([^'"]+)['"]"""
_EBOOK_PRICE = r"¥" + WS + r"*([0-9]+\.[0-9]+)"
_FOUND = (
    "title string, cover string, score string, raters string, rating_sum string, info string, authors array<string>, "
    "translators array<string>, script string, comments string, reviews string, ebook_text string, ebook_href string"
)


def linked_names(page: Page, label: str, same_line: bool) -> list[str]:
    """Text nodes of the anchors that follow a ``span.pl`` with the label in its text, as later children of its parent.

    With ``same_line`` only those before the next line break.
    """
    anchors: dict[int, Element] = {}
    for span in filter(has(token="pl"), page.named["span"]):
        if label not in all_text(page, span):
            continue
        end = next((b.at for b in page.named["br"] if b.at > span.at), None) if same_line else None
        later = (a for a in page.named["a"] if a.parent is span.parent and a.at > span.at and (end is None or a.at < end))
        anchors |= {a.at: a for a in later}
    return [text_of(page, borders) for _, a in sorted(anchors.items()) for borders in a.texts]


def record_parts(profile: SiteProfile, same_line: bool):
    """Function that picks the parts of a detail page from which the record's fields are made."""

    def counted(page: Page, needle: str) -> str | None:
        link = lambda e: e.name == "a" and needle in (e.get("href") or "")
        return first_text(page, page.find("span", link, has("h2"), has("div", "mod-hd")))

    def parts(page: Page) -> dict:
        info = next((e for some in page.named.values() for e in some if (e.get("id") or "").strip() == "info"), None)
        ebooks = page.find("a", has("span", "buy-info"), has("li", "ebook"), has(id="buyinfo-printed"))
        covers = page.find("img", has("a", "nbg"), has(id="mainpic"))
        scripts = (page.inside(s) for s in page.named["script"])
        return {
            "title": first_text(page, page.find("span", has("h1"))[:1]),
            "cover": next((e.get("src") for e in covers if e.get("src") is not None), None),
            "score": first_text(page, page.find("strong", token="rating_num")[:1]),
            "raters": first_text(page, page.find("span", has("a", "rating_people"))),
            "rating_sum": first_text(page, page.find("span", has("div", "rating_sum"))),
            # The closing tag ends the last line of the block.
            "info": None if info is None else f"{page.inside(info)}</{info.name}>",
            "authors": linked_names(page, profile.author_label, same_line),
            "translators": linked_names(page, profile.translator_label, same_line),
            "script": next((s for s in scripts if "criteria" in s), None),
            "comments": counted(page, "comments"),
            "reviews": counted(page, "reviews"),
            "ebook_text": first_text(page, ebooks),
            "ebook_href": next((e.get("href") for e in ebooks if e.get("href") is not None), None),
        }

    return parts


def book_ids(url: Column, profile: SiteProfile = BOOK_SITE) -> Column:
    """Digits of ``https://<host>/subject/<digits>/`` or ``unknown_`` + MD5 of the URL."""
    return fallback_book_id(url, "unknown_", profile)


def title_cover(profile: SiteProfile = BOOK_SITE) -> list[Column]:
    return [
        F.coalesce(F.nullif(ustrip(F.col("found.title")), F.lit("")), F.lit(profile.unknown_title)).alias("title"),
        F.coalesce("found.cover", F.lit("")).alias("cover_url"),
    ]


def ratings() -> list[Column]:
    """Score as text (NULL when blank) and raters.

    Raters come from the span in ``a.rating_people`` when it has text, which
    must then be an integer or both values reset to (NULL, 0); otherwise from
    the first digit run of the first span text in ``div.rating_sum``.
    """
    score = F.nullif(ustrip(F.col("found.score")), F.lit(""))
    has_primary = F.coalesce("found.raters", F.lit("")) != ""
    primary_value = parse_int(F.col("found.raters"))
    fallback_text = digits_to_ascii(ustrip(F.col("found.rating_sum")))
    fallback = F.coalesce(F.regexp_extract(fallback_text, r"([0-9]+)", 1).try_cast("long"), F.lit(0))
    broken = has_primary & primary_value.isNull()
    return [
        F.when(broken, F.lit(None).cast("string")).otherwise(score).alias("rating_score"),
        F.when(broken, F.lit(0).cast("long"))
        .when(has_primary, primary_value)
        .otherwise(fallback)
        .cast("long")
        .alias("rating_people"),
    ]


def labelled(info: Column, label: str, stop: str = "<br") -> Column:
    """Shortest text after '<label>:</span>' up to ``stop``, stripped; NULL when the label is missing."""
    return ustrip(first_match(info, r"(?s)" + re.escape(label) + r":</span>(.*?)(?:" + stop + r")"))


def info_fields(info: Column, profile: SiteProfile = BOOK_SITE) -> list[Column]:
    cols = []
    for field_name, label in profile.info_labels.items():
        stop = r"<br|</div>" if field_name == "isbn" else r"<br"
        cols.append(F.coalesce(labelled(info, label, stop), F.lit("")).alias(field_name))
    return cols


def publisher(info: Column, profile: SiteProfile = BOOK_SITE) -> Column:
    raw = F.coalesce(first_group(info, r"(?s)" + re.escape(profile.publisher_label) + r":</span>" + WS + r"*(.*?)<br"), F.lit(profile.unknown_person))
    return ustrip(strip_tags(raw)).alias("publisher")


def series(info: Column, profile: SiteProfile = BOOK_SITE) -> Column:
    lead = re.escape(profile.series_label) + r":</span>" + WS + r"*"
    in_span = ustrip(first_match(info, r"(?s)" + lead + r"<span[^>]*>(.*?)</span>"))
    in_link = ustrip(first_match(info, r"(?s)" + lead + r"<a[^>]*>(.*?)</a>"))
    return F.coalesce(F.nullif(in_span, F.lit("")), in_link, F.lit("")).alias("series")


def _clean_names(names: Column) -> Column:
    kept = F.filter(names, lambda n: ustrip(n) != "")
    return F.transform(kept, remove_spaces)


def names_in_line(info: Column, label: str) -> Column:
    """Contents of the anchors after 'label:</span>' up to a line break or the next label, else that text without tags."""
    line = ustrip(first_match(info, r"(?s)" + re.escape(label) + r':</span>(.*?)(?:<br|<span class="pl">)'))

    def names(text: Column) -> Column:
        anchors = F.regexp_extract_all(text, F.lit(r"<a[^>]*>(.*?)</a>"), F.lit(1))
        return F.when(F.size(anchors) > 0, anchors).otherwise(F.array(ustrip(strip_tags(text))))

    return bind(F.coalesce(line, F.lit("")), names)


def people(linked: Column, info: Column, label: str, default: str) -> Column:
    """Names for one label joined by ' / ': the ``linked`` ones, or when all are blank those in the label's line."""
    joined = lambda names: F.nullif(F.array_join(_clean_names(names), " / "), F.lit(""))
    return F.coalesce(joined(linked), joined(names_in_line(info, label)), F.lit(default))


def people_fields(info: Column, profile: SiteProfile = BOOK_SITE) -> list[Column]:
    return [
        people(F.col("found.authors"), info, profile.author_label, profile.unknown_person).alias("author"),
        people(F.col("found.translators"), info, profile.translator_label, "").alias("translator"),
    ]


def tags() -> Column:
    """Tags from the first script mentioning 'criteria': pieces with ':' not starting '3:/', text after the last ':'."""
    value = F.nullif(first_match(F.col("found.script"), _CRITERIA), F.lit(""))
    pieces = F.filter(F.split(value, r"\|"), lambda p: (F.instr(p, ":") > 0) & ~p.startswith("3:/"))
    picked = F.transform(pieces, lambda p: F.substring_index(p, ":", -1))
    return F.coalesce(picked, F.array().cast("array<string>")).alias("js_tags")


def engagement() -> list[Column]:
    def count_of(text: Column) -> Column:
        return F.nullif(first_match(digits_to_ascii(text), r"全部([0-9]+)条"), F.lit("")).try_cast("long")

    return [count_of(F.col("found.comments")).alias("comments_count"), count_of(F.col("found.reviews")).alias("reviews_count")]


def ebook() -> list[Column]:
    price = F.nullif(first_match(F.col("found.ebook_text"), _EBOOK_PRICE), F.lit(""))
    return [price.alias("ebook_price"), F.col("found.ebook_href").alias("ebook_url")]


BOOK_RECORD_COLUMNS = [
    "seq", "book_id", "url", "title", "cover_url", "rating_score", "rating_people", "subtitle",
    "original_title", "publish_date", "pages", "price", "binding", "isbn", "publisher", "author",
    "translator", "series", "js_tags", "comments_count", "reviews_count", "ebook_price", "ebook_url",
    "crawl_time", "error_info", "record_kind",
]


def detail_pages(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Rows of accepted detail pages that decode as UTF-8 (copies still present)."""
    return routed_rows(captures, profile).filter(
        (F.col("kind") == "detail") & (F.col("outcome") == "parse") & F.col("html").isNotNull()
    )


def book_record_columns(profile: SiteProfile = BOOK_SITE) -> list[Column]:
    """Every catalogue field of a detail page, from the columns of ``with_parts``."""
    info = F.col("info")
    return [
        F.col("seq"),
        book_ids(F.col("url"), profile).alias("book_id"),
        F.col("url"),
        *title_cover(profile),
        *ratings(),
        *info_fields(info, profile),
        publisher(info, profile),
        *people_fields(info, profile),
        series(info, profile),
        tags(),
        *engagement(),
        *ebook(),
        crawl_time_of(F.col("fetched_at")).alias("crawl_time"),
        F.lit(None).cast("string").alias("error_info"),
        F.lit("ok").alias("record_kind"),
    ]


def with_parts(
    pages: DataFrame, profile: SiteProfile = BOOK_SITE, same_line: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Replace ``html`` by the parts of the page (``found``) and the ``info`` block as served, with '&nbsp;' read as U+00A0."""
    found = read_pages(F.col("html"), record_parts(profile, same_line), _FOUND).alias("found")
    info = F.replace(F.coalesce("found.info", F.lit("")), F.lit("&nbsp;"), F.lit("\u00a0"))
    return pages.select("seq", "url", "fetched_at", *keep, found).withColumn("info", info)


def extract_books(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """One ``ok`` catalogue record per accepted detail page, keyed by capture ``seq``."""
    records = with_parts(detail_pages(captures, profile), profile).select(*book_record_columns(profile))
    return records.distinct().select(*BOOK_RECORD_COLUMNS)


def _project(captures: DataFrame, cols: list[Column], profile: SiteProfile = BOOK_SITE, same_line: bool = False) -> DataFrame:
    return with_parts(detail_pages(captures, profile), profile, same_line).select(F.col("seq"), *cols).distinct()


def extract_book_ids(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    pages = detail_pages(captures, profile)
    return pages.select("seq", "url", book_ids(F.col("url"), profile).alias("book_id")).distinct()


def extract_title_cover(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    return _project(captures, title_cover(profile), profile)


def extract_ratings(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    return _project(captures, ratings(), profile)


def extract_info_fields(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    return _project(captures, info_fields(F.col("info"), profile), profile)


def extract_publisher(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    return _project(captures, [publisher(F.col("info"), profile)], profile)


def extract_people(captures: DataFrame, profile: SiteProfile = BOOK_SITE, same_line: bool = False) -> DataFrame:
    return _project(captures, people_fields(F.col("info"), profile), profile, same_line)


def extract_series(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    return _project(captures, [series(F.col("info"), profile)], profile)


def extract_tags(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    return _project(captures, [tags()], profile)


def extract_engagement(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    return _project(captures, engagement(), profile)


def extract_ebook(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    return _project(captures, ebook(), profile)


_CHARSET = re.compile(r"""charset\s*=\s*["']?\s*([^\s"';>]+)""", re.I)
# Survives every encoding that pages name and that holds ASCII, but no escape or transfer coding.
_PLAIN = rb"plain \x41 +AGE- ~{!!~} =41"


def decoded_whole(body: bytes, encoding: str) -> str | None:
    """The text when all of it is valid in a known encoding; an unfinished character at the very end is dropped."""
    try:
        if _PLAIN.decode(encoding) != _PLAIN.decode("ascii"):
            return None
        return codecs.getincrementaldecoder(encoding)("strict").decode(body)
    except (LookupError, ValueError):
        return None


def named_encoding(body: bytes) -> str | None:
    """The character set that the page's first ``meta`` element with one names, in lower case."""
    for meta in Page(body.decode("latin-1")).named["meta"]:
        content = _CHARSET.search(meta.get("content") or "")
        name = meta.get("charset") or (content and content[1])
        if name:
            return name.strip().lower()
    return None


def read_in_any_encoding(bodies: pa.Array) -> pa.Array:
    """``encoding, html`` in the first that fits: UTF-8, the one the page names, GB18030; null when none does."""
    found = []
    for body in (b.as_py() for b in bodies):
        texts = ((name, decoded_whole(body, name)) for name in ("utf-8", named_encoding(body), "gb18030") if name)
        encoding, html = next(((name, text) for name, text in texts if text is not None), (None, None))
        found.append({"encoding": encoding, "html": html})
    return pa.array(found, pa.struct([("encoding", pa.string()), ("html", pa.string())]))


def recover_misencoded_pages(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Catalogue records of accepted detail pages that are not valid UTF-8, with the ``encoding`` they were read in.

    Pages that no encoding fits whole stay parse errors and give no row.
    """
    bad = routed_rows(captures, profile).where("kind = 'detail' AND outcome = 'parse' AND bad_encoding")
    read = F.arrow_udf(read_in_any_encoding, "encoding string, html string").asNondeterministic()
    pages = bad.select("seq", "url", "fetched_at", read(F.col("body")).alias("text")).where("text.html IS NOT NULL")
    parts = with_parts(pages.select("seq", "url", "fetched_at", "text.html", "text.encoding"), profile, keep=["encoding"])
    return parts.select("encoding", *book_record_columns(profile)).distinct().select("seq", "encoding", *BOOK_RECORD_COLUMNS[1:])
