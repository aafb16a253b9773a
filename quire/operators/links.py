"""Link extraction and request identity.

Index pages give tag-list links, list pages give book links and a next-page
link.  Every link becomes a request row (``src_seq``, ``pos``, ``href``,
``url``, ``kind``, ``priority``, ``dont_filter``), resolved against the page
(or its ``<base href>``), filtered to the site and deduplicated by
canonical URL.  Links are parsed where each page lies; copies of a page
are removed on the small link rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.elements import Page, has, read_pages, values
from quire.functions.text import ustrip
from quire.functions.urls import fingerprint, resolve_many, url_parts, with_canonical, with_resolved
from quire.operators.triage import routed_rows
from quire.profile import BOOK_SITE, SiteProfile

LINK_COLUMNS = ["src_seq", "pos", "href", "url", "kind", "priority", "dont_filter"]

_FOUND = "base string, anchors array<string>, tags array<string>, books array<string>, next string"
_EMPTY = "array<string>"


def base_href(page: Page) -> str | None:
    """Href of the page's first ``base`` element that has one."""
    return next(iter(values(page.named["base"], "href")), None)


def all_links(page: Page) -> dict:
    return {"base": base_href(page), "anchors": values(page.named["a"], "href")}


def crawl_links(page: Page) -> dict:
    """Hrefs to follow, in document order, repeats kept.

    ``tags``: anchors in cells of ``table.tagCol``, or when there are none of any table in
    ``div.article``.  ``books``: anchors that are children of an ``h2`` in ``div.info``.
    ``next``: the first one in ``span.next``.
    """
    cell, table = has("td"), has("table")
    tags = values(page.find("a", cell, has("table", "tagCol")), "href")
    if not tags:
        tags = values(page.find("a", cell, table, has("div", "article")), "href")
    in_heading = [a for a in page.find("a", has("h2"), has("div", "info")) if a.parent.name == "h2"]
    following = values(page.find("a", has("span", "next")), "href")
    return {"base": base_href(page), "tags": tags, "books": values(in_heading, "href"), "next": next(iter(following), None)}


def with_links(pages: DataFrame, read=crawl_links) -> DataFrame:
    """Replace ``html`` by ``found``, the links that ``read`` picks, and ``_base``, the URL they resolve against.

    That is the first ``<base href>`` (itself resolved), else the page's ``url``.
    Each page is parsed once.
    """
    d = pages.select("*", read_pages(F.col("html"), read, _FOUND).alias("found")).drop("html")
    d = with_resolved(d.withColumn("_base_href", F.col("found.base")), "_base_href", "url", "_base_abs")
    return d.withColumn(
        "_base", F.when(F.col("_base_href").isNotNull(), F.col("_base_abs")).otherwise(F.col("url"))
    ).drop("_base_href", "_base_abs")


def _request_rows(pages: DataFrame, hrefs: Column, kind: str, priority: int, dont_filter: bool) -> DataFrame:
    based = pages.withColumn("_bp", url_parts(F.col("_base")))
    exploded = based.select(
        F.col("seq").alias("src_seq"),
        F.col("url").alias("referer"),
        F.posexplode(resolve_many(hrefs, F.col("_bp"))).alias("pos", "link"),
    )
    return exploded.select(
        "src_seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("link.href").alias("href"),
        F.col("link.url").alias("url"),
        F.lit(kind).alias("kind"),
        F.lit(priority).cast("int").alias("priority"),
        F.lit(dont_filter).alias("dont_filter"),
        "referer",
    )


def parsed_pages(captures: DataFrame, kind: str, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Rows of pages of ``kind`` routed to ``parse`` that decode as text, with their resolution base."""
    rows = routed_rows(captures, profile).filter(
        (F.col("kind") == kind) & (F.col("outcome") == "parse") & F.col("html").isNotNull()
    )
    return with_links(rows.select("seq", "url", "html"))


def tag_links_of(pages: DataFrame) -> DataFrame:
    return _request_rows(pages, F.col("found.tags"), "list", 0, True)


def book_links_of(pages: DataFrame) -> DataFrame:
    return _request_rows(pages, F.col("found.books"), "detail", 1, False)


def next_links_of(pages: DataFrame) -> DataFrame:
    """The next-page link of pages that list at least one book."""
    followed = (F.size("found.books") > 0) & F.col("found.next").isNotNull()
    return _request_rows(pages.filter(followed), F.array("found.next"), "list", 0, False).withColumn("pos", F.lit(None).cast("int"))


def extract_tag_links(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Tag-list requests from parsed index pages (kind 'list', priority 0, exempt from dedupe)."""
    return tag_links_of(parsed_pages(captures, "index", profile)).select(*LINK_COLUMNS).distinct()


def extract_book_links(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Detail requests from parsed list pages (kind 'detail', priority 1, deduplicated)."""
    return book_links_of(parsed_pages(captures, "list", profile)).select(*LINK_COLUMNS).distinct()


def extract_next_page(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Next-page requests (kind 'list', priority 0) of list pages that listed a book."""
    return next_links_of(parsed_pages(captures, "list", profile)).select(*LINK_COLUMNS).drop("pos").distinct()


def _requests(resolved: Column, kind: str, priority: int, dont_filter: bool, numbered: bool, via: str) -> Column:
    def row(x: Column, i: Column) -> Column:
        return F.struct(
            (i.cast("int") if numbered else F.lit(None).cast("int")).alias("pos"),
            x["href"].alias("href"),
            x["url"].alias("url"),
            F.lit(kind).alias("kind"),
            F.lit(priority).alias("priority"),
            F.lit(dont_filter).alias("dont_filter"),
            F.lit(via).alias("via"),
        )

    return F.transform(resolved, row)


def page_requests(pages: DataFrame, as_index: Column, as_list: Column) -> DataFrame:
    """Every request a page yields, in one pass over the page.

    ``as_index`` / ``as_list`` say whether to read the page as an index page
    (tag links) or a list page (book links, and the next-page link when it
    lists a book).  Output: src_seq, referer, pos, href, url, kind, priority,
    dont_filter, via (the request type the page was read as).
    """
    found, empty = F.col("found"), F.array().cast(_EMPTY)
    followed = as_list & (F.size(found["books"]) > 0) & found["next"].isNotNull()
    arrays = pages.select(
        "seq",
        "url",
        url_parts(F.col("_base")).alias("_bp"),
        F.when(as_list, found["books"]).otherwise(empty).alias("_books"),
        F.when(as_index, found["tags"]).otherwise(empty).alias("_tags"),
        F.when(followed, F.array(found["next"])).otherwise(empty).alias("_next"),
    )
    bp = F.col("_bp")
    every = F.concat(
        _requests(resolve_many(F.col("_tags"), bp), "list", 0, True, True, "index"),
        _requests(resolve_many(F.col("_books"), bp), "detail", 1, False, True, "list"),
        _requests(resolve_many(F.col("_next"), bp), "list", 0, False, False, "list"),
    )
    exploded = arrays.select(F.col("seq").alias("src_seq"), F.col("url").alias("referer"), F.explode(every).alias("r"))
    return exploded.select("src_seq", "referer", "r.*")


def extracted_requests(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Tag, book and next-page requests (next-page rows have NULL ``pos``), with ``referer``; one pass."""
    return request_rows(captures, profile).distinct()


def request_rows(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """``extracted_requests`` with the rows of redelivered captures repeated."""
    rows = routed_rows(captures, profile).filter(
        F.col("kind").isin("index", "list") & (F.col("outcome") == "parse") & F.col("html").isNotNull()
    )
    pages = with_links(rows.select("seq", "url", "kind", "html"))
    found = page_requests(pages, F.col("kind") == "index", F.col("kind") == "list")
    return found.select(*LINK_COLUMNS, "referer")


def onsite(url: Column, dont_filter: Column, domains: tuple[str, ...]) -> Column:
    """Exempt, or the URL's host is one of ``domains`` or a subdomain of one (compared without case).

    One regular expression over the URL, so the URL expression is referenced once.
    """
    hosts = "|".join(re.escape(d.lower()) for d in domains)
    pattern = r"(?i)^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?(?:[^/?#:]*\.)?(?:" + hosts + r")(?::[0-9]*)?(?:[/?#]|$)"
    return dont_filter | F.coalesce(ustrip(url).rlike(pattern), F.lit(False))


def filter_onsite(links: DataFrame, domains: tuple[str, ...] | None = None, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Keep requests to an allowed domain or its subdomains; exempt requests always pass."""
    doms = profile.domains if domains is None else tuple(domains)
    return links.filter(onsite(F.col("url"), F.col("dont_filter"), doms))


def seen_identities(seen_requests: DataFrame) -> DataFrame:
    """Distinct canonical URLs of the stored seen set."""
    return with_canonical(seen_requests.select("url")).select("canonical_url").distinct()


def first_requests(links: DataFrame) -> DataFrame:
    """One row per request identity: the occurrence with the smallest (src_seq, pos), NULL pos last.

    Requests are identified by canonical URL; exempt ones each stand for
    themselves, so they spread over the shuffle and match no canonical URL
    (their key starts with a blank, which no URL does).  The ``min`` combines
    partially before the shuffle, so a URL linked from millions of pages
    costs no single task, and repeated rows change nothing.
    """
    canon = with_canonical(links)
    if "referer" not in canon.columns:
        canon = canon.withColumn("referer", F.lit(None).cast("string"))
    own = F.concat_ws(" ", F.lit(""), "src_seq", "pos", "kind", "url")
    first = F.min(
        F.struct(
            "src_seq", F.col("pos").isNull().alias("pos_null"), "pos", "url", "kind", "priority", "referer",
            "canonical_url", "dont_filter",
        )
    )
    keyed = canon.withColumn("request_key", F.when(F.col("dont_filter"), own).otherwise(F.col("canonical_url")))
    return keyed.groupBy("request_key").agg(first.alias("m")).select("request_key", "m.*").drop("pos_null")


def unseen(first: DataFrame, seen_requests: DataFrame) -> DataFrame:
    """Rows of ``first_requests`` that the stored seen set does not hold; exempt ones always stay."""
    seen = seen_identities(seen_requests).withColumnRenamed("canonical_url", "request_key")
    return first.join(seen, "request_key", "left_anti").select(
        "canonical_url", "url", "kind", "priority", "dont_filter", "src_seq", "pos",
        (~F.col("dont_filter")).alias("new_seen"), "referer",
    )


def drop_seen(links: DataFrame, seen_requests: DataFrame) -> DataFrame:
    """Drop requests already issued or repeated in the batch; exempt requests pass unrecorded.

    Links are reduced to one row per request before they meet the seen set.
    """
    return unseen(first_requests(links), seen_requests)


def grown_seen(seen: DataFrame, first: DataFrame) -> DataFrame:
    """The seen set with the requests of ``first_requests`` added: ``request_key`` and, for those added just now, ``request``.

    Exempt requests are among them until the next growth, as the set does not hold them.
    """
    held = seen.where("request IS NULL OR NOT request.dont_filter").select("request_key", F.lit(True).alias("held"))
    request = F.struct(*[c for c in first.columns if c != "request_key"])
    return held.join(first, "request_key", "full_outer").select(
        "request_key", F.when(F.col("held").isNull(), request).alias("request")
    )


def link_yield(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Links found per parsed index or list page, with size and status, to spot layout changes."""
    rows = routed_rows(captures, profile).filter(
        F.col("kind").isin("index", "list") & (F.col("outcome") == "parse")
    )
    rows = rows.withColumn("found", read_pages(F.col("html"), crawl_links, _FOUND))
    found = F.col("found")
    n_book = F.size(found["books"])
    has_next = F.when((n_book > 0) & found["next"].isNotNull(), 1).otherwise(0)
    links = F.when(found.isNull(), F.lit(0)).when(F.col("kind") == "index", F.size(found["tags"])).otherwise(n_book + has_next)
    return rows.select(
        "seq",
        "url",
        "kind",
        links.cast("long").alias("links"),
        F.coalesce(F.col("body_bytes"), F.lit(0)).cast("int").alias("body_bytes"),
        "status",
    ).distinct()


def resolve_links(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Every ``<a href>`` of every parsed page, made absolute against the page URL or its base."""
    rows = routed_rows(captures, profile).filter((F.col("outcome") == "parse") & F.col("html").isNotNull())
    pages = with_links(rows.select("seq", "url", "html"), all_links).withColumn("_bp", url_parts(F.col("_base")))
    exploded = pages.select("seq", F.posexplode(resolve_many(F.col("found.anchors"), F.col("_bp"))).alias("pos", "link"))
    return exploded.select(
        "seq", F.col("pos").cast("int").alias("pos"), F.col("link.href").alias("href"), F.col("link.url").alias("url")
    ).distinct()


def fingerprint_requests(*url_tables: DataFrame) -> DataFrame:
    """Canonical form and fingerprint of every distinct URL string of the given tables."""
    urls = None
    for t in url_tables:
        u = t.select("url")
        urls = u if urls is None else urls.unionByName(u)
    canon = with_canonical(urls.distinct())
    return canon.select("url", "canonical_url", fingerprint(F.col("canonical_url")).alias("fingerprint"))
