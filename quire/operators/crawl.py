"""The crawl over captured pages: start URLs, tag index, list pages, next pages, detail pages.

Two tables are built once:

* ``answers``: per canonical URL, the routing signals of its latest capture
  (greatest fetched_at, then seq), chosen by a partial ``max`` aggregate;
* ``edges``: every link on these latest captures, tagged with the request type it
  is followed from (tag links from index pages; book and next-page links
  from list pages), already filtered to the site.

Start URLs have depth 0 and the lists they link depth 1.  From there a list page
leads to one next page at most, so next-page links are paths, and they are
followed by doubling: round k carries what is known of each page 2**k pages
further.  A chain of n pages takes about log2(n) rounds, cycles included.  Books
come last, one hop after the list that is nearest.

Each round's state is a table written once to the shared folder, which cuts
the lineage and survives executor loss.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.urls import with_canonical
from quire.operators import links as L
from quire.operators.frontier import seed_crawl_queue
from quire.operators.triage import capture_signals, outcome, routed_rows
from quire.profile import BOOK_SITE, SiteProfile
from quire.sources.workspace import new_run_dir, write_table

VISIT_COLUMNS = ["canonical_url", "kind", "dont_filter", "depth", "chain"]


def kind_rank(kind: Column) -> Column:
    """Tie order of request kinds: index before list before detail."""
    return F.when(kind == "index", 0).when(kind == "list", 1).otherwise(2)


def answers(captures: DataFrame, profile: SiteProfile = BOOK_SITE, signals: DataFrame | None = None) -> DataFrame:
    """Per canonical URL, the signals of its latest capture (from ``signals`` when already computed)."""
    sig = with_canonical(signals if signals is not None else capture_signals(captures, profile))
    latest = sig.groupBy("canonical_url").agg(
        F.max(
            F.struct("fetched_at", "seq", "status", "error_kind", "login_redirect", "body_bytes", "challenge")
        ).alias("a")
    )
    return latest.select("canonical_url", "a.*")


def edges(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Links of index and list captures: (src_seq, via, canonical target, target kind, dedupe flag, next-link flag).

    Tag links come from index captures and book and next-page links from
    list captures, as the link extractors define them; detail pages, most
    of the bytes, are never parsed for links.  Whether a page is followed is
    decided per visit, by routing it with the request that reached it.
    """
    rows = routed_rows(captures.filter(F.col("kind").isin("index", "list")), profile).filter(F.col("html").isNotNull())
    pages = L.with_links(rows.select("seq", "url", "kind", "html"))
    found = L.page_requests(pages, F.col("kind") == "index", F.col("kind") == "list")
    found = with_canonical(L.filter_onsite(found, profile=profile), "url", "target")
    return found.select(
        "src_seq",
        "via",
        "target",
        F.col("kind").alias("target_kind"),
        F.col("dont_filter").alias("target_dont_filter"),
        ((F.col("via") == "list") & (F.col("kind") == "list")).alias("is_next"),
    ).distinct()


def _route(visits: DataFrame, answered: DataFrame, profile: SiteProfile) -> DataFrame:
    joined = visits.join(answered, "canonical_url", "left")
    c = F.col
    rule = outcome(
        c("kind"), c("dont_filter"), c("status"), c("error_kind"), c("login_redirect"), c("body_bytes"), c("challenge"),
        profile,
    )
    return joined.select(
        *VISIT_COLUMNS,
        F.when(c("seq").isNull(), F.lit("pending")).otherwise(rule).alias("outcome"),
        "seq",
    )


def _pick_per_url(targets: DataFrame) -> DataFrame:
    """One visit per newly reached URL: lowest kind rank, dedupe-exempt first, then smallest chain."""
    best = targets.groupBy("canonical_url").agg(
        F.min(
            F.struct(
                kind_rank(F.col("kind")).alias("rank"),
                (~F.col("dont_filter")).alias("not_exempt"),
                F.col("chain").isNull().alias("no_chain"),
                "chain",
                "kind",
                "dont_filter",
                "depth",
            )
        ).alias("m")
    )
    return best.select("canonical_url", "m.kind", "m.dont_filter", "m.depth", "m.chain")


def _nearest(pages: DataFrame) -> DataFrame:
    """Per URL the fewest hops, with the smallest chain among equals."""
    best = pages.groupBy("canonical_url").agg(F.min(F.struct("depth", "chain")).alias("m"))
    return best.select("canonical_url", "m.*")


def follow_paths(starts: DataFrame, steps: DataFrame, work: str) -> DataFrame:
    """Fewest hops to every page on the paths from ``starts`` (canonical_url, depth, chain).

    ``steps`` has one row per page that is followed, with its next page (``target``).
    When a round brings no page nearer, none further on can come nearer either.
    """
    known, jumps, length = write_table(_nearest(starts), f"{work}/known-1"), steps, 1
    while True:
        carried = known.join(jumps, "canonical_url").select(
            F.col("target").alias("canonical_url"), (F.col("depth") + length).cast("int").alias("depth"), "chain"
        )
        old = known.select("canonical_url", F.struct("depth", "chain").alias("old"))
        length *= 2
        merged = _nearest(known.union(carried)).join(old, "canonical_url", "left")
        moved = F.col("old").isNull() | (F.struct("depth", "chain") < F.col("old"))
        known = write_table(merged.select("canonical_url", "depth", "chain", moved.alias("moved")), f"{work}/known-{length}")
        if known.where("moved").isEmpty():
            return known.drop("moved")
        known = known.drop("moved")
        onward = jumps.select(F.col("canonical_url").alias("target"), F.col("target").alias("beyond"))
        jumps = write_table(
            jumps.join(onward, "target").select("canonical_url", F.col("beyond").alias("target")), f"{work}/jumps-{length}"
        )


def _as_next_pages(known: DataFrame) -> DataFrame:
    return known.select(
        "canonical_url", F.lit("list").alias("kind"), F.lit(False).alias("dont_filter"), "depth", "chain"
    )


def crawl_visits(
    start_urls: DataFrame,
    captures: DataFrame,
    profile: SiteProfile = BOOK_SITE,
    work_dir: str | None = None,
    signals: DataFrame | None = None,
) -> DataFrame:
    """Every canonical URL the crawl reaches: kind, depth, outcome, answering capture and pagination chain.

    ``chain`` is the first list page (reached from an index page) of the
    next-page chain a list or detail page was reached through.  All tables
    are written to ``work_dir`` (a new folder under the shared checkpoint
    folder by default).  ``signals`` may pass in ``capture_signals`` rows
    already computed.

    A URL linked both as a book and as a next page is what it is reached as first.
    """
    spark = start_urls.sparkSession
    work = (work_dir or new_run_dir(spark, "crawl")).rstrip("/")
    answered = write_table(answers(captures, profile, signals), f"{work}/answers")
    followed = captures.join(answered.select("seq"), "seq", "left_semi")
    links = write_table(edges(followed, profile), f"{work}/edges")

    def linked(visits: DataFrame, from_kind: str, to_kind: str) -> DataFrame:
        """Visits that the parsed ones lead to, one row per URL."""
        parsed = visits.where((F.col("outcome") == "parse") & (F.col("kind") == from_kind)).select(
            F.col("seq").alias("src_seq"), (F.col("depth") + 1).cast("int").alias("depth"), "chain"
        )
        wanted = links.where((F.col("via") == from_kind) & (F.col("target_kind") == to_kind))
        found = parsed.join(wanted, "src_seq").select(
            F.col("target").alias("canonical_url"), "depth", F.col("chain" if from_kind == "list" else "target").alias("chain")
        )
        return _nearest(found).select(
            "canonical_url", F.lit(to_kind).alias("kind"), F.lit(from_kind == "index").alias("dont_filter"), "depth", "chain"
        )

    seeds = with_canonical(seed_crawl_queue(start_urls)).select(
        "canonical_url", "kind", "dont_filter", "depth", F.lit(None).cast("string").alias("chain")
    )
    first = write_table(_route(_pick_per_url(seeds), answered, profile), f"{work}/visits-0")
    lists = linked(first, "index", "list").join(first.select("canonical_url"), "canonical_url", "left_anti")
    lists = write_table(_route(lists, answered, profile), f"{work}/visits-1")
    near = first.union(lists)

    # Next pages that are no nearer another way, and where each leads if it parses.
    following = links.where("is_next").select(F.col("src_seq").alias("seq"), F.col("target"))
    following = following.join(near.select(F.col("canonical_url").alias("target")), "target", "left_anti")
    starts = lists.where("outcome = 'parse'").join(following, "seq").select(
        F.col("target").alias("canonical_url"), (F.col("depth") + 1).cast("int").alias("depth"), "chain"
    )
    nowhere = _as_next_pages(answered.select("canonical_url", F.lit(0).alias("depth"), F.lit("").alias("chain")))
    parsed = _route(nowhere, answered, profile).where("outcome = 'parse'")
    steps = write_table(parsed.join(following, "seq").select("canonical_url", "target"), f"{work}/steps")

    books_first = None
    for attempt in itertools.count():
        known = follow_paths(starts, steps, f"{work}/paths-{attempt}")
        if books_first is not None:
            known = known.join(books_first, "canonical_url", "left_anti")
        pages = write_table(_route(_as_next_pages(known), answered, profile), f"{work}/pages-{attempt}")
        books = write_table(linked(lists.union(pages), "list", "detail"), f"{work}/books-{attempt}")
        # A page that is nearer as a book leads nowhere.  Only the nearest such pages are certain.
        nearer = books.join(pages.select("canonical_url", F.col("depth").alias("as_list")), "canonical_url").where("depth < as_list")
        least = nearer.agg(F.min("depth")).first()[0]
        if least is None:
            break
        found = nearer.where(F.col("depth") == least).select("canonical_url")
        books_first = write_table(found if books_first is None else found.union(books_first), f"{work}/books-first-{attempt}")
        steps = steps.join(books_first, "canonical_url", "left_anti")
    near = near.union(pages)
    books = books.join(near.select("canonical_url"), "canonical_url", "left_anti")
    return write_table(near.union(_route(books, answered, profile)), f"{work}/visits")


def crawl(start_urls: DataFrame, captures: DataFrame, profile: SiteProfile = BOOK_SITE):
    """One row per canonical URL reached: kind, depth (fewest hops), outcome ('pending' without capture), seq."""
    return crawl_visits(start_urls, captures, profile).select("canonical_url", "kind", "depth", "outcome", "seq")


def pagination_depth(start_urls: DataFrame, captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Per first list page: pages in its next-page chain and distinct books linked from the chain's parsed pages."""
    work = new_run_dir(start_urls.sparkSession, "crawl")
    visits = crawl_visits(start_urls, captures, profile, work_dir=work)
    chained = visits.filter((F.col("kind") == "list") & F.col("chain").isNotNull())
    pages = chained.groupBy(F.col("chain").alias("first_page")).agg(F.count(F.lit(1)).alias("pages"))
    parsed = chained.filter(F.col("outcome") == "parse").select(F.col("chain").alias("first_page"), F.col("seq").alias("src_seq"))
    links = start_urls.sparkSession.read.parquet(f"{work}/edges")
    book_targets = links.filter((F.col("via") == "list") & (F.col("target_kind") == "detail"))
    books = parsed.join(book_targets, "src_seq").groupBy("first_page").agg(F.count_distinct("target").alias("books"))
    return pages.join(books, "first_page", "left").select(
        "first_page", "pages", F.coalesce(F.col("books"), F.lit(0)).cast("long").alias("books")
    )


def numeric_id(url: Column, profile: SiteProfile = BOOK_SITE) -> Column:
    digits = F.regexp_extract(url, profile.detail_url_pattern, 1)
    return F.when(digits != "", digits)


def crawl_coverage(start_urls: DataFrame, captures: DataFrame, books: DataFrame, profile: SiteProfile = BOOK_SITE):
    """Books the crawl reached against the catalogue: reached, stored, both, missing, unreached."""
    visits = crawl(start_urls, captures, profile)
    reached = visits.filter(F.col("kind") == "detail").select(numeric_id(F.col("canonical_url"), profile).alias("id"))
    reached = reached.filter(F.col("id").isNotNull()).distinct().withColumn("r", F.lit(True))
    stored = books.select(F.col("book_id").alias("id")).filter(F.col("id").rlike("^[0-9]+$")).distinct()
    stored = stored.withColumn("s", F.lit(True))
    both = reached.join(stored, "id", "full_outer")
    r, s = F.coalesce(F.col("r"), F.lit(False)), F.coalesce(F.col("s"), F.lit(False))
    return both.agg(
        F.count_if(r).alias("reached"),
        F.count_if(s).alias("stored"),
        F.count_if(r & s).alias("both"),
        F.count_if(r & ~s).alias("missing"),
        F.count_if(s & ~r).alias("unreached"),
    )
