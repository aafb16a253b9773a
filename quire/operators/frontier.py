"""Frontier upkeep: start requests, the saved queue, the seen set and capture matching.

Request identity is the canonical URL.  Per-identity choices (latest
capture, surviving candidate) are ``max``/``min`` aggregates over structs,
which combine partially before the shuffle, so the constantly refetched
tag index does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import ustrip
from quire.functions.urls import host_of, with_canonical
from quire.operators import links as L
from quire.operators.triage import routed_captures
from quire.profile import BOOK_SITE, SiteProfile

REQUEST_COLUMNS = ["canonical_url", "url", "kind", "priority", "depth", "referer", "dont_filter", "enqueued_at"]


def seed_crawl_queue(start_urls: DataFrame) -> DataFrame:
    """One index request per distinct trimmed, non-empty start URL, exempt from dedupe."""
    trimmed = start_urls.select(ustrip(F.col("url")).alias("url")).filter(F.col("url") != "").distinct()
    return trimmed.select(
        "url",
        F.lit("index").alias("kind"),
        F.lit(0).cast("int").alias("priority"),
        F.lit(0).cast("int").alias("depth"),
        F.lit(None).cast("string").alias("referer"),
        F.lit(True).alias("dont_filter"),
    )


def frontier_size(frontier: DataFrame) -> DataFrame:
    """Requests waiting per kind: all rows, and distinct canonical URLs."""
    canon = with_canonical(frontier.select("kind", "url"))
    return canon.groupBy("kind").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("canonical_url").alias("distinct_requests")
    )


def _next_order() -> list:
    return [
        F.col("priority").desc(),
        F.col("depth").asc(),
        F.col("url").asc(),
        F.col("enqueued_at").asc(),
        F.col("referer").asc_nulls_first(),
        F.col("dont_filter").asc(),
    ]


def next_batch(frontier: DataFrame, n: int = 100) -> DataFrame:
    """The next ``n`` requests: highest priority, then shallowest, then URL; ranked 1..n."""
    top = frontier.distinct().orderBy(*_next_order()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_next_order())).cast("int"))
    return ranked.select("rank", "url", "kind", "priority", "depth", "referer", "dont_filter", "enqueued_at")


def pace_by_host(frontier: DataFrame, n: int = 100, delay_s: int = 5) -> DataFrame:
    """Earliest-fetch offsets so each host gets one request per ``delay_s`` seconds.

    Applied to the ``n`` rows of the next batch, so a single-host crawl puts
    at most ``n`` rows in the per-host window.
    """
    batch = next_batch(frontier, n).withColumn("host", host_of(F.col("url")))
    number = F.row_number().over(Window.partitionBy("host").orderBy("rank"))
    return batch.select("rank", "url", "host", ((number - 1) * F.lit(delay_s)).cast("long").alias("offset_s"))


def compact_seen(seen_requests: DataFrame) -> DataFrame:
    """One entry per canonical URL: when first seen, how many spellings, which kinds."""
    canon = with_canonical(seen_requests.select("url", "kind", "seen_at"))
    return canon.groupBy("canonical_url").agg(
        F.min("seen_at").alias("first_seen"),
        F.countDistinct("url").alias("spellings"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )


def capture_identities(captures: DataFrame) -> DataFrame:
    """Distinct canonical URLs of all captures."""
    return with_canonical(captures.select("url").distinct()).select("canonical_url").distinct()


def pending_requests(frontier: DataFrame, captures: DataFrame) -> DataFrame:
    """Frontier identities no capture answers, with the smallest spelling, best priority, least depth, oldest time."""
    waiting = with_canonical(frontier).groupBy("canonical_url").agg(
        F.min("url").alias("url"),
        F.max("priority").alias("priority"),
        F.min("depth").alias("depth"),
        F.min("enqueued_at").alias("oldest"),
    )
    return waiting.join(capture_identities(captures), "canonical_url", "left_anti")


def latest_captures(captures: DataFrame) -> DataFrame:
    """Per canonical URL, the capture with the greatest (fetched_at, seq)."""
    canon = with_canonical(captures.select("seq", "fetched_at", "url"))
    latest = canon.groupBy("canonical_url").agg(F.max(F.struct("fetched_at", "seq")).alias("m"))
    return latest.select("canonical_url", F.col("m.seq").alias("seq"), F.col("m.fetched_at").alias("fetched_at"))


def match_captures(frontier: DataFrame, captures: DataFrame) -> DataFrame:
    """Each frontier identity with its latest capture; ``pending`` when none answers it."""
    wanted = with_canonical(frontier.select("url")).select("canonical_url").distinct()
    paired = wanted.join(latest_captures(captures), "canonical_url", "left")
    return paired.select("canonical_url", "seq", "fetched_at", F.col("seq").isNull().alias("pending"))


def finished_identities(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Canonical URLs with some capture routed to ``parse`` or ``fail``."""
    done = routed_captures(captures, profile).filter(F.col("outcome").isin("parse", "fail"))
    return with_canonical(done.select("url")).select("canonical_url").distinct()


def number_sets(numbers: DataFrame) -> DataFrame:
    """``block, members``: the column ``seq`` as bitmaps of 32,768 numbers, so a set takes about a bit per number."""
    block = F.bitmap_bucket_number("seq").alias("block")
    return numbers.groupBy(block).agg(F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("members"))


def joined_sets(*sets: DataFrame) -> DataFrame:
    union = sets[0]
    for more in sets[1:]:
        union = union.unionByName(more)
    return union.groupBy("block").agg(F.bitmap_or_agg("members").alias("members"))


def outside_sets(numbers: DataFrame, sets: DataFrame) -> DataFrame:
    """Distinct ``seq`` values that ``sets`` do not hold."""
    position = F.bitmap_bit_position("seq")
    byte = F.conv(F.hex(F.substring("members", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.pmod(position, F.lit(8)).cast("int")
    held = F.call_function("shiftright", byte, bit).bitwiseAND(F.lit(1)) == 1
    distinct = numbers.select("seq", F.bitmap_bucket_number("seq").alias("block")).distinct()
    return distinct.join(sets, "block", "left").where(F.col("members").isNull() | ~held).select("seq")


def new_requests(captures: DataFrame, seen_requests: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Requests extracted from the captures, kept on site and not seen before (``drop_seen`` rows)."""
    return L.drop_seen(L.filter_onsite(L.request_rows(captures, profile), profile=profile), seen_requests)


def best_requests(candidates: DataFrame) -> DataFrame:
    """One request per canonical URL: highest priority, then least depth (NULL last), then smallest URL."""
    best = candidates.groupBy("canonical_url").agg(
        F.min(
            F.struct(
                (-F.col("priority")).alias("neg_priority"),
                F.col("depth").isNull().alias("depth_null"),
                "depth",
                "url",
                "kind",
                "priority",
                "dont_filter",
                "referer",
                "enqueued_at",
            )
        ).alias("m")
    )
    return best.select(
        "canonical_url", "m.url", "m.kind", "m.priority", "m.depth", "m.referer", "m.dont_filter", "m.enqueued_at"
    )


def empty_like(df: DataFrame) -> DataFrame:
    return df.limit(0)


def advance_frontier(
    frontier: DataFrame,
    seen_requests: DataFrame,
    captures: DataFrame,
    flush: bool = False,
    profile: SiteProfile = BOOK_SITE,
    found: DataFrame | None = None,
    finished: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Remove finished requests, add newly found ones and grow the seen set.

    Returns (next frontier, next seen set).  The frontier has one row per
    unfinished canonical URL: the candidate with the highest priority, then
    least depth (NULL last), then smallest URL; ``seen_after`` tells whether
    the identity is in the grown seen set.  With ``flush`` the stored
    frontier and seen set are treated as empty.  ``found`` may pass in the
    already computed ``new_requests`` so both outputs share one extraction, and
    ``finished`` the canonical URLs that all captures so far have finished.
    """
    stored = empty_like(frontier) if flush else frontier
    seen = empty_like(seen_requests) if flush else seen_requests
    if found is None:
        found = new_requests(captures, seen, profile)
    stored_rows = with_canonical(stored).select(*REQUEST_COLUMNS)
    found_rows = found.select(
        "canonical_url", "url", "kind", "priority", F.lit(None).cast("int").alias("depth"), "referer", "dont_filter",
        F.localtimestamp().alias("enqueued_at"),
    )
    # Reduced to one row per URL first, so a hot URL meets the finished ones once.
    best = best_requests(stored_rows.unionByName(found_rows)).join(
        finished if finished is not None else finished_identities(captures, profile), "canonical_url", "left_anti"
    )
    new_seen = found.filter("new_seen").select("canonical_url", "url", "kind")
    seen_ids = L.seen_identities(seen).unionByName(new_seen.select("canonical_url")).distinct()
    next_frontier = best.join(seen_ids.withColumn("seen_after", F.lit(True)), "canonical_url", "left").select(
        *REQUEST_COLUMNS, F.coalesce(F.col("seen_after"), F.lit(False)).alias("seen_after")
    )
    next_seen = seen.select("url", "kind", "seen_at").unionByName(
        new_seen.select("url", "kind", F.localtimestamp().alias("seen_at"))
    )
    return next_frontier, next_seen


# DuckDB SQL stating the same result over the raw table (used as a test oracle).
NEXT_BATCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY priority DESC, depth, url, enqueued_at, referer NULLS FIRST, dont_filter) AS INTEGER)
         AS rank, url, kind, priority, depth, referer, dont_filter, enqueued_at
FROM (SELECT DISTINCT * FROM frontier) ORDER BY rank LIMIT 100
"""
