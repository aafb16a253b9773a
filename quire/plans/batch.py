"""Batch jobs: each reads the crawler's tables from a folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds one
Parquet file per table (``captures.parquet``, ``books.parquet``, ...).
Jobs that persist something (snapshots, archives, quarantined rows) write
under the cluster's shared checkpoint folder, each run into a new folder,
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators import catalog, crawl as crawl_ops, extract, frontier as fr, history, links, merge, similar, triage, typed
from quire.sources import buckets, snapshots, tables
from quire.sources.schemas import BOOK_COLUMNS, BOOKS, CAPTURES, FRONTIER
from quire.functions.urls import with_canonical
from quire.sources.workspace import new_run_dir, write_table
from quire.streaming.jobs import capture_writes

# ---------------------------------------------------------------- scans


def scan_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalogue with the declared 24-field schema, copied as stored."""
    return tables.books(spark, tables_dir).select(*BOOK_COLUMNS)


def scan_captures(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Captures with their declared schema, one row per seq, bodies decoded as UTF-8.

    Rows whose body does not decode are also written, raw, to a quarantine
    folder so they can be inspected or re-decoded later.
    """
    raw = tables.captures(spark, tables_dir)
    decoded = triage.decode_captures(raw)
    target = quarantine_dir or new_run_dir(spark, "capture_quarantine")
    decoded.filter("bad_encoding").select(*CAPTURES.fieldNames()).dropDuplicates(["seq"]).write.mode("errorifexists").parquet(target)
    return decoded.select(
        "seq", "url", "final_url", "status", "html", "body_bytes", "bad_encoding", "fetched_at", "node",
        "error_kind", "error_message", "kind", "dont_filter",
    ).dropDuplicates(["seq"])


def archive_pages(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Keep every raw index and list page with a body, in a folder partitioned by kind.

    Re-running into the same folder adds only seqs not archived yet.
    """
    target = archive_dir or new_run_dir(spark, "page_archive")
    pages = (
        tables.captures(spark, tables_dir)
        .filter(F.col("kind").isin("index", "list") & F.col("body").isNotNull())
        .select("seq", "url", "kind", "status", "fetched_at", "body")
        .dropDuplicates(["seq"])
    )
    reader = spark.read.schema(pages.schema)
    archived = snapshots.complete_snapshots(spark, target)
    if archived:
        pages = pages.join(reader.parquet(*archived).select("seq"), "seq", "left_anti")
    path = snapshots.new_snapshot_path(target, "batch")
    pages.write.partitionBy("kind").parquet(path)
    return reader.parquet(*archived, path).select("seq", "url", "kind", "status", "fetched_at", "body")


# ---------------------------------------------------------------- triage


def route_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide for every capture whether it is parsed, retried or failed.

    The rules look at the transport error, a login redirect, the status, the
    page kind, the body size and challenge markers.
    """
    return triage.route_responses(tables.captures(spark, tables_dir))


def route_responses_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stricter routing: challenge and error-status pages of every kind are rejected.

    So such pages never overwrite good records.
    """
    return triage.route_responses(tables.captures(spark, tables_dir), strict=True)


def flag_short_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose body is empty or under 1,000 bytes, with the action the crawler takes for each page kind."""
    return triage.flag_short_pages(tables.captures(spark, tables_dir))


def flag_challenge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index pages that are captcha or human-check challenges instead of content."""
    return triage.flag_challenge_pages(tables.captures(spark, tables_dir))


def flag_login_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures whose final URL landed on a login or security page; they are refetched."""
    return triage.flag_login_redirects(tables.captures(spark, tables_dir))


def retry_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL's rejected fetches in time order; the first three earn a retry, later ones are dropped."""
    return triage.retry_budget(tables.captures(spark, tables_dir))


def fetch_error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A failure record for every failed request of any page kind, ready to merge into the catalogue."""
    return triage.fetch_error_records(tables.captures(spark, tables_dir))


def parse_error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A parse-error record for each accepted detail page whose body cannot be read as UTF-8."""
    return triage.parse_error_records(tables.captures(spark, tables_dir))


def fetch_success_rate(spark: SparkSession, tables_dir: str, by: str = "node") -> DataFrame:
    """Fetch attempts, successes and success percentage per worker node (or another capture column)."""
    return triage.fetch_success_rate(tables.captures(spark, tables_dir), by)


def block_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the site blocked each worker, the fetches lost and when it got through again."""
    return history.block_periods(tables.captures(spark, tables_dir))


def capture_outcome_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily crawl health: captures and bytes per day, page kind and routing outcome."""
    return triage.capture_outcome_daily(tables.captures(spark, tables_dir))


# ---------------------------------------------------------------- extraction


def extract_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue record per accepted detail page, every field with its default when missing."""
    return extract.extract_books(tables.captures(spark, tables_dir))


def extract_book_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book id and URL of each detail page, with a stable fallback id when the URL carries none."""
    return extract.extract_book_ids(tables.captures(spark, tables_dir))


def extract_title_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and cover image URL of each detail page."""
    return extract.extract_title_cover(tables.captures(spark, tables_dir))


def extract_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating score (kept as text) and number of raters of each detail page."""
    return extract.extract_ratings(tables.captures(spark, tables_dir))


def extract_info_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven labelled free-text fields of each detail page's information block."""
    return extract.extract_info_fields(tables.captures(spark, tables_dir))


def extract_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher of each detail page, tags removed."""
    return extract.extract_publisher(tables.captures(spark, tables_dir))


def extract_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors and translators of each detail page, spaces removed, joined by ' / '."""
    return extract.extract_people(tables.captures(spark, tables_dir))


def extract_people_same_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors and translators taken from their own line only, so later publisher or series links never count."""
    return extract.extract_people(tables.captures(spark, tables_dir), same_line=True)


def extract_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series name of each detail page when the page links or wraps it."""
    return extract.extract_series(tables.captures(spark, tables_dir))


def extract_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag list of each detail page, read from its criteria script value."""
    return extract.extract_tags(tables.captures(spark, tables_dir))


def extract_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of short comments and reviews shown on each detail page."""
    return extract.extract_engagement(tables.captures(spark, tables_dir))


def extract_ebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-book price and link of each detail page, each present only when found."""
    return extract.extract_ebook(tables.captures(spark, tables_dir))


def recover_misencoded_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of detail pages that are not UTF-8, read in the encoding that fits."""
    return extract.recover_misencoded_pages(tables.captures(spark, tables_dir))


def field_fill_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of detail pages on which each record field was found, to notice layout changes early."""
    return typed.field_fill_daily(extract.extract_books(tables.captures(spark, tables_dir)))


def near_duplicate_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of book ids whose latest detail pages are nearly the same (editions, mirrors)."""
    return similar.near_duplicate_detail_pages(tables.captures(spark, tables_dir))


# ---------------------------------------------------------------- links


def edition_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books of the editions harvest whose pages are nearly the same: editions and mirrored records of one work."""
    return similar.near_duplicate_detail_pages(tables.read_table(spark, tables_dir, "edition_captures"))


def extract_tag_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag-list links of parsed index pages; each becomes a list request exempt from dedupe."""
    return links.extract_tag_links(tables.captures(spark, tables_dir))


def extract_book_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book links of parsed list pages; each becomes a deduplicated detail request of higher priority."""
    return links.extract_book_links(tables.captures(spark, tables_dir))


def extract_next_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-page link of each parsed list page that listed at least one book."""
    return links.extract_next_page(tables.captures(spark, tables_dir))


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every parsed page, made absolute against the page URL or its base element."""
    return links.resolve_links(tables.captures(spark, tables_dir))


def filter_onsite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted requests kept when they point at the site or a subdomain; dedupe-exempt requests always pass."""
    found = links.extracted_requests(tables.captures(spark, tables_dir))
    return links.filter_onsite(found).select("src_seq", "pos", "url", "kind", "priority", "dont_filter")


def drop_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted requests minus those already issued or repeated in the batch; exempt requests pass unrecorded."""
    found = links.filter_onsite(links.extracted_requests(tables.captures(spark, tables_dir)))
    kept = links.drop_seen(found, tables.seen_requests(spark, tables_dir))
    return kept.select("canonical_url", "url", "kind", "priority", "dont_filter", "src_seq", "pos", "new_seen")


def claim_requests(spark: SparkSession, tables_dir: str, seen_dir: str | None = None) -> DataFrame:
    """Extracted requests that no earlier run has handed out, recorded as seen before they are returned.

    The seen set in ``seen_dir`` lies in buckets of the canonical URL and starts from
    the stored one, so a run moves only the requests it found.  Exempt requests
    pass unrecorded.
    """
    target = seen_dir or new_run_dir(spark, "claimed")
    saved, path = snapshots.latest_snapshot(spark, target), snapshots.new_snapshot_path(target)
    key = "request_key"
    found = links.first_requests(links.filter_onsite(links.request_rows(tables.captures(spark, tables_dir))))
    if saved is None:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        known = links.seen_identities(tables.seen_requests(spark, tables_dir)).withColumnRenamed("canonical_url", key)
        no_request = F.lit(None).cast(T.StructType([f for f in found.schema if f.name != key])).alias("request")
        seen = buckets.write_buckets(buckets.to_buckets(known.select(key, no_request), key, n), f"{path}/start", key, n)
    else:
        n, seen = buckets.bucket_count(spark, f"{saved}/seen"), buckets.read_buckets(spark, f"{saved}/seen")
    grown = buckets.write_buckets(links.grown_seen(seen, buckets.to_buckets(found, key, n)), f"{path}/seen", key, n)
    snapshots.mark_complete(spark, path)
    columns = ["canonical_url", "url", "kind", "priority", "dont_filter", "src_seq", "pos"]
    return grown.where("request IS NOT NULL").select("request.*").select(*columns, (~F.col("dont_filter")).alias("new_seen"))


def link_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links found per parsed index or list page, with size and status, to spot layout changes."""
    return links.link_yield(tables.captures(spark, tables_dir))


def fingerprint_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical form and fingerprint of every request URL, so spellings of one request compare equal."""
    return links.fingerprint_requests(
        tables.frontier(spark, tables_dir), tables.seen_requests(spark, tables_dir), tables.captures(spark, tables_dir)
    )


# ---------------------------------------------------------------- frontier


def seed_crawl_queue(spark: SparkSession, tables_dir: str, queue_dir: str | None = None) -> DataFrame:
    """Replace the stored start requests with one index request per start URL.

    Each run publishes a new snapshot of the start requests; readers take
    the newest complete one, so the result replaces, never appends.
    """
    target = queue_dir or new_run_dir(spark, "start_requests")
    path = snapshots.write_snapshot(fr.seed_crawl_queue(tables.start_urls(spark, tables_dir)), target)
    return spark.read.parquet(path)


def frontier_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests waiting in the saved frontier per page kind: all rows and distinct requests."""
    return fr.frontier_size(tables.frontier(spark, tables_dir))


def next_batch(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The next ``n`` requests to fetch: highest priority first (detail before list), then shallowest."""
    return fr.next_batch(tables.frontier(spark, tables_dir), n)


def pace_by_host(spark: SparkSession, tables_dir: str, n: int = 100, delay_s: int = 5) -> DataFrame:
    """The next ``n`` requests spread over time so each host gets one per ``delay_s`` seconds."""
    return fr.pace_by_host(tables.frontier(spark, tables_dir), n, delay_s)


def compact_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seen set reduced to one entry per request identity, with when it was first seen."""
    return fr.compact_seen(tables.seen_requests(spark, tables_dir))


def pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved frontier requests no capture answers yet, for an external fetcher."""
    return fr.pending_requests(tables.frontier(spark, tables_dir), tables.captures(spark, tables_dir))


def match_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frontier request with its latest capture; requests with none stay pending."""
    return fr.match_captures(tables.frontier(spark, tables_dir), tables.captures(spark, tables_dir))


def load_frontier_state(
    spark: SparkSession, state_dir: str, tables_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The newest saved frontier, seen set, followed captures (as number sets) and finished URLs.

    When nothing was saved yet: the tables' own frontier and seen set, nothing followed or finished.
    """
    saved = snapshots.latest_snapshot(spark, state_dir)
    if saved is None:
        nothing = (spark.createDataFrame([], schema) for schema in ("block long, members binary", "canonical_url string"))
        return tables.frontier(spark, tables_dir), tables.seen_requests(spark, tables_dir), *nothing
    frontier, *others = (spark.read.parquet(f"{saved}/{name}") for name in ("frontier", "seen", "followed", "finished"))
    return frontier.select(*FRONTIER.fieldNames()), *others


def advance_frontier(spark: SparkSession, tables_dir: str, state_dir: str | None = None, flush: bool = False) -> DataFrame:
    """Remove finished requests, add new ones, grow the seen set, and save both for a restart."""
    target = state_dir or new_run_dir(spark, "frontier_state")
    return _advance(spark, tables_dir, target, flush).select(
        "canonical_url", "url", "kind", "priority", "dont_filter", "seen_after"
    )


def _advance(spark: SparkSession, tables_dir: str, target: str, flush: bool) -> DataFrame:
    """One frontier step from the saved state (or the tables), saved back; returns the new frontier.

    Only captures that no earlier step has followed are read: for links, and
    for the requests they finish.
    """
    stored_f, stored_s, followed, finished = load_frontier_state(spark, target, tables_dir)
    fresh = fresh_captures(tables.captures(spark, tables_dir), followed.limit(0) if flush else followed)
    seen = stored_s.limit(0) if flush else stored_s
    found = write_table(fr.new_requests(fresh, seen), snapshots.new_snapshot_path(target + "/found", "run"))
    done = fr.finished_identities(fresh) if flush else fr.finished_identities(fresh).unionByName(finished).distinct()
    done = write_table(done, snapshots.new_snapshot_path(target + "/done", "run"))
    nxt, next_seen = fr.advance_frontier(stored_f, stored_s, fresh, flush, found=found, finished=done)
    sets = fr.joined_sets(followed, fr.number_sets(fresh.select("seq")))
    path = snapshots.write_together(spark, target, frontier=nxt, seen=next_seen, followed=sets, finished=done)
    return spark.read.parquet(path + "/frontier")


def fresh_captures(captures: DataFrame, followed: DataFrame) -> DataFrame:
    """Captures whose numbers are not in the sets of ``followed``; files that hold none of them are skipped."""
    fresh = write_table(fr.outside_sets(captures, followed), new_run_dir(captures.sparkSession, "fresh"))
    first, last = fresh.agg(F.min("seq"), F.max("seq")).first()
    return captures.where(F.col("seq").between(first, last)).join(fresh, "seq", "left_semi")


def resume_crawl(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    """Restart a stopped crawl from its saved frontier and seen set, load the records of new captures and save all three.

    The catalogue is published under ``catalogue_dir`` (by default beside
    the state's folder) and goes on from the newest one there, or from the stored
    one.  Returns the next frontier: the requests still waiting, each with the
    capture that will answer it if one exists, for an external fetcher.
    """
    target = state_dir or new_run_dir(spark, "frontier_state")
    records = catalogue_dir or f"{target}-catalogue"
    captures = tables.captures(spark, tables_dir)
    followed = load_frontier_state(spark, target, tables_dir)[2]
    books = snapshots.read_latest(spark, records, BOOKS)
    books = tables.books(spark, tables_dir) if books is None else books
    # Records first: a run that stops in between merges the same captures again, which changes nothing.
    publish_catalogue(spark, merge.load_book_writes(books, capture_writes(fresh_captures(captures, followed))), records)
    saved_f = _advance(spark, tables_dir, target, False)
    return saved_f.join(fr.latest_captures(captures), "canonical_url", "left").select(
        "canonical_url", "url", "kind", "priority", "depth", "dont_filter", "seen_after",
        F.col("seq").alias("latest_seq"), F.col("seq").isNull().alias("pending"),
    )


# ---------------------------------------------------------------- crawl


def crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow start URL, tag index, list, next and detail pages over the captures until nothing new appears."""
    return crawl_ops.crawl(tables.start_urls(spark, tables_dir), tables.captures(spark, tables_dir))


def pagination_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag's first list page: how many chained pages the crawl reached and how many books they link."""
    return crawl_ops.pagination_depth(tables.start_urls(spark, tables_dir), tables.captures(spark, tables_dir))


def crawl_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books the crawl reached against the catalogue: both, reached but missing, stored but not reached."""
    return crawl_ops.crawl_coverage(
        tables.start_urls(spark, tables_dir), tables.captures(spark, tables_dir), tables.books(spark, tables_dir)
    )


def crawl_writes(visits: DataFrame, captures: DataFrame, routed: DataFrame | None = None) -> DataFrame:
    """Write log of one crawl: records of parsed detail pages and failure records of visited pages.

    ``routed`` may pass in ``routed_captures`` rows already computed, so the
    failure records need no further pass over the page bodies.
    """
    routed = routed if routed is not None else triage.routed_captures(captures)
    parsed = visits.filter((F.col("kind") == "detail") & (F.col("outcome") == "parse")).select("seq")
    failed = visits.filter(F.col("outcome") == "fail").select("seq")
    ok = extract.extract_books(captures.join(parsed, "seq", "left_semi"))
    bad = triage.parse_errors_of(routed).join(parsed, "seq", "left_semi")
    errors = triage.fetch_errors_of(routed).join(failed, "seq", "left_semi")
    return ok.unionByName(bad, allowMissingColumns=True).unionByName(errors, allowMissingColumns=True)


def crawl_and_load(
    spark: SparkSession,
    tables_dir: str,
    catalogue_dir: str | None = None,
    state_dir: str | None = None,
    max_retries: int = 3,
) -> DataFrame:
    """Whole worker job: crawl from the start URLs, extract records and failures, merge them into the catalogue.

    The new catalogue is published as a snapshot, clustered by book_id.
    The requests the crawl could not finish (no capture yet, or to retry)
    join the stored frontier; finished ones and those rejected more than
    ``max_retries`` times leave it, and every visited request joins the seen
    set.  Both are saved for the next run, one row per request, so a run that
    finds nothing new changes neither.
    """
    caps = tables.captures(spark, tables_dir)
    work = new_run_dir(spark, "crawl")
    # One pass over the bodies gives every capture's routing signals; the
    # crawl's answers and the failure records are derived from that table.
    signals = write_table(triage.capture_signals(caps), f"{work}/signals")
    visits = crawl_ops.crawl_visits(tables.start_urls(spark, tables_dir), caps, work_dir=work, signals=signals)
    merged = merge.load_book_writes(tables.books(spark, tables_dir), crawl_writes(visits, caps, triage.with_outcome(signals)))
    catalogue = publish_catalogue(spark, merged, catalogue_dir or new_run_dir(spark, "catalogue"))

    state = state_dir or new_run_dir(spark, "frontier_state")
    stored_f, stored_s, followed, finished = load_frontier_state(spark, state, tables_dir)
    now = F.localtimestamp()
    waiting = visits.filter(F.col("outcome").isin("pending", "retry")).select(
        "canonical_url", F.col("canonical_url").alias("url"), "kind",
        F.when(F.col("kind") == "detail", 1).otherwise(0).cast("int").alias("priority"),
        "depth", F.lit(None).cast("string").alias("referer"), "dont_filter", now.alias("enqueued_at"),
    )
    rejected = with_canonical(triage.with_outcome(signals).filter(F.col("outcome") == "retry").select("url"))
    given_up = rejected.groupBy("canonical_url").count().filter(F.col("count") > max_retries)
    over = visits.filter(F.col("outcome").isin("parse", "fail")).select("canonical_url")
    over = over.unionByName(given_up.select("canonical_url"))
    known = fr.best_requests(with_canonical(stored_f).select(*fr.REQUEST_COLUMNS).unionByName(waiting))
    new_seen = visits.join(links.seen_identities(stored_s), "canonical_url", "left_anti").select(
        F.col("canonical_url").alias("url"), "kind", now.alias("seen_at")
    )
    snapshots.write_together(
        spark,
        state,
        frontier=known.join(over, "canonical_url", "left_anti"),
        seen=stored_s.select("url", "kind", "seen_at").unionByName(new_seen),
        followed=fr.joined_sets(followed, fr.number_sets(visits.select("seq").dropna())),
        finished=finished.unionByName(visits.where("outcome IN ('parse', 'fail')").select("canonical_url")).distinct(),
    )
    return catalogue


# ---------------------------------------------------------------- merge


def stamp_crawl_time(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Every write with a crawl time; missing ones are filled with the run time."""
    stamped = merge.stamp_crawl_time(merge.distinct_writes(tables.book_writes(spark, tables_dir)), run_time)
    return stamped.select("seq", "book_id", "crawl_time", "stamped")


def apply_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write log after the user record stages (the shipped stage is the identity), copies counted once."""
    return merge.apply_stages(merge.distinct_writes(tables.book_writes(spark, tables_dir)))


def validate_book_writes(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None, catalogue_dir: str | None = None
) -> DataFrame:
    """Check the write log before merging: one row per write with the first failing check.

    Rows that fail a check are set aside in a quarantine folder; the rows
    that pass are merged into the catalogue, published as a new snapshot.
    """
    base = (quarantine_dir or new_run_dir(spark, "write_checks")).rstrip("/")
    checked = write_table(merge.validate_book_writes(tables.book_writes(spark, tables_dir)), base + "/checked")
    checked.filter(~F.col("valid")).drop("valid").write.mode("errorifexists").parquet(base + "/quarantine")
    valid = checked.filter("valid").drop("reason", "valid")
    merged = merge.load_book_writes(tables.books(spark, tables_dir), valid)
    publish_catalogue(spark, merged, catalogue_dir or new_run_dir(spark, "catalogue"))
    return checked.select("seq", "book_id", "valid", "reason")


def publish_catalogue(spark: SparkSession, books: DataFrame, catalogue_dir: str) -> DataFrame:
    """Refuse duplicate ids, then write a snapshot range-clustered and sorted by book_id; return it read back."""
    dupes = merge.duplicate_ids(books).select("book_id").limit(3).collect()
    if dupes:
        raise ValueError("duplicate book_id in catalogue: " + ", ".join(repr(r["book_id"]) for r in dupes))
    clustered = books.repartitionByRange("book_id").sortWithinPartitions("book_id")
    path = snapshots.write_snapshot(clustered, catalogue_dir)
    return spark.read.schema(BOOKS).parquet(path)


def write_books(spark: SparkSession, tables_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """Persist the catalogue as a clustered snapshot; returns rows written and distinct ids."""
    written = publish_catalogue(spark, tables.books(spark, tables_dir), catalogue_dir or new_run_dir(spark, "catalogue"))
    return written.agg(F.count(F.lit(1)).alias("rows_written"), F.count_distinct("book_id").alias("distinct_ids"))


def load_book_writes(
    spark: SparkSession, tables_dir: str, catalogue_dir: str | None = None, run_time=None, stages=None
) -> DataFrame:
    """Merge the write log, passed through the record ``stages``, into the catalogue and publish the new snapshot."""
    merged = merge.load_book_writes(
        tables.books(spark, tables_dir), tables.book_writes(spark, tables_dir), run_time, stages
    )
    return publish_catalogue(spark, merged, catalogue_dir or new_run_dir(spark, "catalogue"))


def load_new_writes(spark: SparkSession, tables_dir: str, state_dir: str | None = None, run_time=None) -> DataFrame:
    """Merge the writes that no earlier run has loaded into a catalogue kept in buckets; returns the catalogue.

    The state in ``state_dir`` holds, for every field, the time of the write it came
    from, so writes may arrive late and in any order.  It is dealt out by ``book_id``
    once, when it starts from the stored catalogue; afterwards a run moves new writes only.
    """
    target = state_dir or new_run_dir(spark, "catalogue_state")
    writes, saved = tables.book_writes(spark, tables_dir), snapshots.latest_snapshot(spark, target)
    path = snapshots.new_snapshot_path(target)
    if saved is None:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        start = merge.stored_fields(tables.books(spark, tables_dir))
        fields = buckets.write_buckets(buckets.to_buckets(start, "book_id", n), f"{path}/start", "book_id", n)
        loaded = fr.number_sets(writes.limit(0))
    else:
        n, fields = buckets.bucket_count(spark, f"{saved}/fields"), buckets.read_buckets(spark, f"{saved}/fields")
        loaded = spark.read.parquet(f"{saved}/loaded")
    fresh = write_table(fr.outside_sets(writes, loaded), f"{path}/fresh")
    latest = merge.latest_fields(merge.prepare_writes(writes.join(fresh, "seq", "left_semi"), run_time))
    grown = merge.grown_fields(fields, buckets.to_buckets(latest, "book_id", n))
    grown = buckets.write_buckets(grown, f"{path}/fields", "book_id", n)
    fr.joined_sets(loaded, fr.number_sets(fresh)).write.parquet(f"{path}/loaded")
    snapshots.mark_complete(spark, path)
    return merge.books_of(grown)


def repair_failed_records(
    spark: SparkSession, tables_dir: str, catalogue_dir: str | None = None, run_time=None
) -> DataFrame:
    """Give back good titles that failures overwrote, drop outdated error messages and publish the catalogue.

    Returns the repaired records.
    """
    writes = merge.prepare_writes(tables.book_writes(spark, tables_dir), run_time)
    repaired = write_table(merge.repaired_books(tables.books(spark, tables_dir), writes), new_run_dir(spark, "repair"))
    publish_catalogue(spark, repaired.select(*BOOK_COLUMNS), catalogue_dir or new_run_dir(spark, "catalogue"))
    restored = ~F.col("title").eqNullSafe(F.col("merged_title"))
    return repaired.where("repaired").select("book_id", "title", restored.alias("title_restored"), "removed_error")


def reunite_book_records(spark: SparkSession, tables_dir: str, catalogue_dir: str | None = None) -> DataFrame:
    """Merge records that a book has under fallback ids into its own and publish the catalogue without them.

    The catalogue is the stored one with the records of all captures.  Returns the merged records.
    """
    writes = capture_writes(tables.captures(spark, tables_dir))
    work = new_run_dir(spark, "reunite")
    books = write_table(merge.load_book_writes(tables.books(spark, tables_dir), writes), f"{work}/books")
    merged = write_table(merge.reunited_books(books), f"{work}/merged")
    replaced = merged.select(F.explode(F.array_append("aliases", F.col("book_id"))).alias("book_id"))
    others = books.join(replaced, "book_id", "left_anti").select(*BOOK_COLUMNS)
    publish_catalogue(spark, others.unionByName(merged.select(*BOOK_COLUMNS)), catalogue_dir or new_run_dir(spark, "catalogue"))
    return merged


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every written record, with the time from and to which the catalogue said so."""
    return history.record_history(tables.book_writes(spark, tables_dir))


def upsert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For one merge of the write log: operations, keys inserted, keys actually modified and keys left unchanged."""
    return merge.upsert_stats(tables.books(spark, tables_dir), tables.book_writes(spark, tables_dir))


def catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields of which existing records a merge of the write log changes."""
    return merge.catalogue_changes(tables.books(spark, tables_dir), tables.book_writes(spark, tables_dir))


# ---------------------------------------------------------------- catalogue


def count_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of catalogue records, error records included."""
    return catalog.count_books(tables.books(spark, tables_dir))


def top_rated(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` highest-rated records, scores compared as text as the store compares them."""
    return catalog.top_rated(tables.books(spark, tables_dir), n)


def top_rated_numeric(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` highest-rated records with scores compared as numbers."""
    return catalog.top_rated_numeric(tables.books(spark, tables_dir), n)


def most_recent(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most recently crawled records."""
    return catalog.most_recent(tables.books(spark, tables_dir), n)


def catalogue_stats(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The catalogue report: total, ``n`` highest-rated and ``n`` most recently crawled records."""
    return catalog.catalogue_stats(tables.books(spark, tables_dir), n)


# A sample search: titles containing the Latin word "sol" in any case.
SAMPLE_KEYWORD = "sol"


def search_books(spark: SparkSession, tables_dir: str, keyword: str = SAMPLE_KEYWORD) -> DataFrame:
    """Records whose title matches a keyword as a case-insensitive regular expression."""
    return catalog.search_books(tables.books(spark, tables_dir), keyword)


def search_books_indexed(
    spark: SparkSession, tables_dir: str, keyword: str = SAMPLE_KEYWORD, index_dir: str | None = None
) -> DataFrame:
    """``search_books`` through an index of title pieces, which is built on the first search with ``index_dir``."""
    books, target = tables.books(spark, tables_dir), index_dir or new_run_dir(spark, "title_index")
    built = snapshots.complete_snapshots(spark, target)
    if not built:
        pieces = catalog.title_index(books).repartitionByRange("piece", "book_id").sortWithinPartitions("piece")
        built = [snapshots.write_snapshot(pieces, target)]
    return catalog.search_with_index(books, spark.read.parquet(built[-1]), keyword)


def typed_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices, years, page counts, ISBNs and authors of the catalogue as typed columns."""
    return typed.typed_catalogue(tables.books(spark, tables_dir))


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per failure message, and how many lost their title to it, to judge what to recrawl."""
    return catalog.error_summary(tables.books(spark, tables_dir))


def books_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact records and occurrences per catalogue tag."""
    return catalog.books_per_tag(tables.books(spark, tables_dir))


def recrawl_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records to fetch again (failed, errored, unstamped or stale), most urgent first."""
    return catalog.recrawl_candidates(tables.books(spark, tables_dir))


def publisher_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, rated records, average numeric score and raters per publisher."""
    return catalog.publisher_stats(tables.books(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per whole-point score bin, and unrated records."""
    return catalog.rating_histogram(tables.books(spark, tables_dir))


def approx_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags holding at least 1% of all tag occurrences, with their counts, for a tag cloud."""
    return catalog.approx_top_tags(tables.books(spark, tables_dir))


def approx_raters_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9th percentiles of rater counts over rated records."""
    return catalog.approx_raters_quantiles(tables.books(spark, tables_dir))


def approx_body_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body size per page kind."""
    return catalog.approx_body_size_quantiles(tables.captures(spark, tables_dir))


def approx_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct requests captured per page kind, exact for small kinds."""
    return catalog.approx_distinct_requests(tables.captures(spark, tables_dir))
