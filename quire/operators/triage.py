"""Response triage: decode bodies, flag bad pages and route every capture.

Every capture gets exactly one outcome: ``parse``, ``retry`` or ``fail``.
The signals routing needs (byte length, challenge markers, login redirect)
are computed per row straight from the scan, and only then are redelivered
copies (rows equal in ``seq``) collapsed, so the shuffle that removes them
carries a few narrow columns instead of page bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.skew import number_within_key
from quire.profile import BOOK_SITE, SiteProfile

CAPTURE_COLUMNS = [
    "seq",
    "url",
    "final_url",
    "status",
    "fetched_at",
    "node",
    "error_kind",
    "error_message",
    "kind",
    "dont_filter",
]


def contains_any_bytes(body: Column, markers: tuple[str, ...]) -> Column:
    """True when the raw body holds any marker as an exact UTF-8 byte sequence; NULL body is false."""
    cond = F.lit(False)
    for m in markers:
        cond = cond | F.coalesce(F.contains(body, F.lit(m.encode("utf-8"))), F.lit(False))
    return cond


def contains_any_text(text: Column, markers: tuple[str, ...]) -> Column:
    """Plain, case-sensitive substring test; NULL text is false."""
    cond = F.lit(False)
    for m in markers:
        cond = cond | F.coalesce(text.contains(m), F.lit(False))
    return cond


def decode_captures(captures: DataFrame) -> DataFrame:
    """Add ``html`` (body as UTF-8, NULL when absent or undecodable), ``bad_encoding`` and ``body_bytes``."""
    body = F.col("body")
    valid = F.is_valid_utf8(body.cast("string"))
    return captures.select(
        *captures.columns,
        F.when(body.isNotNull() & valid, body.cast("string")).alias("html"),
        (body.isNotNull() & ~valid).alias("bad_encoding"),
        F.octet_length(body).alias("body_bytes"),
    )


def effective_status(status: Column, error_kind: Column) -> Column:
    """The browser path reports no status; a NULL status without a transport error means 200."""
    return F.when(error_kind.isNull(), F.coalesce(status, F.lit(200)))


def outcome(
    kind: Column,
    dont_filter: Column,
    status: Column,
    error_kind: Column,
    login_redirect: Column,
    body_bytes: Column,
    challenge: Column,
    profile: SiteProfile = BOOK_SITE,
    strict: bool = False,
) -> Column:
    """Routing rule; first match wins.

    1. transport error: fail.  2. login redirect: retry.
    3. status neither 2xx nor allowed for the request type: fail.
    4. index with 403 or a challenge marker, or detail that is short: retry
       (strict: a challenge marker on any kind also retries).
    5. strict only: any remaining non-2xx status fails.
    6. parse.
    """
    eff = effective_status(status, error_kind)
    ok2xx = eff.between(200, 299)
    allowed = (
        F.when(kind == "index", eff.isin(*profile.allowed_index))
        .when((kind == "list") & dont_filter, eff.isin(*profile.allowed_first_list))
        .when(kind == "list", eff.isin(*profile.allowed_next_list))
        .when(kind == "detail", eff.isin(*profile.allowed_detail))
        .otherwise(F.lit(False))
    )
    short = F.coalesce(body_bytes, F.lit(0)) < profile.min_body_bytes
    if strict:
        rejected = challenge | ((kind == "index") & (eff == 403)) | ((kind == "detail") & short)
    else:
        rejected = ((kind == "index") & ((eff == 403) | challenge)) | ((kind == "detail") & short)
    rule = (
        F.when(error_kind.isNotNull(), F.lit("fail"))
        .when(login_redirect, F.lit("retry"))
        .when(~ok2xx & ~allowed, F.lit("fail"))
        .when(rejected, F.lit("retry"))
    )
    if strict:
        rule = rule.when(~ok2xx, F.lit("fail"))
    return rule.otherwise(F.lit("parse"))


def signal_columns(profile: SiteProfile = BOOK_SITE) -> list[Column]:
    body = F.col("body")
    return [
        F.octet_length(body).alias("body_bytes"),
        contains_any_bytes(body, profile.challenge_markers).alias("challenge"),
        contains_any_text(F.col("final_url"), profile.login_markers).alias("login_redirect"),
        (body.isNotNull() & ~F.is_valid_utf8(body.cast("string"))).alias("bad_encoding"),
    ]


def routed_rows(captures: DataFrame, profile: SiteProfile = BOOK_SITE, strict: bool = False) -> DataFrame:
    """Every scanned row (copies not yet removed) with its signals, ``outcome`` and decoded ``html``.

    Used where pages are parsed: the parse runs on each row where it lies
    and copies are removed afterwards, on the small parsed result.
    """
    body = F.col("body")
    valid = F.is_valid_utf8(body.cast("string"))
    rows = captures.select(
        *CAPTURE_COLUMNS,
        *signal_columns(profile),
        "body",
        F.when(body.isNotNull() & valid, body.cast("string")).alias("html"),
    )
    return with_outcome(rows, profile, strict)


def capture_signals(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Narrow per-capture facts (no body), one row per distinct ``seq``."""
    return captures.select(*CAPTURE_COLUMNS, *signal_columns(profile)).distinct()


def with_outcome(signals: DataFrame, profile: SiteProfile = BOOK_SITE, strict: bool = False, name: str = "outcome"):
    c = F.col
    return signals.withColumn(
        name,
        outcome(
            c("kind"), c("dont_filter"), c("status"), c("error_kind"), c("login_redirect"),
            c("body_bytes"), c("challenge"), profile, strict,
        ),
    )


def routed_captures(captures: DataFrame, profile: SiteProfile = BOOK_SITE, strict: bool = False) -> DataFrame:
    """Signals plus ``outcome`` for every distinct capture."""
    return with_outcome(capture_signals(captures, profile), profile, strict)


def route_responses(captures: DataFrame, profile: SiteProfile = BOOK_SITE, strict: bool = False) -> DataFrame:
    """seq, url, kind, outcome for every distinct capture."""
    return routed_captures(captures, profile, strict).select("seq", "url", "kind", "outcome")


def flag_short_pages(captures: DataFrame, min_bytes: int | None = None, profile: SiteProfile = BOOK_SITE):
    """Pages without a transport error whose body is empty or under ``min_bytes``, with the crawler's action."""
    limit = profile.min_body_bytes if min_bytes is None else min_bytes
    rows = captures.filter(F.col("error_kind").isNull()).select(
        "seq", "kind", F.coalesce(F.octet_length("body"), F.lit(0)).alias("body_bytes")
    ).distinct()
    short = F.col("body_bytes") < limit
    action = (
        F.when((F.col("kind") == "detail") & short, F.lit("retry"))
        .when((F.col("kind") == "index") & short, F.lit("warn"))
        .otherwise(F.lit("none"))
    )
    return rows.select("seq", "kind", F.col("body_bytes").cast("int"), short.alias("is_short"), action.alias("action"))


def flag_challenge_pages(captures: DataFrame, markers: tuple[str, ...] | None = None, profile: SiteProfile = BOOK_SITE):
    """Index pages whose body holds a captcha or human-check marker."""
    marks = profile.challenge_markers if markers is None else tuple(markers)
    return (
        captures.filter(F.col("kind") == "index")
        .select("seq", "url", contains_any_bytes(F.col("body"), marks).alias("challenge"))
        .distinct()
    )


def flag_login_redirects(captures: DataFrame, markers: tuple[str, ...] | None = None, profile: SiteProfile = BOOK_SITE):
    """Captures whose final URL landed on a login or security page."""
    marks = profile.login_markers if markers is None else tuple(markers)
    return captures.select(
        "seq", "url", "final_url", contains_any_text(F.col("final_url"), marks).alias("login_redirect")
    ).distinct()


def retry_budget(captures: DataFrame, max_retries: int = 3, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Number each URL's rejected fetches by (fetched_at, seq); the first ``max_retries`` earn a retry.

    The tag index is refetched constantly, so one URL can hold a large share
    of the rejections; numbering is split over range partitions.
    """
    rejected = routed_captures(captures, profile).filter(F.col("outcome") == "retry").select("seq", "url", "fetched_at")
    numbered = number_within_key(rejected, "url", ["fetched_at", "seq"], "attempt")
    return numbered.select(
        "seq",
        "url",
        "attempt",
        F.when(F.col("attempt") <= max_retries, F.lit("retry")).otherwise(F.lit("drop")).alias("decision"),
    )


def fallback_book_id(url: Column, prefix: str, profile: SiteProfile = BOOK_SITE) -> Column:
    """Digits of a detail URL, else ``prefix`` + MD5 of the URL: stable for the same URL."""
    digits = F.regexp_extract(url, profile.detail_url_pattern, 1)
    return F.when(digits != "", digits).otherwise(F.concat(F.lit(prefix), F.md5(F.encode(url, "UTF-8"))))


def crawl_time_of(fetched_at: Column) -> Column:
    """The capture time as text, to the second; no session time zone has a part in it."""
    return F.substring(fetched_at.cast("timestamp_ntz").cast("string"), 1, 19)


def fetch_error_records(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """A failure record for every failed request, of any page kind."""
    return fetch_errors_of(routed_captures(captures, profile), profile)


def fetch_errors_of(routed: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Failure records from already routed captures (``routed_captures`` rows)."""
    failed = routed.filter(F.col("outcome") == "fail")
    error_info = (
        F.when(F.col("error_kind") == "dns", F.lit(profile.dns_error_text))
        .when(F.col("error_kind") == "timeout", F.lit(profile.timeout_error_text))
        .when(F.col("error_kind").isNotNull(), F.col("error_message"))
        .otherwise(F.concat(F.lit("HTTP "), F.col("status").cast("string")))
    )
    return failed.select(
        "seq",
        fallback_book_id(F.col("url"), "failed_", profile).alias("book_id"),
        "url",
        F.lit(profile.fetch_error_title).alias("title"),
        error_info.alias("error_info"),
        crawl_time_of(F.col("fetched_at")).alias("crawl_time"),
        F.lit("fetch_error").alias("record_kind"),
    )


def parse_error_records(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """A parse-error record for each accepted detail page whose body is not valid UTF-8."""
    return parse_errors_of(routed_captures(captures, profile), profile)


def parse_errors_of(routed: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Parse-error records from already routed captures (``routed_captures`` rows)."""
    bad = routed.filter(
        (F.col("kind") == "detail") & (F.col("outcome") == "parse") & F.col("bad_encoding")
    )
    return bad.select(
        "seq",
        fallback_book_id(F.col("url"), "error_", profile).alias("book_id"),
        "url",
        F.lit(profile.parse_error_title).alias("title"),
        F.concat(F.lit("body is not valid UTF-8 ("), F.col("body_bytes").cast("string"), F.lit(" bytes)")).alias(
            "error_info"
        ),
        crawl_time_of(F.col("fetched_at")).alias("crawl_time"),
        F.lit("parse_error").alias("record_kind"),
    )


def success_flag(status: Column, error_kind: Column) -> Column:
    return error_kind.isNull() & (F.coalesce(status, F.lit(200)) == 200)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half up to one decimal, computed in decimal arithmetic."""
    return F.round(part.cast("decimal(20,0)") * F.lit(100) / whole.cast("decimal(20,0)"), 1).cast("double")


def fetch_success_rate(captures: DataFrame, by: str = "node") -> DataFrame:
    """Attempts, successes (status 200, no transport error) and success percentage per ``by`` value."""
    rows = captures.select("seq", by, success_flag(F.col("status"), F.col("error_kind")).alias("ok")).distinct()
    agg = rows.groupBy(by).agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("ok")).alias("successes"))
    return agg.select(by, "attempts", "successes", percent(F.col("successes"), F.col("attempts")).alias("pct"))


def capture_outcome_daily(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Captures and bytes per calendar day of fetched_at, page kind and routing outcome."""
    routed = routed_captures(captures, profile)
    return routed.groupBy(F.to_date("fetched_at").alias("day"), "kind", "outcome").agg(
        F.count(F.lit(1)).alias("captures"),
        F.coalesce(F.sum(F.coalesce(F.col("body_bytes"), F.lit(0)).cast("long")), F.lit(0)).cast("long").alias("bytes"),
    )


# DuckDB SQL stating the same results over the raw tables (used as test oracles).
FLAG_LOGIN_REDIRECTS_SQL = """
SELECT DISTINCT seq, url, final_url,
       coalesce(contains(final_url, 'login') OR contains(final_url, 'accounts.example.com'), false) AS login_redirect
FROM captures
"""

FLAG_SHORT_PAGES_SQL = """
SELECT seq, kind, body_bytes, body_bytes < 1000 AS is_short,
       CASE WHEN kind = 'detail' AND body_bytes < 1000 THEN 'retry'
            WHEN kind = 'index' AND body_bytes < 1000 THEN 'warn' ELSE 'none' END AS action
FROM (SELECT DISTINCT seq, kind, CAST(coalesce(octet_length(body), 0) AS INTEGER) AS body_bytes
      FROM captures WHERE error_kind IS NULL)
"""

FETCH_SUCCESS_RATE_SQL = """
SELECT node, count(*) AS attempts, count(*) FILTER (WHERE ok) AS successes,
       CAST(round(CAST(count(*) FILTER (WHERE ok) AS DECIMAL(20, 0)) * 100 / count(*), 1) AS DOUBLE) AS pct
FROM (SELECT DISTINCT seq, node, error_kind IS NULL AND coalesce(status, 200) = 200 AS ok FROM captures)
GROUP BY node
"""
