"""What the catalogue said over time, and when the site kept workers out.

Both follow the rows of a key in order (a book's writes, a worker's fetches).  One
book or worker may hold most rows, so the order is followed with
``running_last``, which splits it over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.merge import MERGED_FIELDS, distinct_writes, presents
from quire.operators.skew import number_within_key, running_last
from quire.operators.triage import routed_captures
from quire.profile import BOOK_SITE, SiteProfile

RECORD_FIELDS = [f for f in MERGED_FIELDS if f != "crawl_time"]
HISTORY_COLUMNS = ["book_id", "version", "valid_from", "valid_to", "is_current", *RECORD_FIELDS]


def record_history(writes: DataFrame) -> DataFrame:
    """One row per version of every written record, with the fields as they stood in it.

    Writes apply field by field, as in the merge, in ascending crawl time (missing
    ones last) and ``seq``.  A write that changes a field other than the crawl time
    starts a version, valid from its own crawl time to that of the next one.
    """
    order = ["untimed", "crawl_time", "seq"]
    # A field is wrapped, so that an explicit NULL counts as its last value.
    fields = {f: F.when(presents(f), F.struct(F.col(f).alias("value"))) for f in RECORD_FIELDS}
    rows = distinct_writes(writes).withColumn("untimed", F.col("crawl_time").isNull())
    states = running_last(rows, "book_id", order, fields)

    def record(state: str) -> Column:
        return F.struct(*[F.col(state)[f]["value"].alias(f) for f in RECORD_FIELDS])

    starts = states.where(F.col("before").isNull() | ~record("now").eqNullSafe(record("before")))
    versions = number_within_key(starts.select("book_id", *order, record("now").alias("record")), "book_id", order, "version")
    following = versions.select(
        "book_id", (F.col("version") - 1).alias("version"), F.col("crawl_time").alias("valid_to"), F.lit(False).alias("is_current")
    )
    joined = versions.join(following, ["book_id", "version"], "left")
    return joined.select(
        "book_id", "version", F.col("crawl_time").alias("valid_from"), "valid_to",
        F.coalesce("is_current", F.lit(True)).alias("is_current"), "record.*",
    ).select(*HISTORY_COLUMNS)


def block_periods(captures: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Periods in which a worker was blocked: first capture, start, fetches lost and when it got through again.

    Blocked means status 403 or 429, a login redirect or a challenge page.  A period ends
    with the worker's next page that strict routing accepts (``resumed_at``, NULL
    when there is none yet); other failures neither start nor end one.
    """
    blocked = F.coalesce(F.col("status").isin(403, 429), F.lit(False)) | F.coalesce("login_redirect", F.lit(False))
    rows = routed_captures(captures, profile, strict=True).select(
        "node", "seq", "fetched_at",
        (blocked | F.coalesce("challenge", F.lit(False))).alias("blocked"),
        (F.col("outcome") == "parse").alias("passed"),
    ).where("blocked OR passed")
    place = F.struct("fetched_at", "seq")
    # All rows between two accepted pages, and the second of them, share the page before them.
    followed = running_last(rows, "node", ["fetched_at", "seq"], {"accepted": F.when(F.col("passed") & ~F.col("blocked"), place)})
    periods = followed.groupBy("node", F.col("before.accepted").alias("after")).agg(
        F.min(F.when(F.col("blocked"), place)).alias("first"),
        F.count_if("blocked").alias("captures"),
        F.min(F.when(~F.col("blocked"), F.col("fetched_at"))).alias("resumed_at"),
    )
    return periods.where("captures > 0").select(
        "node", F.col("first.seq").alias("first_seq"), F.col("first.fetched_at").alias("started_at"), "captures", "resumed_at"
    )
