"""Field-level merge of the write log into the catalogue, as a keyed upsert does.

A write *presents* a field when the value is non-null, or when the field is
``rating_score`` on an ``ok`` write (an explicit NULL there erases a stored
score).  Each field takes its value from the last write, in
(crawl_time, seq) order, that presents it; a field no write presents keeps
the stored value.

Per field this is ``max(struct(crawl_time, seq, value))`` over the writes
that present it: an ordinary aggregate with a partial (map-side) phase, so
a book written millions of times is combined before the shuffle and never
lands whole in one task.  The per-key result meets the stored catalogue in
one full outer join on ``book_id``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import ustrip
from quire.profile import BOOK_SITE, SiteProfile
from quire.sources.schemas import BOOK_COLUMNS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RECORD_KINDS = ("ok", "fetch_error", "parse_error")
MERGED_FIELDS = [c for c in BOOK_COLUMNS if c != "book_id"]

Stage = tuple[int, Callable[[DataFrame], DataFrame]]


def run_time_literal(run_time: dt.datetime | str | None) -> Column:
    """``run_time`` formatted 'yyyy-MM-dd HH:mm:ss' (seconds truncated, no zone conversion).

    Without a value, the session's local time is used, as a live loader stamps
    rows with the time it writes them.
    """
    if run_time is None:
        ts = F.localtimestamp()
    elif isinstance(run_time, dt.datetime):
        # Passed as text so no time zone (Python's or the session's) shifts it.
        ts = F.lit(run_time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    else:
        ts = F.lit(str(run_time)).cast("timestamp_ntz")
    return F.date_format(ts, TIME_FORMAT)


def distinct_writes(writes: DataFrame) -> DataFrame:
    """Redelivered copies (equal ``seq``, identical rows) count once."""
    return writes.distinct()


def stamp_crawl_time(writes: DataFrame, run_time=None) -> DataFrame:
    """Fill a missing ``crawl_time`` with ``run_time``; keep present ones even if oddly formatted."""
    missing = F.col("crawl_time").isNull()
    return writes.withColumn("stamped", missing).withColumn(
        "crawl_time", F.when(missing, run_time_literal(run_time)).otherwise(F.col("crawl_time"))
    )


def apply_stages(writes: DataFrame, stages: Sequence[Stage] | None = None) -> DataFrame:
    """Run record transforms in ascending priority number (ties keep list order); default is the identity."""
    out = writes
    for _, transform in sorted(stages or [(300, identity_stage)], key=lambda s: s[0]):
        out = out.transform(transform)
    return out


def identity_stage(df: DataFrame) -> DataFrame:
    return df


def valid_time(text: Column) -> Column:
    """True when ``text`` is a real calendar time written exactly 'yyyy-MM-dd HH:mm:ss'."""
    written = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return text.rlike(written) & text.try_cast("timestamp_ntz").isNotNull()


def validation_reason(df: DataFrame) -> Column:
    return (
        F.when(F.coalesce(ustrip(F.col("book_id")), F.lit("")) == "", F.lit("blank_id"))
        .when(~F.coalesce(F.col("record_kind").isin(*RECORD_KINDS), F.lit(False)), F.lit("bad_kind"))
        .when(F.col("crawl_time").isNotNull() & ~F.coalesce(valid_time(F.col("crawl_time")), F.lit(False)), F.lit("bad_time"))
    )


def validate_book_writes(writes: DataFrame) -> DataFrame:
    """Writes with ``reason`` (first failing check, NULL when valid) and ``valid``."""
    checked = distinct_writes(writes).withColumn("reason", validation_reason(writes))
    return checked.withColumn("valid", F.col("reason").isNull())


def presents(field: str) -> Column:
    value = F.col(field)
    if field == "rating_score":
        return value.isNotNull() | (F.col("record_kind") == "ok")
    return value.isNotNull()


def latest_fields(writes: DataFrame, *more: Column) -> DataFrame:
    """Per ``book_id``, per field, the (crawl_time, seq, value) of the last write presenting it; ``more`` adds aggregates."""
    aggs = [
        F.max(F.when(presents(f), F.struct(F.col("crawl_time").alias("t"), F.col("seq").alias("s"), F.col(f).alias("v")))).alias(f)
        for f in MERGED_FIELDS
    ]
    return writes.groupBy("book_id").agg(*aggs, *more)


def combine_latest(*states: DataFrame) -> DataFrame:
    """Merge several per-key field states; order of merging does not matter (max is associative)."""
    union = states[0]
    for st in states[1:]:
        union = union.unionByName(st)
    return union.groupBy("book_id").agg(*[F.max(f).alias(f) for f in MERGED_FIELDS])


def stored_fields(books: DataFrame) -> DataFrame:
    """The catalogue as a field state that every write comes after."""
    never = [F.lit(None).cast("string").alias("t"), F.lit(None).cast("long").alias("s")]
    return books.select("book_id", *[F.struct(*never, F.col(f).alias("v")).alias(f) for f in MERGED_FIELDS])


def grown_fields(state: DataFrame, latest: DataFrame) -> DataFrame:
    """A field state with one row per book after further writes, themselves reduced to one row per book.

    The later write wins in every field, whichever state holds it, so writes may come late.
    """
    a, b = state.alias("a"), latest.alias("b")
    fields = [F.greatest(F.col(f"a.{f}"), F.col(f"b.{f}")).alias(f) for f in MERGED_FIELDS]
    key = F.coalesce("a.book_id", "b.book_id").alias("book_id")
    return a.join(b, F.col("a.book_id") == F.col("b.book_id"), "full_outer").select(key, *fields)


def books_of(state: DataFrame) -> DataFrame:
    """The catalogue that a field state stands for."""
    return state.select(*["book_id" if f == "book_id" else F.col(f)["v"].alias(f) for f in BOOK_COLUMNS])


def before_and_after(books: DataFrame, latest: DataFrame) -> DataFrame:
    """``old`` and ``new`` record of every book (``old`` is NULL for a new one), with the columns of ``latest`` as ``written``."""
    latest = latest.select("book_id", F.struct(*[c for c in latest.columns if c != "book_id"]).alias("written"))
    stored = books.select("book_id", F.struct(*BOOK_COLUMNS).alias("old"))
    written = F.col("written")
    fields = [F.when(written[f].isNotNull(), written[f]["v"]).otherwise(F.col("old")[f]).alias(f) for f in MERGED_FIELDS]
    return stored.join(latest, "book_id", "full_outer").select("old", F.struct("book_id", *fields).alias("new"), "written")


def apply_latest(books: DataFrame, latest: DataFrame) -> DataFrame:
    """The catalogue after applying a per-key field state to ``books``."""
    return before_and_after(books, latest).select("new.*")


def merge_books(books: DataFrame, writes: DataFrame) -> DataFrame:
    """The catalogue after applying ``writes`` (already deduplicated and stamped) to ``books``."""
    return apply_latest(books, latest_fields(writes))


def prepare_writes(writes: DataFrame, run_time=None, stages: Sequence[Stage] | None = None) -> DataFrame:
    """Deduplicate, stamp missing crawl times and run the record stages."""
    stamped = stamp_crawl_time(distinct_writes(writes), run_time).drop("stamped")
    return apply_stages(stamped, stages)


def load_book_writes(books: DataFrame, writes: DataFrame, run_time=None, stages: Sequence[Stage] | None = None) -> DataFrame:
    """Merge the write log into the catalogue field by field; one row per book_id, 24 columns."""
    return merge_books(books, prepare_writes(writes, run_time, stages))


def upsert_stats(books: DataFrame, writes: DataFrame, run_time=None) -> DataFrame:
    """Operations applied, keys inserted, keys actually modified and keys written but unchanged."""
    latest = latest_fields(prepare_writes(writes, run_time), F.count(F.lit(1)).alias("writes"))
    written, stored = F.col("written").isNotNull(), F.col("old").isNotNull()
    same = F.col("old").eqNullSafe(F.col("new"))
    return before_and_after(books, latest).agg(
        F.coalesce(F.sum("written.writes"), F.lit(0)).alias("operations"),
        F.count_if(written & ~stored).alias("inserted"),
        F.count_if(written & stored & ~same).alias("modified"),
        F.count_if(written & stored & same).alias("unchanged"),
    )


def catalogue_changes(books: DataFrame, writes: DataFrame, run_time=None) -> DataFrame:
    """For each existing record the merge changed, the sorted names of the changed fields."""
    old, new = F.col("old"), F.col("new")
    names = F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in BOOK_COLUMNS])
    changed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    pairs = before_and_after(books, latest_fields(prepare_writes(writes, run_time))).where(old.isNotNull())
    return pairs.select("old.book_id", changed.alias("changed_fields")).filter(F.size("changed_fields") > 0)


def repaired_books(books: DataFrame, writes: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """The merged catalogue with titles that failures overwrote given back and outdated error messages removed.

    ``writes`` are prepared writes.  A record's good title is its merged one,
    else that of its last write with a good one, else the stored one; records
    that never had one stay as they are.  ``merged_title`` and
    ``removed_error`` keep what the merge alone gives, ``repaired`` marks changes.
    """
    good = lambda title: F.when(~title.isin(profile.fetch_error_title, profile.parse_error_title), title)
    title = F.col("title")
    written = writes.where(good(title).isNotNull()).groupBy("book_id").agg(
        F.max(F.struct("crawl_time", "seq", "title"))["title"].alias("written_title")
    )
    stored = books.select("book_id", good(title).alias("stored_title"))
    known = merge_books(books, writes).join(written, "book_id", "left").join(stored, "book_id", "left")
    best = F.coalesce(good(title), "written_title", "stored_title")
    error = F.col("error_info")
    marked = known.withColumns(
        {
            "repaired": best.isNotNull() & (~best.eqNullSafe(title) | error.isNotNull()),
            "merged_title": title,
            "removed_error": error,
            "good_title": best,
        }
    )
    return marked.withColumns(
        {"title": F.coalesce("good_title", "title"), "error_info": F.when(F.col("good_title").isNull(), error)}
    ).select(*BOOK_COLUMNS, "repaired", "merged_title", "removed_error")


# A detail page's path holds the book's number, whatever else the URL says.
_NUMBER_IN_URL = r"/subject/([0-9]+)(?:[/?#]|\z)"


def reunited_books(books: DataFrame, profile: SiteProfile = BOOK_SITE) -> DataFrame:
    """Merge records under fallback ids (aliases) into the record of the book whose number their URL holds.

    One row per book with an alias: the merged record and ``aliases``, their ids in
    order.  Good records come before failures, later ones before earlier ones; each
    field is the first that is not NULL, but ``error_info`` is that of the first record.
    """
    number = F.regexp_extract("url", _NUMBER_IN_URL, 1)
    alias = ~F.col("book_id").rlike(r"^[0-9]+\z") & (F.coalesce(number, F.lit("")) != "")
    marked = books.select(*BOOK_COLUMNS, F.coalesce(alias, F.lit(False)).alias("alias"))
    marked = marked.withColumn("book", F.when(F.col("alias"), number).otherwise(F.col("book_id")))
    concerned = marked.join(marked.where("alias").select("book").distinct(), "book", "left_semi")
    failed = F.coalesce(F.col("title").isin(profile.fetch_error_title, profile.parse_error_title), F.lit(False))
    # A book has as many records as its URL has spellings, so these groups are small.
    best = Window.partitionBy("book").orderBy(failed, F.desc_nulls_last("crawl_time"), "book_id")
    ranked = concerned.withColumn("place", F.row_number().over(best))
    fields = [
        F.min_by(f, F.col("place") if f == "error_info" else F.when(F.col(f).isNotNull(), F.col("place"))).alias(f)
        for f in MERGED_FIELDS
    ]
    merged = ranked.groupBy(F.col("book").alias("book_id")).agg(
        *fields, F.array_sort(F.collect_set(F.when(F.col("alias"), F.struct("book_id")))).alias("found")
    )
    return merged.select(*BOOK_COLUMNS, F.col("found.book_id").alias("aliases"))


def duplicate_ids(books: DataFrame) -> DataFrame:
    """Book ids that occur more than once (exact text)."""
    return books.groupBy("book_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


# DuckDB SQL stating the same results over the raw tables (used as test oracles).
APPLY_STAGES_SQL = """
SELECT DISTINCT seq, book_id, record_kind, title, rating_score, crawl_time, error_info FROM book_writes
"""

WRITE_BOOKS_SQL = "SELECT count(*) AS rows_written, count(DISTINCT book_id) AS distinct_ids FROM books"
