"""Stored tables in buckets: loads and claims over several runs, and which side of a join is moved."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from quire.operators import links, merge
from quire.plans import batch
from quire.sources import buckets, snapshots, tables

RUN_TIME = "2027-01-01 00:00:00"


def rows(df):
    return Counter(repr(r) for r in df.collect())


def stored_side_moves(df) -> bool:
    """Whether an exchange stands between the bucketed scan and the join, read off the plan's indentation."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    depth = lambda line: len(line) - len(line.lstrip(" :|+-*"))
    at, above = depth(lines[scan]), []
    for line in reversed(lines[:scan]):
        if depth(line) < at:
            at = depth(line)
            above.append(line)
    join = next(i for i, line in enumerate(above) if "Join" in line)
    return any("Exchange" in line for line in above[:join])


def test_late_writes_give_the_same_catalogue(spark, small, scratch):
    writes = tables.book_writes(spark, small)
    expected = rows(merge.load_book_writes(tables.books(spark, small), writes, RUN_TIME))
    for part, chosen in enumerate(("seq % 3 = 1", "seq % 3 <> 0", "true")):
        folder = f"{scratch}/tables-{part}"
        os.makedirs(folder)
        os.symlink(f"{small}/books.parquet", f"{folder}/books.parquet")
        # The newest writes come first, so all others are late.
        writes.where(chosen).orderBy(F.desc("crawl_time")).write.parquet(f"{folder}/book_writes.parquet")
        loaded = batch.load_new_writes(spark, folder, f"{scratch}/state", RUN_TIME)
    assert rows(loaded) == expected


def test_requests_are_claimed_once(spark, small, scratch):
    first = batch.claim_requests(spark, small, f"{scratch}/seen")
    assert rows(first) == rows(batch.drop_seen(spark, small))
    again = batch.claim_requests(spark, small, f"{scratch}/seen")
    assert rows(again) == rows(first.where("dont_filter"))


def test_the_stored_side_is_not_moved(spark, small, scratch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        start = merge.stored_fields(tables.books(spark, small))
        buckets.write_buckets(buckets.to_buckets(start, "book_id", 5), f"{scratch}/fields", "book_id", 5)
        stored = buckets.read_buckets(spark, f"{scratch}/fields")
        latest = merge.latest_fields(merge.prepare_writes(tables.book_writes(spark, small), RUN_TIME))
        assert not stored_side_moves(merge.grown_fields(stored, buckets.to_buckets(latest, "book_id", 5)))

        batch.claim_requests(spark, small, f"{scratch}/seen")
        seen = buckets.read_buckets(spark, f"{snapshots.latest_snapshot(spark, f'{scratch}/seen')}/seen")
        found = links.first_requests(links.request_rows(tables.captures(spark, small)))
        assert not stored_side_moves(links.grown_seen(seen, buckets.to_buckets(found, "request_key", 8)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_another_session_finds_the_buckets(spark, scratch):
    df = spark.range(100).select(F.col("id").cast("string").alias("key"), "id")
    buckets.write_buckets(buckets.to_buckets(df, "key", 3), f"{scratch}/table", "key", 3)
    for table in spark.catalog.listTables():
        if table.name.startswith("bucketed_"):
            spark.sql(f"DROP TABLE {table.name}")
    again = buckets.read_buckets(spark, f"{scratch}/table")
    assert buckets.bucket_count(spark, f"{scratch}/table") == 3
    assert rows(again) == rows(df)
    assert "Exchange" not in again.groupBy("key").count()._jdf.queryExecution().executedPlan().toString()
