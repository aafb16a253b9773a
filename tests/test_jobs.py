"""Persistence steps of the jobs: re-runs, replacement, resumption and snapshot publication."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quire.operators import frontier
from quire.plans import batch
from quire.sources import snapshots, tables


def test_archive_rerun_adds_no_duplicate_seq(spark, small, scratch):
    target = os.path.join(scratch, "archive")
    first = batch.archive_pages(spark, small, target)
    n = first.count()
    again = batch.archive_pages(spark, small, target)
    assert again.count() == n == again.select("seq").distinct().count()
    assert set(r.kind for r in again.select("kind").distinct().collect()) <= {"index", "list"}


def test_archive_without_pages_and_after_a_broken_batch(spark, small, scratch):
    tables_dir, target = os.path.join(scratch, "tables"), os.path.join(scratch, "archive")
    captures = spark.read.parquet(os.path.join(small, "captures.parquet"))
    captures.limit(0).write.parquet(tables_dir + "/captures.parquet")
    assert batch.archive_pages(spark, tables_dir, target).count() == 0
    # A batch that never completed has files but no success marker.
    broken = target + "/batch-broken"
    batch.archive_pages(spark, small, os.path.join(scratch, "other")).write.partitionBy("kind").parquet(broken)
    os.remove(broken + "/_SUCCESS")
    again = batch.archive_pages(spark, small, target)
    assert again.count() == again.select("seq").distinct().count() > 0


def saved_state(spark, state):
    path = snapshots.latest_snapshot(spark, state)
    return [sorted(map(repr, spark.read.parquet(f"{path}/{t}").collect())) for t in ("frontier", "seen", "followed", "finished")]


def test_repeated_worker_run_leaves_the_saved_state_unchanged(spark, small, scratch):
    state = os.path.join(scratch, "state")
    first = batch.crawl_and_load(spark, small, os.path.join(scratch, "c1"), state).count()
    saved = saved_state(spark, state)
    assert batch.crawl_and_load(spark, small, os.path.join(scratch, "c2"), state).count() == first
    assert saved_state(spark, state) == saved
    urls = spark.read.parquet(snapshots.latest_snapshot(spark, state) + "/frontier")
    assert urls.count() == urls.select("canonical_url").distinct().count()
    assert urls.where("enqueued_at is null").isEmpty()


def test_repeated_restart_leaves_the_saved_state_unchanged(spark, small, scratch):
    state = os.path.join(scratch, "state")
    first = sorted(map(repr, batch.resume_crawl(spark, small, state).collect()))
    saved = saved_state(spark, state)
    assert sorted(map(repr, batch.resume_crawl(spark, small, state).collect())) == first
    assert saved_state(spark, state) == saved


def test_number_sets(spark):
    numbers = lambda some: spark.createDataFrame([(i,) for i in some], "seq long")
    held = [*range(0, 9000, 7), 32_767, 32_768, 32_769, 10**12 + 5]
    sets = frontier.joined_sets(frontier.number_sets(numbers(held[:500])), frontier.number_sets(numbers(held[400:])))
    asked = {*range(0, 9000), *range(32_760, 32_780), 10**12 + 5, 10**12 + 6}
    assert {r.seq for r in frontier.outside_sets(numbers([*asked, 1, 1]), sets).collect()} == asked - set(held)
    # Blocks start at 1, 32,769 and so on.
    assert sets.count() == 4


def test_restart_follows_new_captures_and_loads_their_records(spark, small, scratch):
    tables_dir, state = f"{scratch}/tables", f"{scratch}/state"
    for name in ("books", "frontier", "seen_requests"):
        os.makedirs(tables_dir, exist_ok=True)
        os.symlink(os.path.join(small, f"{name}.parquet"), f"{tables_dir}/{name}.parquet")
    captures = tables.captures(spark, small)
    middle = captures.approxQuantile("seq", [0.5], 0)[0]
    for part in (captures.where(F.col("seq") <= middle), captures.where(F.col("seq") > middle)):
        part.write.mode("append").parquet(f"{tables_dir}/captures.parquet")
        got = batch.resume_crawl(spark, tables_dir, state, f"{scratch}/books")
    at_once = batch.resume_crawl(spark, small, f"{scratch}/other", f"{scratch}/other-books")
    key = lambda frame: {(r.canonical_url, r.kind, r.latest_seq) for r in frame.collect()}
    assert key(got) == key(at_once)
    load = lambda folder: spark.read.parquet(snapshots.latest_snapshot(spark, folder))
    assert load(f"{scratch}/books").exceptAll(load(f"{scratch}/other-books")).isEmpty()


def test_seeding_replaces_earlier_start_requests(spark, small, scratch):
    target = os.path.join(scratch, "queue")
    first = sorted(tuple(r) for r in batch.seed_crawl_queue(spark, small, target).collect())
    second = sorted(tuple(r) for r in batch.seed_crawl_queue(spark, small, target).collect())
    assert first == second
    latest = spark.read.parquet(snapshots.latest_snapshot(spark, target))
    assert sorted(tuple(r) for r in latest.collect()) == first
    assert len(snapshots.complete_snapshots(spark, target)) == 2


def test_frontier_step_resumes_from_saved_state(spark, small, scratch):
    state = os.path.join(scratch, "state")
    first = {r.canonical_url for r in batch.advance_frontier(spark, small, state).collect()}
    second = {r.canonical_url for r in batch.advance_frontier(spark, small, state).collect()}
    # The second step starts from what the first saved: nothing is lost, nothing new appears.
    assert second == first
    saved_seen = spark.read.parquet(snapshots.latest_snapshot(spark, state) + "/seen")
    assert saved_seen.count() >= spark.read.parquet(os.path.join(small, "seen_requests.parquet")).count()


def test_published_catalogue_is_clustered_and_complete(spark, small, scratch):
    target = os.path.join(scratch, "catalogue")
    out = batch.write_books(spark, small, target).first()
    books = spark.read.parquet(os.path.join(small, "books.parquet"))
    assert out.rows_written == out.distinct_ids == books.count()
    path = snapshots.latest_snapshot(spark, target)
    assert os.path.exists(os.path.join(path.replace("file:", ""), "_SUCCESS"))
    written = spark.read.parquet(path).withColumn("p", F.spark_partition_id())
    ranges = written.groupBy("p").agg(F.min("book_id").alias("lo"), F.max("book_id").alias("hi")).orderBy("lo").collect()
    assert all(a.hi <= b.lo for a, b in zip(ranges, ranges[1:]))
