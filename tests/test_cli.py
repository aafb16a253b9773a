"""The command line lists every job and writes a job's result."""

from __future__ import annotations

import os

import pytest

from quire.__main__ import main


def test_writes_result(spark, small, scratch):
    out = os.path.join(scratch, "count")
    assert main(["count_books", small, "--out", out]) == 0
    assert spark.read.parquet(out).first().total == spark.read.parquet(os.path.join(small, "books.parquet")).count()


def test_searches_for_the_given_keyword(spark, small, scratch):
    out = os.path.join(scratch, "found")
    assert main(["search_books", small, "--set", "keyword=a", "--out", out]) == 0
    titles = [r.title for r in spark.read.parquet(os.path.join(small, "books.parquet")).select("title").collect()]
    assert sorted(r.title for r in spark.read.parquet(out).collect()) == sorted(t for t in titles if "a" in t.lower())


def test_refuses_unknown_parameters(small):
    with pytest.raises(SystemExit):
        main(["next_batch", small, "--set", "colour=red"])
