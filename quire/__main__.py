"""Run one job from the command line.

    python -m quire JOB TABLES_DIR [--set NAME=VALUE ...] [--out PATH] [--show N]

JOB is the name of a batch job (``quire.plans.batch``) or a streaming job
(``quire.streaming.jobs``).  ``--set`` passes one of the job's own parameters,
such as ``keyword=sea`` to ``search_books`` or ``state_dir=PATH`` to a job that
resumes where its last run stopped.  With ``--out`` the result is written as Parquet
to PATH (which must not exist yet); otherwise its first N rows are shown.
Spark settings come from ``spark-submit`` or the environment as usual;
jobs that keep state need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quire.plans import batch
from quire.streaming import jobs as streams


def available_jobs() -> dict:
    found = {}
    for module in (batch, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def job_parameters(job, settings: list[str]) -> dict:
    """``NAME=VALUE`` settings as arguments of ``job``; whole numbers and true/false where it takes such."""
    known = {k: p for k, p in inspect.signature(job).parameters.items() if k not in ("spark", "tables_dir", "stages")}
    found = {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        if not equals or name not in known:
            raise ValueError(f"{setting!r}: expected NAME=VALUE with one of {', '.join(known) or 'no parameters'}")
        wanted = str(known[name].annotation)
        if wanted.startswith("bool"):
            found[name] = {"true": True, "false": False}[value.lower()]
        else:
            found[name] = int(value) if wanted.startswith("int") else value
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m quire", description="Run one quire job over a tables folder.")
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="job name, e.g. catalogue_stats")
    parser.add_argument("tables_dir", help="folder holding captures.parquet, books.parquet, ...")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing (default 20)")
    args = parser.parse_args(argv)
    try:
        parameters = job_parameters(jobs[args.job], args.set)
    except (ValueError, KeyError) as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"quire {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir, **parameters)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
