"""Command line: run one job over a folder of tables and write its result.

    python -m reelstats JOB TABLES_DIR OUT_DIR [--master URL] [--format parquet|csv]
        [--min-ratings N] [--dimensions DIR] [--table DIR]

``JOB`` is any job in :mod:`reelstats.jobs` (``python -m reelstats --list``
prints them).  The result is written to ``OUT_DIR``, which must not exist yet.
The options of the second line set what some jobs take besides the tables: the
fewest ratings of a top movie, a folder of dimensions as delimited text, and
the lasting table to update.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from reelstats import jobs
from reelstats.session import build_session


def job_names() -> list[str]:
    """Names of all jobs that can be run."""
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m reelstats", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the parquet tables")
    parser.add_argument("out_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--min-ratings", type=int, help="fewest ratings of a top movie")
    parser.add_argument("--dimensions", help="folder of movies.txt, users.txt and occupations.txt")
    parser.add_argument("--table", help="folder of the lasting table that the job updates")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("JOB, TABLES_DIR and OUT_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    settings = {
        name: value
        for name in ("min_ratings", "dimensions", "table")
        if (value := getattr(args, name)) is not None
    }
    job = getattr(jobs, args.job)
    if unknown := settings.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(args.master)
    result = job(spark, args.tables_dir, **settings)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out_dir)
    else:
        writer.parquet(args.out_dir)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
