"""Run one job from the command line.

    python -m weiscope JOB TABLES_DIR [--show N]
    python -m weiscope --list

The job reads the tables under TABLES_DIR, writes its result tables (if any)
under the results root, and prints the first N rows of its result.  Use
spark-submit with `-m weiscope` arguments, or set the master and settings
through the usual Spark environment, to run on a cluster.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from weiscope.plans import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen job and print its result."""
    parser = argparse.ArgumentParser(prog="weiscope", description="Run a ledger analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding transactions.parquet, blocks.parquet, ...")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = _job_names()
    if args.list:
        for name in names:
            print(f"{name:36s} {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return 0
    if args.job not in names or not args.tables_dir:
        parser.error(f"give a job name and a tables folder; jobs: {', '.join(names)}")
    spark = SparkSession.builder.appName(f"weiscope-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
