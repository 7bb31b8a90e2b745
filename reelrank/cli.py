"""Command line: run one job over a data folder and store or show its result.

    spark-submit --py-files reelrank.zip reelrank/cli.py JOB DATA_DIR [--out PATH] [--format parquet|json] [--show N]
    python -m reelrank JOB DATA_DIR ...

Without ``--out`` the first rows are printed.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelrank.plans import activity, discovery, evaluation, jobs, modeling, serving, submissions
from reelrank.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every job taking ``(spark, data_dir)``, by name."""
    found = {}
    for module in (jobs, submissions, activity, discovery, modeling, evaluation, serving, stream_jobs):
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir") and returns == "DataFrame":
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = SparkSession.builder.appName(f"reelrank-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("ignoreNullFields", "false").json(args.out) if args.format == "json"
         else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
