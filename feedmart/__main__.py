"""Run one job from the command line: ``python -m feedmart <job> <folder of feed tables>``.

The job's result is written to the lake as the job defines; its first rows
are printed.  ``python -m feedmart --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from feedmart.plans import incremental, jobs, layers, merging


def available_jobs() -> dict:
    """Every public job function of the plans modules that takes (spark, source_dir)."""
    found = {}
    for module in (layers, jobs, merging, incremental):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if not name.startswith("_") and list(sig.parameters)[:2] == ["spark", "source_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m feedmart", description=__doc__)
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("source_dir", nargs="?", help="folder holding the feed tables")
    parser.add_argument("--rows", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    spark = SparkSession.builder.appName(f"feedmart {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = registry[args.job](spark, args.source_dir)
    result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
