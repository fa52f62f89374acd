"""Run one job over a tables folder and write its result.

    python -m offerlens JOB TABLES_DIR OUTPUT [--format parquet|json|csv]
    python -m offerlens --list

JOB is any job of ``offerlens.plans`` (for example summarize_offers,
answer_requests, route_price_median). The result replaces OUTPUT.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from offerlens.plans import fares, files, offers, requests, routes, sessions, streams

JOB_MODULES = [fares, offers, requests, routes, sessions, files, streams]


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="offerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"offerlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
