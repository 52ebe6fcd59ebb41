"""Command line: run one job over a folder of raw tables.

    python -m funnelforge <job> <data_dir> [--show N] [--output PATH]

``<job>`` is a function of ``funnelforge.plans.jobs`` or
``funnelforge.streaming.jobs`` (for example ``gold_funnel_overview``,
``medallion_full_refresh`` or ``events_to_bronze_job``); ``--list``
prints them.  The result is shown, or written as Parquet to a new
``--output`` path.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    from funnelforge.plans import jobs
    from funnelforge.streaming import jobs as streaming_jobs

    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "data_dir"] and not name.startswith(("raw_", "silver_view")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m funnelforge", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    spark = SparkSession.builder.appName(f"funnelforge-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
