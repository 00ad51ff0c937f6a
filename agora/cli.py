"""Run one job from the command line.

    spark-submit --py-files agora.zip agora/__main__.py mutual_friends hdfs:///data/social --out hdfs:///out/mf
    python -m agora --list

The job's result is written as Parquet to ``--out``/result (jobs that write
their own tables and reports put them beside it), or its first rows are
printed when no output folder is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from agora.plans import friends, ingest, movies, posts, reviews
from agora.streaming import posts as streams

MODULES = [friends, reviews, movies, posts, ingest, streams]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every batch-style job: public functions of the plan modules taking (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="agora", description="Run one agora job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the <name>.parquet tables")
    parser.add_argument("--out", help="output folder (default: under the session's checkpoint folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = SparkSession.builder.appName(f"agora-{args.job}").getOrCreate()
    fn = registry[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/result")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
