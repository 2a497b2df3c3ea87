"""Command line: ``python -m sensorlake <job> <tables_dir> [--out PATH] [--format FMT]``.

Runs one job over the tables in ``tables_dir`` on a local session (or the
session ``spark-submit`` provides) and prints the first rows, or writes the
result to ``--out``.  ``python -m sensorlake --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from sensorlake.plans import (
    clocks,
    erasure,
    features,
    histories,
    incremental,
    ingest,
    jobs,
    linkage,
    models,
    motions,
    nearest,
    rebuilds,
    release,
    reports,
    retention,
    sessions,
    summaries,
)
from sensorlake.streaming import jobs as streams

MODULES = (
    jobs, reports, incremental, ingest, models, sessions, streams, histories, retention, rebuilds,
    release, nearest, clocks, erasure, summaries, linkage, motions, features,
)


def job_table() -> dict:
    """Public ``(spark, tables_dir)`` jobs of the plan modules, by name."""
    out = {}
    for mod in MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            code = getattr(fn, "__code__", None)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == mod.__name__
                and code is not None
                and code.co_varnames[:2] == ("spark", "tables_dir")
                and getattr(fn, "__annotations__", {}).get("return") in ("DataFrame", DataFrame)
            ):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sensorlake")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = job_table()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    from sensorlake.session import local_session

    spark = local_session(args.cores)
    df = table[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
