"""Run one job from the command line and write (or show) its result.

    python -m blockcast naive_last_day_mae /data/pop --out /data/out/naive_mae
    python -m blockcast --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from blockcast.plans import bounds, electricity, forecasting, ingest, population, profiles, reports, service, star, streaming, traffic

_MODULES = (population, star, ingest, electricity, traffic, bounds, forecasting, reports, service, profiles, streaming)


def jobs() -> dict[str, object]:
    """Public ``(spark, data_dir)`` job functions of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blockcast", description="Run one blockcast job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here (Parquet unless --format says otherwise)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--order-by", nargs="+", help="columns that decide which rows --show prints first (default: all, in order)")
    parser.add_argument("--master", default=None, help="Spark master when no session exists yet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    from pyspark.sql import SparkSession
    from blockcast.session import build_session, enable_legacy_charsets
    active = SparkSession.getActiveSession()
    spark = active or (build_session(args.master) if args.master else SparkSession.builder.getOrCreate())
    enable_legacy_charsets(spark)
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").format(args.format).option("header", True).save(args.out)
    else:
        df.orderBy(*(args.order_by or df.columns)).limit(args.show).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
