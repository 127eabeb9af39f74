"""Run one job from the command line.

    python -m stockroom list
    python -m stockroom <job> <tables_dir> [--out PATH] [--format parquet|csv] [--master local[8]]

Without ``--out`` the first rows are printed; with it the whole result is
written (Parquet, or UTF-8 CSV with a header).
"""

from __future__ import annotations

import argparse
import inspect

from stockroom.jobs import (
    catalog_jobs,
    outflow_jobs,
    quality_jobs,
    refresh_jobs,
    sales_jobs,
    source_jobs,
    stock_jobs,
    store_jobs,
    stream_jobs,
)

MODULES = (stock_jobs, outflow_jobs, sales_jobs, catalog_jobs, refresh_jobs, source_jobs, quality_jobs, stream_jobs, store_jobs)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stockroom", description="Run a stockroom job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder with <table>.parquet extracts")
    parser.add_argument("--out", help="write the whole result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")

    from pyspark.sql import SparkSession

    from stockroom.session import RECOMMENDED_CONF, build_session
    from stockroom.sources.csv_io import write_csv

    if args.master:
        spark = build_session(args.master)
    else:
        builder = SparkSession.builder.appName(f"stockroom-{args.job}")
        for k, v in RECOMMENDED_CONF.items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()
    df = jobs[args.job](spark, args.tables_dir)
    if args.out is None:
        df.show(20, truncate=False)
    elif args.format == "csv":
        # Spreadsheets would read sizes such as 38/40 as dates.
        write_csv(df, args.out, guarded=[c for c in df.columns if c == "size"])
    else:
        df.write.parquet(args.out)


if __name__ == "__main__":
    main()
