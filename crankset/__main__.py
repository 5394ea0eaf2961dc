"""Run one job from the command line and show its result.

    python -m crankset JOB DATA_DIR [--master local[8]] [--rows 20]
    python -m crankset --list
    python -m crankset load-csv CSV_DIR OUT_DIR [--master local[8]]
"""

from __future__ import annotations

import argparse
import sys

from crankset.plans.jobs import JOBS
from crankset.session import build_session
from crankset.sources.csv_tables import load_csv_tables


def load_csv(argv: list[str]) -> None:
    """Load the four raw tables from CSV files into a data folder for the jobs."""
    parser = argparse.ArgumentParser(prog="crankset load-csv", description=load_csv.__doc__)
    parser.add_argument("csv_dir", help="folder holding product.csv, shopper.csv, shop_order.csv, order_items.csv")
    parser.add_argument("out_dir", help="new folder for the Parquet tables and the quarantine")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    load_csv_tables(spark, args.csv_dir, args.out_dir).show(truncate=False)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["load-csv"]:
        load_csv(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="crankset", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), help="job to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding the retail tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="result rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
