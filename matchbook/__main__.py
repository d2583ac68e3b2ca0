"""Command line: run one report over a folder of source tables.

    python -m matchbook REPORT DATA_DIR [--as-of DATE] [--out PATH] [--cores N] [--show N]
    python -m matchbook refresh_from_api DATA_DIR [--api-url URL]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to that new folder.  Reports that depend on the run date use today,
or the date that ``--as-of`` gives.  ``--api-url`` names the invoice listing to fetch.  ``python -m matchbook --list`` names the reports.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from matchbook import jobs
from matchbook.session import local_session


def reports() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def report_options(report, as_of: dt.date | None, api_url: str | None = None) -> dict:
    """The options that the report takes, the run date under the name by which it takes it."""
    known = inspect.signature(report).parameters
    options = {"as_of": as_of or dt.date.today(),
               "now": dt.datetime.combine(as_of, dt.time()) if as_of else dt.datetime.now(),
               "api_url": api_url}
    return {name: value for name, value in options.items() if name in known}


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m matchbook")
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--api-url")
    parser.add_argument("--out")
    parser.add_argument("--cores", type=int, default=8)
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return
    spark = local_session(cores=args.cores, shuffle_partitions=args.cores * 2,
                          checkpoint_dir=args.checkpoint_dir)
    report = available[args.report]
    df = report(spark, args.data_dir, **report_options(report, args.as_of, args.api_url))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
