"""Command line: ``python -m pageflow --root STORE [--start-date ... ]``.

Runs the hourly job on a store folder and prints the reports written and
the hours that could not be reported.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pageflow.plans.run import run_store
from pageflow.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="pageflow", description=__doc__)
    parser.add_argument("--root", required=True, help="store folder, shared by all executors")
    parser.add_argument("--start-date")
    parser.add_argument("--end-date")
    parser.add_argument("--start-hour", type=int)
    parser.add_argument("--end-hour", type=int)
    parser.add_argument("--now", type=dt.datetime.fromisoformat, help="clock for the default range")
    parser.add_argument("--blocklist", help="text file of 'domain page' lines, seeded once")
    parser.add_argument("--base-url", help="fetch pending dumps from here first")
    parser.add_argument("--top", type=int, default=25)
    parser.add_argument("--ranking", choices=("per_domain", "last_domains"), default="per_domain")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    result = run_store(spark, args.root, start_date=args.start_date, end_date=args.end_date,
                       start_hour=args.start_hour, end_hour=args.end_hour, now=args.now,
                       blocklist_path=args.blocklist, base_url=args.base_url, n=args.top,
                       ranking=args.ranking)
    rejected = result.load.rejected.collect()
    print(f"reports written: {result.report_files.where('written').count()}")
    print(f"hours not loaded: {result.missing.count()}")
    for row in rejected:
        print(f"rejected {row['file_name']}: {row['first_bad_reason']}")
    return 1 if rejected else 0


if __name__ == "__main__":
    raise SystemExit(main())
