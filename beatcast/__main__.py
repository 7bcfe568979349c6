"""Run one job from the command line.

    python -m beatcast list
    python -m beatcast <job> <data_dir> [--master local[8]] [--show 20] [--out path]

The data folder holds the landed tables as ``<data_dir>/<table>.parquet``. Without
``--out`` the first rows are printed; with it the result is written as Parquet to a
folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from beatcast.jobs import available
from beatcast.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="beatcast")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    args = parser.parse_args(argv)
    jobs = available()
    if args.job == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error("unknown job or missing data folder; try 'list'")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
