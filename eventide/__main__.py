"""Run one job over a folder of input tables:

    python -m eventide <job> <input-folder> [--out <path>] [--show N]

With ``--out`` the result is written as Parquet; otherwise its first rows are
printed. ``python -m eventide --list`` names the jobs. The exit code is 1 when a
scan, refresh or reconciliation finds a failure.
"""

from __future__ import annotations

import argparse
import sys

from eventide.jobs import JOBS, PASSED
from eventide.session import build_session, stage


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing input folder")
    spark = build_session()
    result = JOBS[args.job](spark, args.folder)
    passed = PASSED.get(args.job)
    if passed:
        result = stage(spark, result, args.job)  # judged as it is reported
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    if passed and not passed(result):
        sys.exit(1)


if __name__ == "__main__":
    main()
