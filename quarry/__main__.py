"""Command line: ``python -m quarry JOB DATA_DIR OUT [--overwrite]``.

Runs one job over the tables in ``DATA_DIR``, line tables (``<table>.parquet``)
or raw text (``<table>.txt``), and writes its output under ``OUT``. ``python -m quarry --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import sys

from quarry.plans.outputs import QUARANTINING, SAVERS, UPSERTING
from quarry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--quarantine", action="store_true", help="also write rejected lines beside the output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(SAVERS)))
        return 0
    if args.job not in SAVERS or not (args.data_dir and args.out):
        parser.error(f"usage: quarry JOB DATA_DIR OUT; jobs: {', '.join(sorted(SAVERS))}")
    if args.quarantine and args.job not in QUARANTINING:
        parser.error(f"--quarantine works with: {', '.join(sorted(QUARANTINING))}")
    if args.overwrite and args.job in UPSERTING:
        parser.error(f"{args.job} adds to an existing table; --overwrite has no meaning for it")
    spark = build_session(args.master)
    options = {} if args.job in UPSERTING else {"mode": "overwrite" if args.overwrite else "errorifexists"}
    if args.quarantine:
        options["quarantine"] = True
    result = SAVERS[args.job](spark, args.data_dir, args.out, **options)
    if result is not None:
        print(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
