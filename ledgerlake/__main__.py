"""Run one job by name and store its result.

    python -m ledgerlake <job> <table folder> <output folder> [--master local[8]]
    python -m ledgerlake --list

The job reads ``<table folder>/<table>.parquet`` and its result is written as
Parquet to ``<output folder>``, which must not exist yet. Stored-table jobs
also need ``spark.checkpoint.dir`` to name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlake import jobs
from ledgerlake.session import build_session
from ledgerlake.sinks import write_table


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master, f"ledgerlake-{args.job}")
    result = getattr(jobs, args.job)(spark, args.folder)
    stored = write_table(result, args.output)
    print(f"{args.job}: {stored.count()} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
