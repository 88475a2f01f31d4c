"""Run one job from the command line.

    python -m ledgerflow JOB DATA_DIR [--out PATH] [--show N] [--master URL] [--as-of TIME]

DATA_DIR holds the layer tables as ``<name>.parquet``. Without ``--out`` the
first N rows are shown; with it the result is written there as Parquet.
Jobs that stamp a load time stamp the current time, or TIME (ISO, UTC unless it names a zone).
``python -m ledgerflow --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerflow.plans import (
    activity, audits, history, landing_jobs, mart, operator_jobs, receipts, receivables, refine_jobs, reports, resends, sampling,
    sink_jobs, statements, suspicions, withdrawals,
)
from ledgerflow.session import build_session
from ledgerflow.streaming import deliveries


def jobs() -> dict:
    found = {}
    for module in (landing_jobs, refine_jobs, mart, withdrawals, history, operator_jobs, sink_jobs, audits, resends, reports, statements,
                   activity, receipts, receivables, sampling, suspicions, deliveries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[4:]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run one billing job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--as-of")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    job = available[args.job]
    if args.as_of and "as_of" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} stamps no time")
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **({"as_of": args.as_of} if args.as_of else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
