"""Run one job from the command line.

    python -m comment_pulse top_accounts_by_sentiment /data/tables --show 10
    python -m comment_pulse standin_scored /data/tables --out /data/out/index

The job name is any ``run_<name>`` function of the ``comment_pulse.plans``
modules.  Without ``--out`` the first rows are printed untruncated; with it
the result is written as Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

PLAN_MODULES = ("crawl", "index", "reports", "training", "validation", "streaming_jobs", "application", "selection")


def find_job(name: str) -> Callable:
    """The ``run_<name>`` function of the plans modules."""
    for module in PLAN_MODULES:
        job = getattr(importlib.import_module(f"comment_pulse.plans.{module}"), f"run_{name}", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m comment_pulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. top_accounts_by_sentiment")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    from comment_pulse.session import build_session

    job = find_job(args.job)
    spark = build_session(f"comment-pulse-{args.job}", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
