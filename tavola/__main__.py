"""Run one job from the command line (also under spark-submit).

    python -m tavola list
    python -m tavola runner_scorecard /data/tables --show 20
    python -m tavola delivery_report /data/tables --out /shared/reports/delivery-2027-01-09

A job's result is written as parquet to ``--out`` (a folder that must not
exist yet) or its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tavola.plans import analysis, build, cleaning, delivery, restaurant, streams
from tavola.session import build_session
from tavola.sources.sinks import write_new

JOB_MODULES = (cleaning, restaurant, delivery, analysis, build, streams)


def jobs() -> dict:
    """Every public job of (spark, data_dir) in the plans modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tavola", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: from spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    spark = build_session(args.master, app_name=f"tavola-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        write_new(result, args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
