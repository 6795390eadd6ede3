"""Run one job from the command line.

    spark-submit --conf spark.checkpoint.dir=<shared folder> -m tillroll JOB ROOT [--show N]
                 [--write FOLDER]
    python -m tillroll --list

JOB is a job name from ``tillroll.plans.jobs`` or ``tillroll.streaming.feeds``;
ROOT is the folder holding the store tables. ``--write`` saves the result as
Parquet in a new folder (it must not exist yet); otherwise ``--show`` rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import jobs
from tillroll.streaming import feeds


def available() -> dict:
    found = {}
    for module in (jobs, feeds):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--write")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    from tillroll.session import build_session
    spark = build_session(app_name=f"tillroll-{args.job}")
    result = table[args.job](spark, args.root)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
