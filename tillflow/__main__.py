"""Run one job from the command line.

    python -m tillflow JOB TABLES_FOLDER [--output FOLDER] [--master URL] [--show N]

JOB is the name of a batch job (``tillflow.plans.jobs``) or a streaming job
(``tillflow.streaming.jobs``). The result is written as Parquet to
``--output`` (which must not exist yet), or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillflow.plans import jobs
from tillflow.session import build_session
from tillflow.streaming import jobs as streams


def available() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base"]:
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    known = available()
    parser = argparse.ArgumentParser(prog="python -m tillflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(known), metavar="JOB", help="job to run")
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: the cluster's)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"tillflow-{args.job}")
    result = known[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
