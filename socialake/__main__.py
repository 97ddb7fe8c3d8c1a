"""Run one job from the command line: ``python -m socialake <job> <root> [--param value ...]``.

The result is shown (``--show N``) or written as Parquet (``--output PATH``). Parameters
after the root are passed to the job as keyword arguments, for example
``python -m socialake run_daily /data/raw --ds 2024-04-30 --as_of 2024-05-01T00:00:00+00:00``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from socialake.plans import analytics, daily, models, operations, warehouse
from socialake.session import build_session
from socialake.streaming import jobs as streaming

MODULES = (analytics, operations, daily, warehouse, models, streaming)


def jobs() -> dict:
    """Every public job of ``(spark, root, ...)`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="socialake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name; omit to list the jobs")
    parser.add_argument("root", nargs="?", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args, extra = parser.parse_known_args(argv)
    registry = jobs()
    if not args.job:
        for name in sorted(registry):
            print(f"{name}: {(registry[name].__doc__ or '').strip().splitlines()[0] if registry[name].__doc__ else ''}")
        return 0
    if args.job not in registry or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root")
    params = {}
    for key, value in zip(extra[::2], extra[1::2]):
        params[key.lstrip("-")] = value
    spark = build_session(f"socialake-{args.job}", master=args.master)
    result = registry[args.job](spark, args.root, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
