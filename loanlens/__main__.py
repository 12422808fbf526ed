"""Run one job from the command line and write its result as parquet.

    python -m loanlens JOB BASE_DIR OUT_DIR [--master local[*]] [--checkpoint-dir DIR]
    python -m loanlens --list

``BASE_DIR`` holds one ``<table>.parquet`` per raw table. On a cluster, submit
with ``spark-submit -m loanlens`` style wrappers or call the job functions
from your own application; ``--master`` is only used when no session exists.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from loanlens.plans import balances, borrowers, cleaning, features, model, profiles, risk, streams

_MODULES = (cleaning, borrowers, balances, profiles, risk, features, model, streams)


def jobs() -> dict[str, object]:
    """Every public job of the plan modules: functions of (spark, base_dir)
    returning a DataFrame."""
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                sig = inspect.signature(fn)
                if list(sig.parameters) == ["spark", "base_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints when the session has none")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.base_dir and args.out_dir):
        parser.error("JOB, BASE_DIR and OUT_DIR are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see --list")
    from loanlens.session import build_session

    spark = build_session(args.master, f"loanlens-{args.job}", args.shuffle_partitions, args.checkpoint_dir)
    registry[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
