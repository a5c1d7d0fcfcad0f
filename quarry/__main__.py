"""Run one named job: ``python -m quarry <job> <data_dir> [--out FOLDER] [--rows N]``.

The job is looked up by name among the public functions of the
``quarry.plans`` and ``quarry.streaming`` modules.  Without ``--out`` the
first rows are printed; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import DataFrame

import quarry.plans
import quarry.streaming
from quarry.session import build_session


def find_jobs() -> dict:
    """Public functions of the plan and streaming modules that take
    (spark, data_dir, ...) and return a DataFrame."""
    jobs = {}
    for package in (quarry.plans, quarry.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                sig = inspect.signature(fn)
                returns = sig.return_annotation
                if (fn.__module__ == module.__name__ and not name.startswith("_")
                        and list(sig.parameters)[:2] == ["spark", "data_dir"]
                        and returns in ("DataFrame", DataFrame)):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = find_jobs()
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs), metavar="job")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(app=f"quarry-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
