"""Run one job over a folder of tables from the command line.

    python -m docmart JOB FOLDER [--out PATH] [--show N] [--master local[8]]

With ``--out`` the result is written as Parquet; otherwise its first rows
are printed.  ``python -m docmart --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from docmart.plans import crawl, ingest, load, marts, pipeline, reports, warehouse


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in (marts, load, reports, crawl, ingest, warehouse, pipeline):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "base"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="docmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from docmart.session import build_session

    spark = build_session(args.master)
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
