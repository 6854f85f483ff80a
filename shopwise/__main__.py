"""Run one job over a folder of tables: ``python -m shopwise JOB FOLDER [--out PATH] [--show N]``.

``python -m shopwise --list`` prints the available jobs. With ``--out`` the
result is written as Parquet to PATH; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from shopwise.plans import analytics, clickstream, funnel, ledger, loyalty, streams, tables, weekly_sales

_MODULES = (loyalty, ledger, weekly_sales, clickstream, funnel, analytics, tables, streams)


def jobs() -> dict:
    """Every public job of the plan modules: functions taking (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and len(params) == 2:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shopwise", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="by default as spark-submit or the cluster sets it")
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.folder:
        parser.error("give a job from --list and the folder holding its tables")
    from shopwise.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
