"""Run one job from the command line.

    python -m starloom revenue.revenue_cube /data/warehouse
    python -m starloom activity.plays_per_hour /data/warehouse --out /data/reports/plays_per_hour
    python -m starloom --list

The job is ``<module>.<function>`` from ``starloom.plans`` (or
``starloom.streaming``); it is called with the session and the data folder.
With ``--out`` the result is written as Parquet, otherwise its first rows
are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from starloom.session import build_session

PACKAGES = ("starloom.plans", "starloom.streaming")


def jobs() -> dict[str, object]:
    """Every public ``(spark, root, ...)`` function of the job modules."""
    found = {}
    for pkg_name in PACKAGES:
        pkg = importlib.import_module(pkg_name)
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{pkg_name}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                params = list(inspect.signature(fn).parameters)
                if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                    found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="<module>.<function>, e.g. revenue.revenue_cube")
    parser.add_argument("root", nargs="?", help="data folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = build_session(f"starloom {args.job}", master=args.master)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
