"""Run one job from the command line and print its result.

    python -m examflow <job> <folder of input tables> [--target F] [--show N] [--master URL]

A refresh keeps its tables in the folder `--target`, replacing those of the last
run; ``python -m examflow show <table> --target F`` prints one of them.  A job
that fails ends with a non-zero exit code.

<job> is any job function of the ``examflow.plans`` modules taking
(spark, folder), e.g. ``refresh_lenient`` or ``gold_by_state_lenient``;
``python -m examflow --list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from examflow.plans import bronze, candidates, drift, gold, insights, pipelines, places, profiling, quality, silver
from examflow.sinks.layers import LayerStore

_MODULES = (bronze, silver, gold, insights, places, candidates, drift, quality, pipelines, profiling)


def jobs() -> dict:
    """Job name to function, for every public (spark, tables) function of the plans."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables"]:
                found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m examflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--target", default=None, help="folder that keeps a refresh's tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return 0
    from examflow.session import build_session, ship_package

    spark = build_session(args.master)
    ship_package(spark)
    store = LayerStore(spark, args.target) if args.target else None
    if args.job == "show":
        if store is None:
            parser.error("show needs --target")
        result = store.read(args.tables)
    elif store is not None:
        result = jobs()[args.job](spark, args.tables, store=store)
    else:
        result = jobs()[args.job](spark, args.tables)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
