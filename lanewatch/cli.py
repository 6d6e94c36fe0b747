"""Command line: run one named query over a tables folder and store or show its result.

    python -m lanewatch list
    python -m lanewatch run lane_pollution_mean --tables /data/tables --out /data/out/pollution
    python -m lanewatch run run_sliding_profile --tables /data/tables --show 20

Queries are the functions of :mod:`lanewatch.plans` taking ``(spark, tables_dir)``.
"""

from __future__ import annotations

import argparse
import inspect

from lanewatch.plans import aggregates, readings, reports, streams, trace

PLAN_MODULES = [aggregates, readings, trace, reports, streams]


def available_queries() -> dict:
    """Every public plan function taking ``(spark, tables_dir)``, by name."""
    out = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "tables_dir"] and rest_optional:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lanewatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result as parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    from lanewatch.session import build_session

    spark = build_session(f"lanewatch-{args.query}", args.master)
    result = queries[args.query](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
