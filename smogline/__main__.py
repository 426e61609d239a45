"""Command line: run one query and show or save its result.

    spark-submit --py-files smogline.zip smogline/__main__.py monthly_trends /data/air --show 20
    python -m smogline label_readings /data/air --out /data/air_out/labelled

The name is a function of ``smogline.plans.queries`` (see the README table).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from smogline.plans import queries


def available() -> dict:
    """Public query functions: (spark, data_dir) -> DataFrame."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters) == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="smogline", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", help="query function name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing (default 20)")
    args = parser.parse_args(argv)

    registry = available()
    if args.query == "list":
        for name in sorted(registry):
            print(f"{name}: {(inspect.getdoc(registry[name]) or '').splitlines()[0]}")
        return 0
    if args.query not in registry or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data_dir; use 'list'")
    spark = SparkSession.builder.appName(f"smogline-{args.query}").getOrCreate()
    result = registry[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
