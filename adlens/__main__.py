"""Run a named query over a folder of tables and write its result.

    python -m adlens region_funnel_strict /data/adlogs /out/region --format parquet
    python -m adlens --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from adlens.plans import queries


def available() -> dict:
    """Named queries of ``adlens.plans.queries`` taking ``(spark, base_dir)``."""
    return {
        name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    """Parse arguments, then list the queries or run one."""
    found = available()
    parser = argparse.ArgumentParser(prog="adlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="output path (omit to print a preview)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--list", action="store_true", help="list query names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name, fn in sorted(found.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.query not in found or not args.base_dir:
        parser.error("give a known query name and the table folder (see --list)")
    spark = SparkSession.builder.appName(f"adlens-{args.query}") \
        .config("spark.sql.codegen.hugeMethodLimit", "8000").getOrCreate()
    df = found[args.query](spark, args.base_dir)
    if args.out:
        df.write.mode(args.mode).format(args.format).save(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
