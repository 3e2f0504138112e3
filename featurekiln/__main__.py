"""Run one catalog job or report over a folder of tables.

    python -m featurekiln QUERY TABLES_DIR [--show N] [--out PATH]

QUERY is any function of ``featurekiln.plans.catalog`` or
``featurekiln.streaming.catalog`` taking (spark, tables_dir).  The result is
shown (first N rows) or written to PATH as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featurekiln.plans import catalog
from featurekiln.streaming import catalog as streaming_catalog

_HELPERS = {"read_table", "log_tables", "activity_tables", "feature_table", "fresh_store"}


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Catalog functions by name."""
    found = {}
    for module in (catalog, streaming_catalog):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="featurekiln", description="Run a feature-store job over a folder of tables.")
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to show (0: none)")
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"featurekiln-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
