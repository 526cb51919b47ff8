"""Run one named job on a table folder and write its result.

    python -m tidemark list
    python -m tidemark run city_order_totals /data/shop /data/out/city_totals [--format parquet]

Jobs are the public functions of ``tidemark.plans`` modules that take
``(spark, table_dir)``.  The session comes from ``SparkSession.builder``,
so ``spark-submit`` settings (master, checkpoint folder, partitions) apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import tidemark.plans


def jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(tidemark.plans.__path__):
        if info.name.endswith("_sql"):
            continue
        mod = importlib.import_module(f"tidemark.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "table_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("table_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from pyspark.sql import SparkSession

    from tidemark.session import configure

    spark = configure(SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate())
    registry[args.job](spark, args.table_dir).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
