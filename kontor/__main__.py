"""Run one job of ``kontor.plans`` and write its result.

    python -m kontor JOB TABLES_DIR OUTPUT [--format parquet|csv] [--master URL]
    python -m kontor --list

``TABLES_DIR`` holds one ``<table>.parquet`` per table; ``OUTPUT`` must not
exist yet. Without ``--master`` the job joins the active Spark session (as
under ``spark-submit``, with the cluster's settings); ``--master`` starts a
session of its own, for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from kontor.plans import anomalies, contracts, inventory, io, matching, payments, quality, sourcing, stock_history

MODULES = (anomalies, contracts, inventory, io, matching, payments, quality, sourcing, stock_history)


def jobs() -> dict[str, object]:
    """Every public job ``job(spark, tables_dir) -> DataFrame`` of the plans."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "tables_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kontor", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see --list")

    from pyspark.sql import SparkSession

    from kontor.session import build_session

    spark = build_session(master=args.master) if args.master else SparkSession.builder.getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
