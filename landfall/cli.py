"""Run one landfall job and write its result.

    python -m landfall <job> --root <tables folder> --out <output folder> [--format parquet]
    spark-submit landfall/__main__.py <job> --root ... --out ...

The session comes from the environment (``spark-submit`` settings, or a local
session when run with plain ``python``). Jobs that write table versions keep
them under ``spark.checkpoint.dir``; set it to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from landfall.plans import arrivals_weather, checked, cities, demand, estimates, feeds, geography, history, integrity, loads, merging, stored_reports
from landfall.sources import requests
from landfall.streaming import loads as stream_loads
from landfall.streaming import monitors

MODULES = [
    arrivals_weather, stored_reports, estimates, integrity, geography, feeds, loads, cities, demand,
    history, merging, checked,
    requests, stream_loads, monitors,
]

# Module-level functions of the form job(spark, root, ...) -> DataFrame that are not jobs.
NOT_JOBS = {"read_stored", "stored_tables", "seed_cities"}


def jobs() -> dict[str, object]:
    """Every job function of the plan, request and streaming modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            if (
                code is None
                or getattr(fn, "__module__", None) != module.__name__
                or name.startswith("_")
                or name in NOT_JOBS
            ):
                continue
            if code.co_varnames[:2] == ("spark", "root"):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="landfall", description="Run a landfall job.")
    parser.add_argument("job", choices=sorted(available), help="job to run")
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--store", help="lasting folder for table versions, so that runs build on each other (loads and streams)")
    args = parser.parse_args(argv)
    job = available[args.job]
    if args.store and "store" not in job.__code__.co_varnames[: job.__code__.co_argcount]:
        parser.error(f"{args.job} keeps no tables")

    spark = SparkSession.builder.appName(f"landfall-{args.job}").getOrCreate()
    result = job(spark, args.root, **({"store": args.store} if args.store else {}))
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
