"""Command line: run one job over a folder of base tables and store its result.

    spark-submit -m tickwise hourly_performance /data/tables /data/out/hourly
    python -m tickwise alert_feed /data/tables /data/out/alerts --as-of 2026-03-31T23:59:59Z

A job name is a function ``<name>_job`` of ``tickwise.plans.jobs``,
``tickwise.plans.refresh`` or ``tickwise.streaming.jobs``. The result is written as Parquet to the output
folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickwise.plans import jobs, refresh
from tickwise.streaming import jobs as stream_jobs


def resolve(name: str):
    for module in (jobs, refresh, stream_jobs):
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. hourly_performance")
    parser.add_argument("tables", help="folder holding the base tables")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--as-of", help="evaluation instant (ISO-8601, UTC when no offset)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tickwise-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set("tickwise.as_of", args.as_of)
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
