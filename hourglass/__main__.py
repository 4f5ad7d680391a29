"""Command line: run one job over a folder of lake tables, or ingest archives.

    python -m hourglass run top_actors /data/lake_tables --show 10
    python -m hourglass run events_per_day /data/lake_tables --out /data/reports/events_per_day
    python -m hourglass ingest --base-url https://host/archives --first-day 2025-02-03 \\
        --last-day 2025-02-17 --root s3a://bucket/lake

With ``spark-submit``, pass this file's path followed by the same arguments.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from hourglass import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="hourglass")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a folder of lake tables")
    run.add_argument("job", choices=sorted(available_jobs()))
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here as Parquet, replacing it")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    ingest = sub.add_parser("ingest", help="fetch hourly archives and build bronze, silver and gold")
    ingest.add_argument("--base-url", required=True)
    ingest.add_argument("--first-day", required=True)
    ingest.add_argument("--last-day", required=True)
    ingest.add_argument("--root", required=True, help="lake root for bronze, silver and gold")
    ingest.add_argument("--hours", type=int, nargs="+", choices=range(24), default=list(range(24)), metavar="HOUR",
                        help="UTC hours to fetch of each day (default: all)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"hourglass-{args.command}").getOrCreate()
    if args.command == "run":
        result = available_jobs()[args.job](spark, args.folder)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    else:
        from hourglass.plans.bronze import manifest
        from hourglass.plans.ingest import archives_to_gold
        from hourglass.plans.lake import Lake
        urls = manifest(spark, args.base_url, args.first_day, args.last_day, args.hours)
        archives_to_gold(spark, urls, Lake(args.root)).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
