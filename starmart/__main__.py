"""Command line: run the daily load, a backfill or any report job.

    python -m starmart daily-load --source /data/shop --warehouse /wh/shop --day 2024-05-12
    python -m starmart backfill   --source /data/shop --warehouse /wh/shop
    python -m starmart report revenue_by_country_month --source /data/shop --out /out/rev

Under spark-submit the session comes from the cluster settings; the
warehouse and output folders must be on storage every executor reaches.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starmart.plans import analytics, hierarchies, quality, sales, star_reports
from starmart.plans import pipeline
from starmart.sources.tables import Sources, parse_day
from starmart.sources.warehouse import Warehouse

REPORT_MODULES = (star_reports, sales, quality, hierarchies, analytics)


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starmart")
    sub = p.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily-load", help="load one landing day into a warehouse")
    d.add_argument("--source", required=True)
    d.add_argument("--warehouse", required=True)
    d.add_argument("--day", required=True)
    b = sub.add_parser("backfill", help="load every landing day not loaded yet")
    b.add_argument("--source", required=True)
    b.add_argument("--warehouse", required=True)
    r = sub.add_parser("report", help="run a report job and write its rows as Parquet")
    r.add_argument("name")
    r.add_argument("--source", required=True)
    r.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"starmart {args.command}").getOrCreate()
    src = Sources(spark, args.source)
    if args.command == "daily-load":
        rows = pipeline.daily_load(src, Warehouse(spark, args.warehouse), parse_day(args.day))
        print(f"loaded {args.day}: {rows.count()} fact rows")
    elif args.command == "backfill":
        wh = Warehouse(spark, args.warehouse)
        pipeline.backfill(src, wh)
        print(f"loaded days: {', '.join(str(d) for d in wh.loaded_days())}")
    else:
        find_report(args.name)(spark, args.source).write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
