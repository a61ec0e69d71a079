"""Run the jobs from the command line.

    spark-submit --py-files clickflow.zip clickflow/__main__.py daily \\
        --landing s3://bucket/landing --out s3://bucket/warehouse --batch 1734393600000 \\
        [--listing s3://bucket/landing] [--procedure-landing s3://bucket/procedure]
    python -m clickflow backfill --landing ... --out ... --first ... --last ...
    python -m clickflow ingest --landing ... --out ... --checkpoint ... [--feed procedure]
    python -m clickflow weather --csv-root s3://bucket/weather --year 2024
    python -m clickflow audit --checks s3://bucket/checks [--batch ... --state ...]

Each command prints its result rows (audits, reports) as JSON lines.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.audit import audit_report, label_audit_rows
from clickflow.operators.extremes import describe_extremes, extreme_readings
from clickflow.plans import jobs
from clickflow.sources.feeds import list_landing_files, read_check_files, read_yearly_csv
from clickflow.streaming import ingest


def _print(df: DataFrame) -> None:
    for line in df.toJSON().toLocalIterator():
        print(line)


def _listing(spark: SparkSession, args: argparse.Namespace, batch: str | None = None):
    return list_landing_files(spark, args.listing or args.landing, batch)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickflow", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="gate, build, store and audit one landing folder")
    daily.add_argument("--landing", required=True)
    daily.add_argument("--out", required=True)
    daily.add_argument("--batch", required=True)
    daily.add_argument("--listing", help="landing area to inventory (default: --landing)")
    daily.add_argument("--procedure-landing")

    backfill = sub.add_parser("backfill", help="run the daily job for every ready folder in a span")
    backfill.add_argument("--landing", required=True)
    backfill.add_argument("--out", required=True)
    backfill.add_argument("--first", required=True)
    backfill.add_argument("--last", required=True)
    backfill.add_argument("--listing")

    inc = sub.add_parser("ingest", help="ingest new landing files into the log")
    inc.add_argument("--landing", required=True)
    inc.add_argument("--out", required=True)
    inc.add_argument("--checkpoint", required=True)
    inc.add_argument("--feed", choices=sorted(ingest.FEEDS), default="click")

    weather = sub.add_parser("weather", help="count a year's readings and report the extremes")
    weather.add_argument("--csv-root", required=True)
    weather.add_argument("--year", type=int)

    audit = sub.add_parser("audit", help="stored check files side by side (one batch: advance the cursor)")
    audit.add_argument("--checks", required=True, help="folder of stored check files")
    audit.add_argument("--batch")
    audit.add_argument("--state", help="folder that keeps the cursor (with --batch)")

    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"clickflow-{args.command}").getOrCreate()

    if args.command == "daily":
        files = _listing(spark, args, args.batch)
        _print(jobs.run_daily(spark, files, args.landing, args.out, args.batch, args.procedure_landing))
    elif args.command == "backfill":
        _print(jobs.click_batch_backfill(spark, _listing(spark, args), args.landing, args.out, args.first, args.last))
    elif args.command == "ingest":
        ingest.ingest_new_files(spark, args.landing, args.out, args.checkpoint, args.feed)
        _print(ingest.ingested_row_counts(spark, args.out, args.feed))
    elif args.command == "audit":
        rows = read_check_files(spark, args.checks)
        if args.batch:
            _print(jobs.audit_check(spark, rows, args.batch, args.state))
        else:
            _print(audit_report(label_audit_rows(rows)))
    else:
        readings = read_yearly_csv(spark, args.csv_root, args.year)
        count = readings.count()
        print(json.dumps({"reading_count": count}))
        _print(describe_extremes(extreme_readings(readings)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
