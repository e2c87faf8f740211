"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m vitalflow``.

    python -m vitalflow daily --run-date 2026-12-15 --tables /warehouse/vitals \\
        --quarantine /warehouse/quarantine --temperature /landing/temperature \\
        --heart-rate /landing/heart_rate
    python -m vitalflow backfill --from-date 2026-12-01 --to-date 2026-12-07 \\
        --tables /warehouse/vitals --spo2 /landing/spo2

Feeds are named, so any subset can run.  Every input is resolved before the
first write.  Inputs are JSON Lines by default (malformed lines are kept and
rejected as ``corrupt``), or Parquet with ``--format parquet``.  Summary
tables live under ``--tables`` as ``temp_avg_day``, ``heart_rate_avg``,
``spo2_avg``, ``blood_pressure_avg`` and ``temp_avg_month``, each
day-partitioned.  The run report is printed as one JSON object per line.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from vitalflow.feeds import FEEDS, TEMPERATURE, FeedSpec
from vitalflow.plans import jobs, store
from vitalflow.sources.json_lines import read_json_feed


def _read(spark: SparkSession, path: str, spec: FeedSpec, fmt: str) -> DataFrame:
    if fmt == "json":
        return read_json_feed(spark, path, spec)
    return spark.read.schema(spec.schema).parquet(path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitalflow", description="Daily vital-sign summary jobs.")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="summarise one run day per feed and upsert the summary tables")
    daily.add_argument("--run-date", required=True)
    daily.add_argument("--tz", default="UTC")
    daily.add_argument("--tables", required=True, help="folder holding the summary tables")
    daily.add_argument("--quarantine", required=True, help="folder for rejected readings")
    daily.add_argument("--format", choices=["json", "parquet"], default="json")
    for name in FEEDS:
        daily.add_argument(f"--{name.replace('_', '-')}", dest=name, help=f"{name} readings (file, folder or glob)")
    backfill = sub.add_parser("backfill", help="recompute closed days of a date range and merge them")
    backfill.add_argument("--from-date", required=True)
    backfill.add_argument("--to-date", required=True)
    backfill.add_argument("--tz", default="UTC")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--format", choices=["json", "parquet"], default="json")
    for name in FEEDS:
        backfill.add_argument(f"--{name.replace('_', '-')}", dest=name, help=f"{name} readings (file, folder or glob)")
    monthly = sub.add_parser("monthly", help="upsert the month-to-date temperature row")
    monthly.add_argument("--run-date", required=True)
    monthly.add_argument("--tz", default="UTC")
    monthly.add_argument("--tables", required=True)
    monthly.add_argument("--format", choices=["json", "parquet"], default="json")
    monthly.add_argument("--temperature", required=True)
    words = sub.add_parser("word-count", help="count words in text files and save (word,count) lines")
    words.add_argument("--input", required=True)
    words.add_argument("--output", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> list[dict]:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"vitalflow-{args.command}").getOrCreate()
    work = store.new_work_dir(spark, args.command)
    if args.command == "daily":
        chosen = {name: getattr(args, name) for name in FEEDS if getattr(args, name)}
        if not chosen:
            raise SystemExit("name at least one feed, for example --temperature PATH")
        readings = {name: _read(spark, path, FEEDS[name], args.format) for name, path in chosen.items()}
        tables = {name: f"{args.tables.rstrip('/')}/{FEEDS[name].table}" for name in chosen}
        reports = jobs.daily_vitals(spark, readings, tables, args.run_date, args.tz, work, args.quarantine)
        out = [r.as_row() for r in reports]
    elif args.command == "backfill":
        chosen = {name: getattr(args, name) for name in FEEDS if getattr(args, name)}
        if not chosen:
            raise SystemExit("name at least one feed, for example --temperature PATH")
        readings = {name: _read(spark, path, FEEDS[name], args.format) for name, path in chosen.items()}
        tasks = [
            lambda n=name, df=df: jobs.backfill_days(
                spark, FEEDS[n], df, f"{args.tables.rstrip('/')}/{FEEDS[n].table}",
                args.from_date, args.to_date, args.tz, f"{work}/{n}",
            )
            for name, df in readings.items()
        ]
        days = jobs.run_concurrently(tasks)
        out = [{"feed": name, "days": len(d)} for name, d in zip(readings, days)]
    elif args.command == "monthly":
        feed = _read(spark, args.temperature, TEMPERATURE, args.format)
        table = f"{args.tables.rstrip('/')}/temp_avg_month"
        written = jobs.monthly_temperature(spark, feed, table, args.run_date, args.tz, work)
        out = [{"table": "temp_avg_month", "written": written}]
    else:
        lines = spark.read.text(args.input)
        _, distinct = jobs.word_count_job(lines, args.output, work)
        out = [{"distinct_words": distinct}]
    for row in out:
        print(json.dumps(row))
    return out


if __name__ == "__main__":
    main(sys.argv[1:])
