"""Command line: run a pipeline job or write a report.

    python -m salesflow daily-run --raw RAW --root ROOT --database DB --as-of "2026-01-01 00:00:00"
    python -m salesflow standardize --raw RAW --out OUT [--csv]
    python -m salesflow validate --standardized IN --clean OUT --quarantine Q --as-of TS [--run-date D]
    python -m salesflow aggregate --clean IN --gold OUT
    python -m salesflow publish --clean IN --gold IN --database DB
    python -m salesflow publish-warehouse --clean IN --gold IN [--target DATASET=SCHEMA.TABLE] [--jdbc-url URL --jdbc-properties FILE]
    python -m salesflow report NAME --tables DIR --out OUT

``--raw`` is a Parquet dataset of landed rows, or with ``--csv`` a folder of
header CSV files bound by each file's header. Reports are the functions of
``salesflow.plans.reports``; their result is written as Parquet.
"""

from __future__ import annotations

import argparse
import json
from pathlib import Path

from salesflow.plans import csv_jobs, jobs, reports
from salesflow.session import build_session
from salesflow.sinks.tables import Connection


def _raw(spark, path: str, is_csv: bool):
    if is_csv:
        return csv_jobs.scan_folder(spark, path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="salesflow")
    sub = p.add_subparsers(dest="cmd", required=True)
    s = sub.add_parser("standardize")
    s.add_argument("--raw", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--csv", action="store_true")
    v = sub.add_parser("validate")
    v.add_argument("--standardized", required=True)
    v.add_argument("--clean", required=True)
    v.add_argument("--quarantine", required=True)
    v.add_argument("--as-of", required=True)
    v.add_argument("--run-date")
    a = sub.add_parser("aggregate")
    a.add_argument("--clean", required=True)
    a.add_argument("--gold", required=True)
    pub = sub.add_parser("publish")
    pub.add_argument("--clean", required=True)
    pub.add_argument("--gold", required=True)
    pub.add_argument("--database", required=True)
    w = sub.add_parser("publish-warehouse")
    w.add_argument("--clean", required=True)
    w.add_argument("--gold", required=True)
    w.add_argument("--target", action="append", default=[], metavar="DATASET=SCHEMA.TABLE")
    w.add_argument("--jdbc-url")
    w.add_argument("--jdbc-properties", help="JSON file with the driver's properties, such as user and password")
    d = sub.add_parser("daily-run")
    d.add_argument("--raw", required=True)
    d.add_argument("--csv", action="store_true")
    d.add_argument("--root", required=True)
    d.add_argument("--database", required=True)
    d.add_argument("--as-of", required=True)
    d.add_argument("--run-date")
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    args = p.parse_args(argv)

    spark = build_session()
    if args.cmd == "standardize":
        result = {"rows": jobs.standardize_job(spark, _raw(spark, args.raw, args.csv), args.out)}
    elif args.cmd == "validate":
        result = jobs.validate_job(spark, args.standardized, args.clean, args.quarantine, args.as_of, args.run_date)
    elif args.cmd == "aggregate":
        result = jobs.aggregate_job(spark, args.clean, args.gold)
    elif args.cmd == "publish":
        result = jobs.publish_job(spark, args.clean, args.gold, args.database)
    elif args.cmd == "publish-warehouse":
        properties = json.loads(Path(args.jdbc_properties).read_text()) if args.jdbc_properties else {}
        connection = Connection(args.jdbc_url, properties) if args.jdbc_url else None
        targets = dict(t.split("=", 1) for t in args.target)
        result = jobs.publish_warehouse_job(spark, args.clean, args.gold, targets, connection)
    elif args.cmd == "daily-run":
        jobs.ensure_database(spark, args.database, f"{args.root}/warehouse")
        result = dict(
            jobs.daily_run(spark, _raw(spark, args.raw, args.csv), jobs.Layout(args.root), args.database,
                           args.as_of, args.run_date)
        )
    else:
        getattr(reports, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
        result = {"written": args.out}
    print(json.dumps(result))


if __name__ == "__main__":
    main()
