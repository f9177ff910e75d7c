"""Command line for the scheduled jobs.

    python -m stridelake.cli nightly  --tables <folder> [--as-of 2026-12-31] [--warehouse <folder>]
    python -m stridelake.cli backfill --tables <folder>
    python -m stridelake.cli build    --tables <folder>
    python -m stridelake.cli query    --tables <folder> --sql "SELECT * FROM training_load"

``--tables`` holds the raw and landing tables (``<name>.parquet``). Jobs leave their tables
in ``--warehouse`` (by default a folder under ``spark.checkpoint.dir`` that belongs to
``--tables``), where the next night builds on them and ``query`` reads them. The exit
status is 1 when any quality rule fails (after every table has been written), 0 otherwise.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from stridelake.operators import quality
from stridelake.plans import queries as Q
from stridelake.plans.versions import versions_of
from stridelake.session import build_session
from stridelake.sources.sql_tables import query_versions


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stridelake")
    parser.add_argument("job", choices=["nightly", "backfill", "build", "query"])
    parser.add_argument("--tables", required=True)
    parser.add_argument("--as-of", default="2026-12-31")
    parser.add_argument("--warehouse")
    parser.add_argument("--sql", default="SELECT * FROM quality_report")
    args = parser.parse_args(argv)
    as_of = dt.date.fromisoformat(args.as_of)
    spark = build_session("stridelake-" + args.job)
    warehouse = args.warehouse or versions_of(spark, args.tables).root
    if args.job == "query":
        query_versions(spark, warehouse, args.sql).show(truncate=False)
        return 0
    if args.job == "build":
        Q.build_warehouse(spark, args.tables, as_of, warehouse).show(truncate=False)
        return 0
    job = Q.nightly_sync_and_build if args.job == "nightly" else Q.backfill_and_build
    report = job(spark, args.tables, as_of, warehouse)
    report.show(truncate=False)
    print(f"tables: {warehouse}")
    return 0 if quality.report_passed(report) else 1


if __name__ == "__main__":
    sys.exit(main())
