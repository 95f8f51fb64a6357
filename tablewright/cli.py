"""Command line: run the pipeline or any report under ``spark-submit``.

    spark-submit --py-files tablewright.zip tablewright/cli.py full-refresh \\
        --landing s3://hr/landing --work s3://hr/work --postgres-env
    python -m tablewright report department_summary --tables s3://hr/tables --out s3://hr/out

The session comes from ``spark-submit`` (master, resources, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import (changes, clean, etl, events, landing, manifest, records, roster,
                               workforce)
from tablewright.session import build_session
from tablewright.sources import jdbc

Job = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Job] = {
    "clean_employee_records": clean.clean_employee_records,
    "null_profile": clean.null_profile_report,
    "duplicate_id_report": clean.duplicate_id_report,
    "column_profile": records.column_profile_report,
    "conflicting_duplicates_report": records.conflicting_duplicates_report,
    "records_quality_rules": records.records_quality_rules,
    "late_arrivals_report": records.late_arrivals_report,
    "department_reference_check": workforce.department_reference_check,
    "department_summary": workforce.department_summary,
    "latest_record_per_employee": workforce.latest_record_per_employee,
    "department_history": workforce.department_history,
    "transfer_matrix": workforce.transfer_matrix,
    "late_event_report": events.late_event_report,
    "duplicate_event_report": events.duplicate_event_report,
    "employee_upsert_merge": changes.employee_upsert_merge,
    "employee_scd2_history": changes.employee_scd2_history,
    "pending_landing_files": manifest.pending_landing_files,
    "landing_csv_strict_parse": landing.landing_csv_strict_parse,
    "landing_csv_quarantine": landing.landing_csv_quarantine,
    "landing_file_reconciliation": landing.landing_file_reconciliation,
    "roster_bad_rows": roster.roster_bad_rows,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablewright")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("full-refresh", help="extract, clean and publish in one run")
    refresh.add_argument("--landing", required=True, help="landing folder of extract CSVs")
    refresh.add_argument("--work", required=True, help="folder for the raw and clean stages")
    refresh.add_argument("--postgres-env", action="store_true",
                         help="publish to the PostgreSQL named by the environment")
    refresh.add_argument("--only", choices=["extract", "transform", "load"],
                         help="run this stage alone, on what the stages before it left")
    report = sub.add_parser("report", help="run one report and write it as Parquet")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True, help="folder of the input tables")
    report.add_argument("--out", required=True, help="Parquet output path (replaced)")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if args.command == "full-refresh":
        target = jdbc.postgres_from_env() if args.postgres_env else etl.default_target(spark)
        etl.full_refresh(spark, args.landing, args.work, target, only=args.only).show(
            truncate=False)
    else:
        REPORTS[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
