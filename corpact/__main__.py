"""Command line: run a job over a folder of tables.

    python -m corpact adjust --tables /data/tables
    python -m corpact audit-summary --tables /data/tables --show 20

Jobs that write put their output under the folder named by
``spark.checkpoint.dir`` (see :func:`corpact.plans.jobs.job_root`); reports
are written to ``--out`` as Parquet when given, else a few rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from corpact.plans import adjust, audit, bars, incremental, jobs, refresh

COMMANDS = {
    "clean": jobs.clean_price_bars_job,
    "adjust": jobs.adjust_prices_job,
    "adjust-watchlist": jobs.adjust_requested,
    "adjust-incremental": incremental.adjust_prices_incremental,
    "audit": jobs.audit_actions_job,
    "audit-watchlist": jobs.audit_requested,
    "refresh": jobs.refresh_actions_job,
    "refresh-and-adjust": jobs.refresh_and_adjust,
    "refresh-and-audit": jobs.refresh_and_audit,
    "export-bars": jobs.export_adjusted_bars,
    "export-store": jobs.export_action_store,
    "export-log": jobs.export_audit_log,
    "hfq": adjust.hfq_prices,
    "qfq": adjust.qfq_prices,
    "audit-summary": audit.audit_summary,
    "bar-key-violations": bars.bar_key_violations,
    "refresh-status": refresh.refresh_status,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="corpact", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=10, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"corpact-{args.command}").getOrCreate()
    result = COMMANDS[args.command](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
