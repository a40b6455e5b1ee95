"""Command line for scheduled runs: ``python -m tarmac <command> ...`` (or via spark-submit).

Commands
  export   write the window extract of a source folder as the dated drop of a run date
  backfill build a warehouse version from every drop in a drop-records table
  refresh  apply the drops of a drop-records table on top of a warehouse version
  ingest   consume new upload files of an inbox through every layer (checkpointed)

Paths may be any Hadoop path. The session comes from the environment
(``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tarmac", description="Airline booking warehouse jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    e = sub.add_parser("export", help="write the window extract as a dated CSV drop")
    e.add_argument("--sources", required=True, help="folder holding the six booking source tables")
    e.add_argument("--bucket", required=True, help="folder receiving the MM-DD-YYYY.csv drop")
    e.add_argument("--run-date", default=None, help="run date YYYY-MM-DD (default: today)")
    b = sub.add_parser("backfill", help="build a warehouse version from every drop")
    b.add_argument("--drop-records", required=True, help="Parquet table of drop records")
    b.add_argument("--out", required=True, help="folder of the new version")
    r = sub.add_parser("refresh", help="apply drops on top of a warehouse version")
    r.add_argument("--drop-records", required=True, help="Parquet table of drop records to apply")
    r.add_argument("--state", required=True, help="folder of the current warehouse version")
    r.add_argument("--out", required=True, help="folder of the new version")
    i = sub.add_parser("ingest", help="consume new upload files of an inbox")
    i.add_argument("--inbox", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--warehouse", required=True)
    i.add_argument("--archive", default=None, help="move consumed files here")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run one command; returns the folder written."""
    from tarmac.plans import warehouse as wh
    from tarmac.schemas import DROP_RECORDS
    from tarmac.session import prepare_session

    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tarmac-{args.command}").getOrCreate()
    prepare_session(spark)
    if args.command == "export":
        from tarmac.jobs.extract import window_extract
        from tarmac.sources.csv_drop import publish_drop

        run_date = dt.date.fromisoformat(args.run_date) if args.run_date else dt.date.today()
        return publish_drop(window_extract(spark, args.sources), args.bucket, run_date)
    if args.command == "backfill":
        records = spark.read.schema(DROP_RECORDS).parquet(args.drop_records)
        return wh.backfill(records, args.out).root
    if args.command == "refresh":
        records = spark.read.schema(DROP_RECORDS).parquet(args.drop_records)
        return wh.refresh(records, args.state, args.out).root
    from tarmac.streaming.ingest import committed_versions, ingest_incremental

    ingest_incremental(spark, args.inbox, args.checkpoint, args.warehouse, archive_dir=args.archive)
    return f"{args.warehouse}/v{committed_versions(spark, args.warehouse)[-1]}"


if __name__ == "__main__":
    print(main(sys.argv[1:]))
