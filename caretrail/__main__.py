"""Command line: run a job over a landing folder, or a streaming ingest, on Spark.

    python -m caretrail list
    python -m caretrail run JOB TABLES_DIR [--out PATH] [--show N] [--checkpoint-dir DIR]
    python -m caretrail ingest-csv FOLDER WAREHOUSE_DIR
    python -m caretrail daily-run TABLES_DIR WAREHOUSE_DIR [--run-id ID] [--checkpoint-dir DIR]
    python -m caretrail ingest-files LANDING_DIR BRONZE_DIR CHECKPOINT_DIR
    python -m caretrail ingest-hl7 INBOX_DIR BRONZE_DIR CHECKPOINT_DIR

``run`` writes the job's result as Parquet to ``--out`` (replacing it) or prints
its first rows. Jobs that store tables write under ``spark.checkpoint.dir``,
which ``--checkpoint-dir`` sets. ``ingest-csv`` adds the new records of a folder
of CSV files to the bronze table of a lasting warehouse. ``daily-run`` takes the files
that landed since its last run and brings all layers of such a warehouse up to date.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys


def batch_jobs() -> dict:
    from caretrail.plans import daily, erasure, history, identity, jobs, ledger, messages, records, remask, reports, returns, signals, wards

    found = {}
    for module in (jobs, daily, records, reports, messages, history, wards, identity, remask, returns, signals, ledger, erasure):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _session(checkpoint_dir: str | None):
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName("caretrail").config("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caretrail", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run a batch job over a landing folder")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--checkpoint-dir")
    csv = sub.add_parser("ingest-csv", help="add the new records of a folder of CSV files to bronze")
    csv.add_argument("folder")
    csv.add_argument("warehouse_dir")
    day = sub.add_parser("daily-run", help="take newly landed files through all layers of a lasting warehouse")
    day.add_argument("tables_dir")
    day.add_argument("warehouse_dir")
    day.add_argument("--run-id", default=f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}")
    day.add_argument("--checkpoint-dir")
    for name in ("ingest-files", "ingest-hl7"):
        s = sub.add_parser(name, help="take every new landed file into bronze, then stop")
        s.add_argument("source_dir")
        s.add_argument("bronze_dir")
        s.add_argument("checkpoint_dir")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(batch_jobs().items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0

    if args.command == "run":
        jobs = batch_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        spark = _session(args.checkpoint_dir)
        result = jobs[args.job](spark, args.tables_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0

    if args.command == "daily-run":
        from caretrail.plans import daily, inputs
        from caretrail.sources.storage import Warehouse

        spark = _session(args.checkpoint_dir)
        landed, policy = inputs.feed(spark, args.tables_dir, spread=False), inputs.policy(spark, args.tables_dir)
        run = daily.next_daily_run(spark, landed, Warehouse(args.warehouse_dir), policy, args.run_id)
        print(f"{run.ingested} rows ingested, {run.silver} stays in silver")
        return 0

    spark = _session(None)
    if args.command == "ingest-csv":
        from caretrail.plans.layers import ingest_csv_folder
        from caretrail.sources.storage import Warehouse

        print(f"{ingest_csv_folder(spark, args.folder, Warehouse(args.warehouse_dir))} rows ingested")
        return 0

    if args.command == "ingest-files":
        from caretrail.streaming.files import ingest_new_files

        ingest_new_files(spark, args.source_dir, args.bronze_dir, args.checkpoint_dir)
    else:
        from caretrail.streaming.messages import ingest_hl7_stream

        ingest_hl7_stream(spark, args.source_dir, args.bronze_dir, args.checkpoint_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
