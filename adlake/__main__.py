"""Run one job from the command line.

    python -m adlake <job> <tables_dir> [--out PATH] [--show N]
    python -m adlake daily <folder> --history PATH --manifest PATH --out PATH [--tables]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to PATH.  ``python -m adlake --list`` prints the job names.

``daily`` imports the new workbooks of a folder into a lasting history and publishes
the report's tables under ``--out``.  With ``--tables`` the folder holds the tables
``queue_files`` and ``sheet_rows`` instead of workbooks.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from adlake.plans import importer, jobs, report
from adlake.session import build_session
from adlake.sources.tables import queue_files, sheet_rows


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"])


def session() -> SparkSession:
    """The session that spark-submit set up, with its master and settings, else a local one."""
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return build_session()


def daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.tables:
        queue, sheets = queue_files(spark, args.tables_dir), sheet_rows(spark, args.tables_dir)
    else:
        queue, sheets = importer.read_folder(spark, args.tables_dir, args.manifest)
    return report.run_daily_report(spark, queue, sheets, args.history, args.manifest, args.out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--history", help="daily: the folder of stored snapshots")
    parser.add_argument("--manifest", help="daily: the folder that records imported files")
    parser.add_argument("--tables", action="store_true", help="daily: the folder holds tables, not workbooks")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job == "daily":
        if not (args.tables_dir and args.history and args.manifest and args.out):
            parser.error("daily needs a folder, --history, --manifest and --out")
        daily(session(), args).show(truncate=False)
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    spark = session()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
