"""Daily runs over one lasting history.

Report files arrive day by day.  Each day is one run: it imports that day's files into
the history that the run before left, analyses the newest report among them and publishes
the result tables.  A log holds one row per finished run, so a call continues after the
last finished day, and days that are finished stay as they are.  A day counts as open
again when a file of it turns up that no run has seen.

The files of the open days tell which report dates may change.  All other dates are
condensed once per call, so a run reads the whole history only through that summary.
"""

from __future__ import annotations

import datetime
import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.plans import importer
from adlake.plans.report import condensed, publish_tables
from adlake.session import path_exists, remove_own_output, work_dir
from adlake.sources import history as store
from adlake.sources.queue import discover_reports, report_dates

RUN_SCHEMA = "n_imported bigint, report_date date, n_analysed bigint, n_dates bigint, n_rows bigint"
RUN_COLUMNS = ["run_date", "n_imported", "report_date", "n_analysed", "n_dates", "n_rows"]


def arrival_date(modified_at: str = "modified_at") -> Column:
    """The UTC date of a time, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(modified_at) / 86400).cast("int"))


def read_runs(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per finished run."""
    schema = f"{RUN_SCHEMA}, run_date date"
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema).select(*RUN_COLUMNS)
    return spark.read.schema(schema).parquet(log_path).select(*RUN_COLUMNS)


def open_days(spark: SparkSession, queue: DataFrame, manifest_path: str, log_path: str) -> list[datetime.date]:
    """The days with files that no finished run has imported, oldest first.

    Days are few, so their list may come to the driver."""
    files = discover_reports(queue).withColumn("run_date", arrival_date())
    seen = (importer.stored_entries(spark, manifest_path).select("path", "size_bytes", "modified_at")
            .join(read_runs(spark, log_path).select(F.col("run_date").alias("_day")),
                  arrival_date() == F.col("_day")).drop("_day"))
    left = files.join(seen, ["path", "size_bytes", "modified_at"], "left_anti")
    return sorted(r["run_date"] for r in left.select("run_date").distinct().collect())


class HistoryParts(NamedTuple):
    """The history as the open days' runs find it, cut by whether a date may change."""

    dates: list[datetime.date]  # those that may change
    base: DataFrame | None      # the read-only history of those dates
    rest: DataFrame             # the other dates, condensed
    n_dates: int                # of the rest
    n_rows: int


def _counts(history: DataFrame) -> tuple[int, int]:
    """Report dates and rows."""
    per_date = history.groupBy("report_date").agg(F.count(F.lit(1)).alias("n"))
    return tuple(per_date.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first())


def _among(dates: list[datetime.date]) -> Column:
    return F.coalesce(F.col("report_date").isin(dates), F.lit(False))


def history_parts(spark: SparkSession, days: list[datetime.date], queue: DataFrame, history_path: str,
                  base: DataFrame | None, work: str) -> HistoryParts:
    """Cut the history for the runs of ``days``; what they read again is written to ``work``."""
    files = discover_reports(queue.filter(arrival_date().isin(days)))
    dates = [r["report_date"] for r in report_dates(files).filter("status = 'ok'").select("report_date").distinct().collect()]

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    rest = store.scan_history(spark, history_path, base=base, reconcile=False).filter(~_among(dates))
    changing = None if base is None else written(store.conform(base).filter(_among(dates)), "base")
    return HistoryParts(dates, changing, written(condensed(rest), "rest"), *_counts(rest))


def run_day(spark: SparkSession, day: datetime.date, queue: DataFrame, sheets: DataFrame, history_path: str,
            manifest_path: str, out_dir: str, log_path: str, parts: HistoryParts) -> None:
    """Import the files of ``day``, publish the newest report among them and log the run.

    The log row is written last: a run that dies before it is done again, and finds its
    import already made.  A day without an imported file publishes nothing.
    """
    files = queue.filter(arrival_date() == F.lit(day))
    manifest = importer.bulk_import(spark, files, importer.sheets_of(files, sheets), history_path, manifest_path)
    n_imported, report_date = (manifest.filter(F.col("status") == importer.IMPORTED)
                               .agg(F.count(F.lit(1)), F.max("report_date")).first())
    changing = store.scan_history(spark, history_path, base=parts.base, reconcile=False).filter(_among(parts.dates))
    analysed = 0
    if n_imported:
        current = (store.scan_history(spark, history_path, reconcile=False)
                   .filter(F.col("report_date") == F.lit(report_date)))
        published = publish_tables(spark, parts.rest.unionByName(changing), current, os.path.join(out_dir, f"run_date={day}"))
        analysed = {r["table_name"]: r["n_rows"] for r in published.collect()}.get("analysed", 0)
    n_dates, n_rows = _counts(changing)
    run = spark.createDataFrame([(n_imported, report_date, analysed, parts.n_dates + n_dates, parts.n_rows + n_rows)],
                                RUN_SCHEMA)
    run.coalesce(1).write.mode("overwrite").parquet(os.path.join(log_path, f"run_date={day}"))


def run_days(spark: SparkSession, queue: DataFrame, sheets: DataFrame, history_path: str, manifest_path: str,
             out_dir: str, log_path: str, base: DataFrame | None = None) -> DataFrame:
    """Do every open day's run in order; returns one row per finished run.

    ``base`` is a read-only history under the store (see
    :func:`adlake.sources.history.scan_history`).
    """
    days = open_days(spark, queue, manifest_path, log_path)
    if days:
        work = work_dir(spark, "history-parts")
        parts = history_parts(spark, days, queue, history_path, base, work)
        for day in days:
            run_day(spark, day, queue, sheets, history_path, manifest_path, out_dir, log_path, parts)
        remove_own_output(spark, work)
    return read_runs(spark, log_path)
