"""Import queued bulk reports into the dated snapshot history.

One import run is one set of Spark jobs: the folder listing is a DataFrame,
every file's report sheet is typed in parallel (``adlake.sources.sheets``), a
manifest records what happened to each file, and one dynamic-overwrite write
replaces exactly the dates that were imported.  Bad files are recorded in the
manifest and never stop the others.

Manifest statuses, first match wins: ``no_date`` / ``bad_date`` (file name),
``unreadable`` (no worksheet list, or no report sheet), ``empty`` (report sheet
without data rows), then per report date the file with the greatest
(modified_at, path) is ``imported`` and the others ``superseded``.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.schema import HISTORY_COLUMNS, REPORT_SHEET
from adlake.session import path_exists, remove_own_output
from adlake.sources import history as store
from adlake.sources import workbook
from adlake.sources.queue import (BAD_DATE, NO_DATE, REPORT_DATE_FROM_NAME_SQL, discover_reports,
                                  report_dates)
from adlake.sources.sheets import REPORT_ROWS_SQL, report_sheet_rows, scan_workbooks

IMPORTED = "imported"
SUPERSEDED = "superseded"
UNREADABLE = "unreadable"
EMPTY = "empty"

MANIFEST_COLUMNS = ["file_id", "path", "report_date", "status", "n_rows"]
# As stored: one ``run_id=`` partition per run, numbered upwards; ``batch`` names the
# stream's micro-batch that made the run, if any.
ENTRY_SCHEMA = ("file_id bigint, path string, size_bytes bigint, modified_at timestamp, report_date date, "
                "status string, n_rows bigint, batch string")
STORED_SCHEMA = f"{ENTRY_SCHEMA}, run_id bigint"


def _data_row_counts(sheets: DataFrame) -> DataFrame:
    """Data rows (row 2 and up) of each file's report sheet, pre-combined map-side."""
    return (sheets.filter((F.col("sheet_name") == REPORT_SHEET) & (F.col("row_num") >= 2))
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows")))


def import_manifest(queue: DataFrame, sheets: DataFrame,
                    earlier: DataFrame | None = None) -> DataFrame:
    """This run's manifest entries (see the module docstring).

    ``earlier`` holds the entries of earlier runs.  A file whose newest entry has the
    same path, size and modification time is not considered again, so a rerun on the
    same queue imports nothing.  A known path with another size or time is a new
    version: it is considered again and its old entry no longer counts.  Other files
    imported earlier still compete for their date; one that loses to a newer file gets
    a new ``superseded`` entry.
    """
    listing = queue.select("file_id", "path", "size_bytes", "modified_at", "sheet_names")
    discovered = discover_reports(queue).join(listing.select("file_id", "sheet_names"), "file_id")
    if earlier is not None:
        newest = _newest_entries(earlier)
        discovered = discovered.join(newest.select("path", "size_bytes", "modified_at"),
                                     ["path", "size_bytes", "modified_at"], "left_anti")
    dated = discovered.join(report_dates(discovered).select("file_id", "report_date",
                                                            F.col("status").alias("date_status")),
                            "file_id")
    considered = sheets.join(discovered.select("file_id"), "file_id", "left_semi")
    counted = dated.join(_data_row_counts(considered), "file_id", "left")
    readable = F.coalesce(F.array_contains("sheet_names", REPORT_SHEET), F.lit(False))
    n = F.coalesce(F.col("data_rows"), F.lit(0)).cast("long")
    first_status = (F.when(F.col("date_status") == NO_DATE, NO_DATE)
                    .when(F.col("date_status") == BAD_DATE, BAD_DATE)
                    .when(~readable, UNREADABLE)
                    .when(n == 0, EMPTY))
    columns = ["file_id", "path", "size_bytes", "modified_at", "report_date", "status", "n_rows"]
    found = counted.select("file_id", "path", "size_bytes", "modified_at",
                           F.when(F.col("date_status") == "ok", F.col("report_date")).alias("report_date"),
                           first_status.alias("status"), n.alias("n_rows"))
    failed = found.filter(F.col("status").isNotNull()).withColumn("n_rows", F.lit(0).cast("long"))
    competing = found.filter(F.col("status").isNull()).withColumn("_earlier", F.lit(False))
    if earlier is not None:
        kept = newest.filter(F.col("status") == IMPORTED).join(discovered.select("path"), "path", "left_anti")
        competing = competing.unionByName(kept.select(*columns).withColumn("_earlier", F.lit(True)))
    newest_first = Window.partitionBy("report_date").orderBy(F.col("modified_at").desc(), F.col("path").desc())
    decided = competing.withColumn(
        "status", F.when(F.row_number().over(newest_first) == 1, IMPORTED).otherwise(SUPERSEDED))
    changed = decided.filter(~F.col("_earlier") | (F.col("status") == SUPERSEDED))
    return failed.select(*columns).unionByName(changed.select(*columns))


def sheets_of(batch: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sheet rows within the range of the batch's file IDs.

    The range reaches the scan of ``sheets``, which skips whatever earlier and later files
    wrote.  Rows of other files inside the range may remain; the import ignores them.
    """
    first, last = batch.agg(F.min("file_id"), F.max("file_id")).first()
    return sheets.filter(F.col("file_id").between(first, last))


def imported_rows(queue: DataFrame, sheets: DataFrame, entries: DataFrame) -> DataFrame:
    """Typed report rows of the files a run imports, stamped with their report date.

    A file's rows mostly lie together, so they are dealt over all cores before their cells
    are typed; else one task would type a whole report.
    """
    imported = entries.filter(F.col("status") == IMPORTED).select("file_id", "report_date")
    tasks = 2 * sheets.sparkSession.sparkContext.defaultParallelism
    rows = scan_workbooks(sheets, queue.join(imported.select("file_id"), "file_id", "left_semi"), tasks)
    return rows.join(imported, "file_id").drop("file_id", "row_num", "extras")


def bulk_import(spark: SparkSession, queue: DataFrame, sheets: DataFrame, history_path: str,
                manifest_path: str, batch: str | None = None) -> DataFrame:
    """Import every queued report into the history at ``history_path``.

    Imported rows replace their date as a whole; other dates are untouched.  This
    run's entries are stored in the manifest dataset at ``manifest_path``, under the
    next free run number, once its history write has succeeded.  ``batch`` names a
    stream's micro-batch; one that is already in the manifest changes nothing.  Runs on
    one manifest must not overlap.  Returns the newest entry of every file in the queue.
    """
    earlier = stored_entries(spark, manifest_path)
    last, done = earlier.agg(F.max("run_id"), F.max(F.col("batch").eqNullSafe(batch))).first()
    if batch is None or not done:
        _run_import(spark, queue, sheets, history_path, manifest_path, batch, earlier,
                    run_id=0 if last is None else last + 1)
    return read_manifest(spark, manifest_path, discover_reports(queue).select("path"))


def unpack_new(spark: SparkSession, files: DataFrame, manifest_path: str) -> tuple[DataFrame, DataFrame]:
    """Queue and sheet rows of workbooks given as ``binaryFile`` rows, for the import that
    ``manifest_path`` records.  Only new and changed workbooks are decoded."""
    known = _newest_entries(stored_entries(spark, manifest_path)).select(
        "path", F.col("size_bytes").alias("length"), F.col("modified_at").alias("modificationTime"))
    return workbook.unpack(files, known)


def read_folder(spark: SparkSession, folder: str, manifest_path: str) -> tuple[DataFrame, DataFrame]:
    """:func:`unpack_new` of the files in ``folder``."""
    return unpack_new(spark, spark.read.format("binaryFile").load(folder), manifest_path)


def import_folder(spark: SparkSession, folder: str, history_path: str, manifest_path: str) -> DataFrame:
    """:func:`bulk_import` of the workbooks in ``folder``."""
    return bulk_import(spark, *read_folder(spark, folder, manifest_path), history_path, manifest_path)


def import_workbook_files(spark: SparkSession, files: DataFrame, history_path: str,
                          manifest_path: str) -> DataFrame:
    """:func:`bulk_import` of workbooks that a table holds: one row per file with file_id,
    path, file_name, size_bytes, modified_at and its bytes as ``content``."""
    reports = files.join(discover_reports(files).select("file_id"), "file_id", "left_semi")
    binary = reports.select("file_id", "path", F.col("size_bytes").alias("length"),
                            F.col("modified_at").alias("modificationTime"), "content")
    return bulk_import(spark, *unpack_new(spark, binary, manifest_path), history_path, manifest_path)


def rows_with_source(spark: SparkSession, history_path: str, manifest_path: str) -> DataFrame:
    """The stored history with ``file_id``, the imported file that a row came from (null for
    rows stored before).  A file replaces its date as a whole, so the date tells the file."""
    imported = (read_manifest(spark, manifest_path).filter(F.col("status") == IMPORTED)
                .select("report_date", "file_id"))
    history = store.scan_history(spark, history_path, reconcile=False)
    return history.join(imported, "report_date", "left").select("file_id", *HISTORY_COLUMNS)


def _run_import(spark: SparkSession, queue: DataFrame, sheets: DataFrame, history_path: str,
                manifest_path: str, batch: str | None, earlier: DataFrame, run_id: int) -> None:
    # The decisions are materialised once, in a hidden pending folder, and drive the
    # history write; they become manifest entries only after that write succeeded,
    # so a run that dies in between is simply imported again by the next run.
    pending = os.path.join(manifest_path, "_pending", f"run_id={run_id}")
    entries = import_manifest(queue, sheets, earlier if run_id else None)
    entries.withColumn("batch", F.lit(batch).cast("string")).coalesce(1).write.mode("overwrite").parquet(pending)
    decided = spark.read.schema(ENTRY_SCHEMA).parquet(pending)
    if not decided.filter(F.col("status") == IMPORTED).isEmpty():
        store.write_history(imported_rows(queue, sheets, decided), history_path)
    if not decided.isEmpty():
        decided.write.mode("overwrite").parquet(os.path.join(manifest_path, f"run_id={run_id}"))
    remove_own_output(spark, pending)


def read_manifest(spark: SparkSession, manifest_path: str, files: DataFrame | None = None) -> DataFrame:
    """The newest manifest entry per file path (optionally only for ``files``' paths)."""
    newest = _newest_entries(stored_entries(spark, manifest_path))
    if files is not None:
        newest = newest.join(files, "path", "left_semi")
    return newest.select(*MANIFEST_COLUMNS)


def _newest_entries(entries: DataFrame) -> DataFrame:
    """The newest entry per path across runs."""
    newest = Window.partitionBy("path").orderBy(F.col("run_id").desc(), F.col("modified_at").desc())
    return entries.withColumn("_r", F.row_number().over(newest)).filter("_r = 1").drop("_r")


def stored_entries(spark: SparkSession, manifest_path: str) -> DataFrame:
    """All committed manifest entries; none before the first committed run."""
    if not path_exists(spark, manifest_path):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(manifest_path)


def select_current_report(manifest: DataFrame, fallback_path: str | None = None,
                          run_date: datetime.date | None = None) -> DataFrame:
    """The report the daily run analyses: the imported file with the greatest date,
    else the fallback file stamped with the run date, else no row."""
    imported = manifest.filter(F.col("status") == IMPORTED)
    newest = (imported.orderBy(F.col("report_date").desc(), F.col("file_id").desc()).limit(1)
              .select("file_id", "path", "report_date"))
    if fallback_path is None:
        return newest
    spark = manifest.sparkSession
    date = run_date or datetime.date.today()
    fallback = spark.createDataFrame([(None, fallback_path, date)],
                                     "file_id bigint, path string, report_date date")
    # An imported file (non-null ID) sorts before the fallback row.
    return (newest.unionByName(fallback).orderBy(F.col("file_id").isNull()).limit(1))


def stamp_report_date(queue: DataFrame, sheets: DataFrame,
                      run_date: datetime.date | None = None) -> DataFrame:
    """Every typed report row with its snapshot date: the file name's date when
    valid, else the run date (default today), replacing any date in the row."""
    dates = report_dates(discover_reports(queue)).select("file_id", "report_date", "status")
    fallback = F.lit(run_date) if run_date is not None else F.current_date()
    rows = report_sheet_rows(sheets, queue).filter("row_num >= 2")
    return (rows.join(dates, "file_id", "left")
            .select("file_id", "row_num",
                    F.when(F.col("status") == "ok", F.col("report_date")).otherwise(fallback)
                    .alias("report_date")))


# DuckDB statements of what the queries above return for one run on a fresh store ----

BULK_IMPORT_SQL = f"""
WITH d AS ({REPORT_DATE_FROM_NAME_SQL}),
counts AS (SELECT file_id, count(*) AS data_rows FROM sheet_rows
           WHERE sheet_name = 'Sponsored Products Campaigns' AND row_num >= 2 GROUP BY file_id),
s AS (SELECT q.file_id, q.path, q.modified_at, d.report_date AS rd, d.status AS ds,
             CAST(coalesce(c.data_rows, 0) AS BIGINT) AS n,
             CASE WHEN d.status = 'no_date' THEN 'no_date' WHEN d.status = 'bad_date' THEN 'bad_date'
                  WHEN NOT coalesce(list_contains(q.sheet_names, 'Sponsored Products Campaigns'), false)
                    THEN 'unreadable'
                  WHEN coalesce(c.data_rows, 0) = 0 THEN 'empty' END AS st
      FROM queue_files q JOIN d USING (file_id) LEFT JOIN counts c USING (file_id))
SELECT file_id, path, CASE WHEN ds = 'ok' THEN rd END AS report_date,
       coalesce(st, CASE WHEN row_number() OVER (PARTITION BY rd, st IS NULL
                                                 ORDER BY modified_at DESC, path DESC) = 1
                         THEN 'imported' ELSE 'superseded' END) AS status,
       CASE WHEN st IS NULL THEN n ELSE 0 END AS n_rows
FROM s
"""

WRITE_SNAPSHOT_SQL = f"""
WITH imp AS (SELECT report_date, n_rows FROM ({BULK_IMPORT_SQL}) WHERE status = 'imported')
SELECT report_date, count(*) AS n_rows FROM snapshot_rows
WHERE report_date NOT IN (SELECT report_date FROM imp) GROUP BY report_date
UNION ALL
SELECT report_date, n_rows FROM imp
"""

SELECT_CURRENT_REPORT_SQL = f"""
SELECT file_id, path, report_date FROM ({BULK_IMPORT_SQL}) WHERE status = 'imported'
ORDER BY report_date DESC LIMIT 1
"""

STAMP_REPORT_DATE_SQL = f"""
WITH {REPORT_ROWS_SQL}, d AS ({REPORT_DATE_FROM_NAME_SQL})
SELECT data.file_id, data.row_num,
       CASE WHEN d.status = 'ok' THEN d.report_date ELSE current_date END AS report_date
FROM data JOIN d USING (file_id)
"""
