"""Incremental import: apply queued report files as their listing rows arrive.

The import folder's listing arrives as a stream of ``queue_files`` rows (for
example one small Parquet file per landed workbook).  Each micro-batch is one run
of the batch import, so streams and batch runs can share a manifest.  The run is
recorded with the stream's own ID and the batch's number: a replayed batch that had
already been imported changes nothing.  The checkpoint records which
listing files were consumed, so a restart reprocesses no file; the manifest
records every file's status, including those that failed or had no valid date.
There is no age limit: a late file for an old date replaces that date when its
(modified_at, path) is the greatest seen for the date.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.plans import importer
from adlake.plans.importer import sheets_of
from adlake.schema import QUEUE_SCHEMA
from adlake.sources import history as store
from adlake.sources import workbook


def listing_stream(spark: SparkSession, folder: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing rows from the Parquet files landing in ``folder``, oldest files first."""
    reader = spark.readStream.schema(QUEUE_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_name(spark: SparkSession, checkpoint_path: str, batch_id: int) -> str:
    """A name no other stream gives to a batch: Spark keeps a stream's ID in its checkpoint."""
    stream = spark.read.text(os.path.join(checkpoint_path, "metadata")).first()[0]
    return f"{json.loads(stream)['id']}/{batch_id}"


def start_incremental_import(listing: DataFrame, sheets: DataFrame, history_path: str,
                             manifest_path: str, checkpoint_path: str,
                             available_now: bool = True) -> StreamingQuery:
    """Import every arriving file once into the history at ``history_path``."""
    spark = sheets.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        importer.bulk_import(spark, batch, sheets_of(batch, sheets), history_path, manifest_path,
                             batch=_batch_name(spark, checkpoint_path, batch_id))

    writer = listing.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_folder_import(spark: SparkSession, folder: str, history_path: str, manifest_path: str,
                        checkpoint_path: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Import workbooks as they land in ``folder`` (Spark's ``binaryFile`` stream).

    Each micro-batch decodes its files once on the executors, in the shared work folder,
    and runs the batch import on the result.
    """
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder)

    def apply(batch: DataFrame, batch_id: int) -> None:
        listing, sheets = workbook.unpack(batch)
        importer.bulk_import(spark, listing, sheets, history_path, manifest_path,
                             batch=_batch_name(spark, checkpoint_path, batch_id))

    writer = files.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def history_sources(spark: SparkSession, history_path: str, manifest_path: str,
                    base: DataFrame | None = None) -> DataFrame:
    """Per report date of the history: the imported file whose rows it holds (null when
    it keeps rows stored before any import) and its row count.  ``base`` is a
    read-only history under the store."""
    stored = store.scan_history(spark, history_path, base=base, reconcile=False)
    counts = stored.groupBy("report_date").agg(F.count(F.lit(1)).alias("n_rows"))
    imported = (importer.read_manifest(spark, manifest_path)
                .filter(F.col("status") == importer.IMPORTED).select("report_date", "file_id"))
    return counts.join(imported, "report_date", "left").select("report_date", "file_id", "n_rows")


# DuckDB statement of the final result for one pass over the listing table -----------

INCREMENTAL_IMPORT_SQL = f"""
WITH imp AS (SELECT report_date, file_id, n_rows FROM ({importer.BULK_IMPORT_SQL})
             WHERE status = 'imported')
SELECT report_date, CAST(NULL AS BIGINT) AS file_id, count(*) AS n_rows FROM snapshot_rows
WHERE report_date NOT IN (SELECT report_date FROM imp) GROUP BY report_date
UNION ALL
SELECT report_date, file_id, n_rows FROM imp
"""
