"""Read the engine's input tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table: ``snapshot_rows`` (the stored
history), ``sheet_rows`` (decoded workbook cells), ``queue_files`` (the
import-folder listing) and ``workbook_files`` (downloaded workbooks).  Known tables are read with their declared schema, so
no footer inference runs and columns are pruned at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlake.schema import HISTORY_SCHEMA, QUEUE_SCHEMA, SHEET_ROWS_SCHEMA, WORKBOOK_FILES_SCHEMA

_SCHEMAS = {
    "snapshot_rows": HISTORY_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "queue_files": QUEUE_SCHEMA,
    "workbook_files": WORKBOOK_FILES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table of ``tables_dir``."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_rows")


def sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def queue_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "queue_files")


def workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbook_files")
