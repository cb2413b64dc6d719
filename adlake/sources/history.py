"""The snapshot history: one ``report_date=`` Parquet partition per report date.

Writing a date replaces that date's partition as a whole (dynamic partition
overwrite) and leaves every other date untouched.  Reading reconciles snapshots
whose column sets or types drifted: columns are combined by name and each is
conformed to the canonical type.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlake.schema import (COUNTER_COLUMNS, HISTORY_SCHEMA, ID_COLUMNS, MONEY,
                           MONEY_COLUMNS, RATIO_COLUMNS)
from adlake.session import path_exists
from adlake.sources.sheets import typed_cell

_CELL_COLUMNS = {*ID_COLUMNS, *COUNTER_COLUMNS, *MONEY_COLUMNS, *RATIO_COLUMNS}


def conform(df: DataFrame, schema: T.StructType = HISTORY_SCHEMA) -> DataFrame:
    """Exactly the canonical columns with their canonical types.

    Missing columns become typed nulls.  An ID or number stored with another type is
    read like a cell of a report sheet (a numeric ID gives its digits, '12.0' clicks
    give 12); other columns are cast.  A value that does not fit becomes null.  Columns
    that the schema lacks are dropped.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        if field.name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            out.append(F.col(field.name))
        elif field.name in _CELL_COLUMNS and present[field.name] != MONEY:
            value = typed_cell(field.name, F.col(field.name).cast("string"))
            out.append(value.try_cast(field.dataType).alias(field.name))
        else:
            out.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*out)


def write_history(rows: DataFrame, path: str) -> None:
    """Store typed rows as the history at ``path``, replacing only the dates written.

    A write with no rows changes nothing.  Money is stored as double, like the
    rest of the history.  Rows are gathered by date first, so a date has few files;
    large dates are split.
    """
    (conform(rows).hint("rebalance", F.col("report_date")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date")
     .parquet(path))


def scan_history(spark: SparkSession, path: str, base: DataFrame | None = None,
                 reconcile: bool = True) -> DataFrame:
    """Every stored row once per stored copy, with canonical names and types.

    Snapshots are combined by column name.  When every file's types agree the read is
    a single merged-schema scan; otherwise the files are grouped by schema, each group
    is conformed, and the groups are unioned.  An empty or
    missing history gives zero rows with the canonical schema.

    ``reconcile=False`` skips reading every file's footer: use it for stores
    written only by :func:`write_history`, whose files all carry the canonical
    schema.

    ``base`` is an optional read-only history underneath the store: its rows
    count for every date the store at ``path`` has not written, so importing into
    a large existing history never copies it.
    """
    if not reconcile:
        written = (spark.read.schema(HISTORY_SCHEMA).parquet(path) if path_exists(spark, path)
                   else spark.createDataFrame([], HISTORY_SCHEMA))
    else:
        written = _scan_store(spark, path)
    if base is None:
        return written
    # One row per written date (read from partition metadata); dates are few, so
    # broadcasting them is bounded by the calendar, not by the data.
    dates = written.select("report_date").distinct()
    kept = conform(base).join(F.broadcast(dates), "report_date", "left_anti")
    return kept.unionByName(written)


def _scan_store(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path)
    except Exception as err:
        if _is_missing(err):  # a folder without any data file yet
            return spark.createDataFrame([], HISTORY_SCHEMA)
        if "CANNOT_MERGE" not in str(err):
            raise
        merged = None  # conflicting column types across snapshot files
    if merged is not None:
        return conform(merged)
    return _scan_by_schema_group(spark, path)


def _is_missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _agreeing(spark: SparkSession, path: str, files: list[str]) -> Iterator[tuple[T.StructType, list[str]]]:
    """Cut ``files`` into runs whose column types agree, each with its merged schema.

    Types mostly change at a few dates, so halving the sorted files finds the changes
    in few reads of their schemas.
    """
    try:
        yield spark.read.options(mergeSchema="true", basePath=path).parquet(*files).schema, files
    except Exception as err:
        if "CANNOT_MERGE" not in str(err) or len(files) == 1:
            raise
        half = len(files) // 2
        yield from _agreeing(spark, path, files[:half])
        yield from _agreeing(spark, path, files[half:])


def _scan_by_schema_group(spark: SparkSession, path: str) -> DataFrame:
    """Read the files grouped by schema, then union the conformed groups.

    Plans grow with the number of distinct schemas, not with the number of files.
    """
    files = sorted(unquote(f) for f in spark.read.schema(HISTORY_SCHEMA).parquet(path).inputFiles())
    groups = defaultdict(list)
    for schema, run in _agreeing(spark, path, files):
        groups[schema.json()] += run
    return reduce(DataFrame.unionByName, [
        conform(spark.read.schema(T.StructType.fromJson(json.loads(schema))).option("basePath", path).parquet(*run))
        for schema, run in groups.items()])


# DuckDB statement of what scan_history returns for a history table ----------------

SCAN_HISTORY_SQL = f"SELECT {', '.join(HISTORY_SCHEMA.names)} FROM snapshot_rows"
