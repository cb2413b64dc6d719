"""Upload sheets: changes to make in the account, in the bulk report's own layout."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.bids import UPLOAD_COLUMNS, bid_updates
from adlake.schema import HEADER_TO_COLUMN

HEADERS = {column: header for header, column in HEADER_TO_COLUMN.items()}


def write_upload(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files whose first line names the columns as the report does."""
    (rows.select(*[F.col(c).alias(HEADERS[c]) for c in rows.columns])
     .write.mode("overwrite").option("header", True).csv(path))


def write_bid_updates(spark: SparkSession, history: DataFrame, out_dir: str) -> DataFrame:
    """Write new bids as an upload sheet; returns its rows.

    ``upload`` holds the sheet and ``left_out`` the updates of IDs whose rows contradict
    each other, which are for a person to decide.
    """
    decided = os.path.join(out_dir, "decided")
    bid_updates(history).write.mode("overwrite").parquet(decided)
    updates = spark.read.parquet(decided)
    upload = updates.filter("n_updates = 1").select(*UPLOAD_COLUMNS)
    write_upload(upload, os.path.join(out_dir, "upload"))
    updates.filter("n_updates > 1").write.mode("overwrite").parquet(os.path.join(out_dir, "left_out"))
    return upload
