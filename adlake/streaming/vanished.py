"""Report entities that a newer snapshot lacks, while snapshots arrive.

An entity has vanished when it has rows on one report date and none on the next one.  The
stream stores which entities each date has, and after each micro-batch it compares only
the pairs of neighbouring dates that the batch touched.  What it finds goes to a change
log: a vanished entity is reported once (+1), and withdrawn (-1) when rows that arrive
late disprove it.  Both tables have a folder per micro-batch, which a replayed batch
writes anew, so a restart neither loses nor repeats a report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.schema import ENTITY_KEY
from adlake.session import path_exists

_KEY_SCHEMA = ", ".join(f"{c} string" for c in ENTITY_KEY)
SEEN_SCHEMA = f"{_KEY_SCHEMA}, batch_id long, report_date date"
CHANGE_SCHEMA = f"{_KEY_SCHEMA}, last_report_date date, missing_since date, change int, batch_id long"
VANISHED_COLUMNS = [*ENTITY_KEY, "last_report_date", "missing_since"]


def read_changes(spark: SparkSession, sink_path: str) -> DataFrame:
    """The change log: one row per report (change 1) or withdrawal (-1), with its batch_id."""
    path = os.path.join(sink_path, "changes")
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(path)


def _standing(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*VANISHED_COLUMNS).agg(F.sum("change").alias("_n")).filter("_n > 0").drop("_n")


def read_vanished_entities(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row for each time an entity vanished, as far as the snapshots so far tell."""
    return _standing(read_changes(spark, sink_path))


def _vanished(seen: DataFrame, pairs: list[tuple]) -> DataFrame:
    """Entities on the first and not on the second date of each pair."""
    spark = seen.sparkSession
    sides = spark.createDataFrame([(day, pair[0], pair[1], day == pair[1]) for pair in pairs for day in pair],
                                  "report_date date, last_report_date date, missing_since date, _newer boolean")
    # Two rows per pair of report dates: bounded by the calendar.
    return (seen.filter(F.col("report_date").isin([day for pair in pairs for day in pair]))
            .join(F.broadcast(sides), "report_date")
            .groupBy(*VANISHED_COLUMNS).agg(F.bool_or("_newer").alias("_returns"))
            .filter(~F.col("_returns")).drop("_returns"))


def start_vanished_entities(rows: DataFrame, sink_path: str, checkpoint_path: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the change log of a stream of snapshot rows under ``sink_path``."""
    seen_path = os.path.join(sink_path, "seen")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.select(*ENTITY_KEY, "report_date").distinct().write.mode("overwrite")
         .partitionBy("report_date").parquet(os.path.join(seen_path, f"batch_id={batch_id}")))
        seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_path).filter(F.col("batch_id") <= batch_id)
        days = seen.groupBy("report_date").agg(F.max("batch_id")).collect()  # bounded by the calendar
        touched = {day for day, newest in days if newest == batch_id}
        dates = sorted(day for day, _ in days)
        pairs = [pair for pair in zip(dates, dates[1:]) if touched & set(pair)]
        if not pairs:
            return
        earlier = read_changes(spark, sink_path).filter(
            (F.col("batch_id") < batch_id) & F.col("last_report_date").isin([pair[0] for pair in pairs]))
        now = _vanished(seen, pairs).withColumn("_n", F.lit(1))
        before = _standing(earlier).withColumn("_n", F.lit(-1))
        (now.unionByName(before).groupBy(*VANISHED_COLUMNS).agg(F.sum("_n").cast("int").alias("change"))
         .filter("change <> 0").write.mode("overwrite")
         .parquet(os.path.join(sink_path, "changes", f"batch_id={batch_id}")))

    writer = rows.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# DuckDB statement of the final result once every row has arrived ---------------------

_KEY = ", ".join(ENTITY_KEY)

VANISHED_ENTITIES_SQL = f"""
WITH dates AS (SELECT report_date, lead(report_date) OVER (ORDER BY report_date) AS next_date
               FROM (SELECT DISTINCT report_date FROM snapshot_rows)),
seen AS (SELECT DISTINCT {_KEY}, report_date FROM snapshot_rows),
s AS (SELECT seen.*, next_date, lead(report_date) OVER (PARTITION BY {_KEY} ORDER BY report_date) AS seen_next
      FROM seen JOIN dates USING (report_date))
SELECT {_KEY}, report_date AS last_report_date, next_date AS missing_since FROM s
WHERE next_date IS NOT NULL AND seen_next IS DISTINCT FROM next_date
"""
