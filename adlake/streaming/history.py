"""Structured Streaming views of snapshot rows as they land.

Snapshot files arrive in a landing folder in any order and batch split; a late
file for an old date is valid, so no watermark drops rows.  Each stream keeps
its progress and aggregation state in a checkpoint folder, so a restart resumes
without losing or double-counting rows.  Sinks are written with
``foreachBatch`` keyed by batch ID, which makes a replayed batch idempotent.

* :func:`start_daily_trend` keeps per-date campaign totals (state: one row per
  report date, which is a small, fixed set) and overwrites the sink with the
  complete result each batch.
* :func:`start_recommendation_counts` keeps rows per (date, action label),
  again a small state rewritten whole each batch.
* :func:`start_latest_entity_state` keeps, per entity key, the metrics of its
  newest row (state: one row per entity).  Only the keys a batch changed are
  written to the sink, and merged with earlier ones like the carries of a binary
  counter, so n batches leave about log2(n) folders; readers take each key's row
  from the newest batch, see :func:`read_latest_entity_state`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlake.functions.rules import recommendation
from adlake.operators.labels import RECOMMENDATION_COUNTS_BY_DATE_SQL, with_ratios
from adlake.operators.trend import DAILY_TREND_SQL, trend_aggregates
from adlake.schema import ENTITY_KEY, HISTORY_SCHEMA

LATEST_METRICS = ["impressions", "clicks", "orders", "spend", "sales"]


def snapshot_stream(spark: SparkSession, folder: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshot rows of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(HISTORY_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_daily_trend(rows: DataFrame, sink_path: str, checkpoint_path: str,
                      available_now: bool = True) -> StreamingQuery:
    """Maintain the daily campaign totals of a stream of snapshot rows at ``sink_path``."""
    totals = (rows.filter(F.col("entity") == "Campaign")
              .groupBy("report_date").agg(*trend_aggregates()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_trend(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).orderBy("report_date")


def start_recommendation_counts(rows: DataFrame, sink_path: str, checkpoint_path: str,
                                available_now: bool = True) -> StreamingQuery:
    """Maintain rows per (report date, action label) of a stream of snapshot rows.

    The state holds one row per date and label (at most nine labels per date),
    so the complete result is small and is rewritten each batch.
    """
    labelled = with_ratios(rows.select("report_date", "entity", "impressions", "clicks", "orders",
                                       "spend", "sales"))
    counts = (labelled.withColumn("recommendation", recommendation())
              .groupBy("report_date", "recommendation").agg(F.count(F.lit(1)).alias("n")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_latest_entity_state(rows: DataFrame, sink_path: str, checkpoint_path: str,
                              available_now: bool = True) -> StreamingQuery:
    """Maintain each entity's newest metrics; a row of an older date never replaces a
    newer one, and same-date ties resolve the same way every time."""
    newest = F.max(F.struct("report_date", *LATEST_METRICS)).alias("newest")
    latest = rows.groupBy(*ENTITY_KEY).agg(newest)

    def keep(batch: DataFrame, batch_id: int) -> None:
        # Counting batches in binary, this one carries into ``level``: it takes over the rows of
        # all lower levels.  What its own folder held is in a higher one already, and the lower
        # folders stay until later batches overwrite them, so a batch can be repeated at any time.
        level = ((batch_id + 1) & -(batch_id + 1)).bit_length() - 1
        updates = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if level:
            lower = [os.path.join(sink_path, f"level={i}") for i in range(level)]
            updates = _newest_updates(updates.unionByName(
                batch.sparkSession.read.schema(updates.schema).parquet(*lower)))
        updates.write.mode("overwrite").parquet(os.path.join(sink_path, f"level={level}"))

    writer = (latest.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(keep))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _newest_updates(updates: DataFrame) -> DataFrame:
    """Each entity key's row from the newest batch that changed it."""
    newest_batch = Window.partitionBy(*ENTITY_KEY).orderBy(F.col("batch_id").desc())
    return updates.withColumn("_r", F.row_number().over(newest_batch)).filter("_r = 1").drop("_r")


def read_latest_entity_state(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per entity key: its newest report date and metrics as stored."""
    return (_newest_updates(spark.read.parquet(sink_path))
            .select(*ENTITY_KEY, "newest.report_date", *[f"newest.{m}" for m in LATEST_METRICS]))


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# DuckDB statements of the streams' final results once every row has arrived ------

STREAMING_DAILY_TREND_SQL = DAILY_TREND_SQL

STREAMING_RECOMMENDATION_COUNTS_SQL = RECOMMENDATION_COUNTS_BY_DATE_SQL

STREAMING_LATEST_ENTITY_STATE_SQL = f"""
SELECT {', '.join(ENTITY_KEY)}, report_date, {', '.join(LATEST_METRICS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY {', '.join(ENTITY_KEY)}
    ORDER BY report_date DESC, {', '.join(m + ' DESC NULLS LAST' for m in LATEST_METRICS)}) AS rn
  FROM snapshot_rows)
WHERE rn = 1
"""
