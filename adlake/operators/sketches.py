"""Distinct keywords of any period, from one small stored summary per report date.

A summary is a HyperLogLog sketch of a date's keyword IDs.  Sketches merge, so a keyword
that several dates hold counts once, and no question reads the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 2**14 registers: a standard error of about 0.8%, in at most 16 KB per date.
PRECISION = 14
SUMMARY_SCHEMA = "sketch binary, report_date date"


def keyword_summaries(history: DataFrame) -> DataFrame:
    """One sketch of keyword IDs per report date that has Keyword rows."""
    keywords = history.filter((F.col("entity") == "Keyword") & F.col("keyword_id").isNotNull())
    return keywords.groupBy("report_date").agg(F.hll_sketch_agg("keyword_id", F.lit(PRECISION)).alias("sketch"))


def store_summaries(history: DataFrame, path: str) -> None:
    """Store the summaries of the dates in ``history``, replacing only those dates."""
    (keyword_summaries(history).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def distinct_keywords(summaries: DataFrame) -> DataFrame:
    """The estimated number of different keywords for every pair of dates, from_date to to_date.

    Each start date merges the sketches after it in order, one per end date, so the work
    grows with the pairs and not with the dates between them.
    """
    dates = summaries.agg(F.collect_set("report_date")).scalar()  # bounded by the calendar
    starts = F.explode(F.filter("_dates", lambda d: d <= F.col("report_date")))
    until = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    return (summaries.withColumn("_dates", dates)
            .select(starts.alias("from_date"), F.col("report_date").alias("to_date"), "sketch")
            .select("from_date", "to_date",
                    F.hll_sketch_estimate(F.hll_union_agg("sketch").over(until)).cast("double").alias("n_keywords")))
