"""The daily report: analyse the current report and the history, publish the results.

Each non-empty result table is written as its own Parquet dataset under the
output folder; empty tables are skipped.  Tables that feed several others (the
analysed current report and the keyword detail rows) are written once and read
back, so their windows and joins run once per run rather than once per table.
Row counts come from the writes themselves (``DataFrame.observe``).
"""

from __future__ import annotations

import datetime
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlake.operators import classify, families, labels, latest, scorecards, trend
from adlake.plans import importer
from adlake.schema import BIDDABLE_ENTITIES
from adlake.session import remove_own_output
from adlake.sources import history as store
from adlake.sources import workbook

PUBLISHED_SCHEMA = "table_name string, n_rows bigint"
TABLES_AT_A_TIME = 4


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet and return the number of rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return int(obs.get["n"])


def condensed(history: DataFrame) -> DataFrame:
    """A small history from which :func:`publish_tables` computes the same tables.

    Of all that is published, the keyword tables need each keyword's newest row and the
    newest names, and the trend needs the Campaign rows.  Joined with the rows of other
    report dates, the result still stands for the whole history.
    """
    keywords = latest.latest_keyword_rows(history, latest.DETAIL_SOURCE_COLUMNS)
    parts = [keywords.withColumn("entity", F.lit(BIDDABLE_ENTITIES[0])),
             latest.newest_names(history, "campaign_id", "campaign_name"),
             latest.newest_names(history, "ad_group_id", "ad_group_name"),
             history.filter(F.col("entity") == "Campaign")
             .select("report_date", "entity", "spend", "sales", "clicks", "orders")]
    return reduce(DataFrame.unionByName, [store.conform(part) for part in parts])


def publish_tables(spark: SparkSession, history: DataFrame, current: DataFrame,
                   out_dir: str) -> DataFrame:
    """Compute and publish every result table; returns (table_name, n_rows) of the
    tables written.  ``current`` is the report the rules run on.

    Each table is written once; its row count comes from the write, and a table
    that turns out empty has its just-written folder removed again.
    """
    def publish(table: tuple[str, DataFrame]) -> list[tuple[str, int]]:
        name, df = table
        path = os.path.join(out_dir, name)
        n = _write_counted(df, path)
        if n == 0:
            remove_own_output(spark, path)
        return [(name, n)] if n else []

    detail_path = os.path.join(out_dir, "_work", "keyword_detail")
    latest_keywords = latest.latest_keyword_rows(history, latest.DETAIL_SOURCE_COLUMNS)
    # Small tables leave most of a cluster idle, so several are written at a time.
    with ThreadPoolExecutor(TABLES_AT_A_TIME) as pool:
        detail_written = pool.submit(_write_counted, scorecards.keyword_detail(latest_keywords, history), detail_path)
        trend_table = pool.submit(publish, ("trend", trend.daily_trend(history)))
        published = publish(("analysed", labels.labelled(current)))
        tables = []
        if published:
            analysed = spark.read.parquet(os.path.join(out_dir, "analysed"))
            tables += [("failing_family", families.failing_campaign_family(analysed)),
                       ("clean_family", families.clean_campaign_family(analysed)),
                       ("superstars", labels.superstar_keywords(analysed))]
        detail_written.result()
        detail = spark.read.parquet(detail_path)
        scorecard = scorecards.campaign_scorecard(detail)
        # The detail rows carry each latest keyword's counters and cents, which is all
        # the lenient classes need.
        tables += [("strong_keywords", scorecards.strong_keywords(detail)),
                   ("weak_keywords", scorecards.weak_keywords(detail)),
                   ("good_campaigns", scorecards.good_campaigns(scorecard)),
                   ("weak_campaigns", scorecards.weak_campaigns(scorecard)),
                   ("class_counts", classify.class_summary_from_latest(detail))]
        for written in [*pool.map(publish, tables), trend_table.result()]:
            published += written
    remove_own_output(spark, detail_path)
    return spark.createDataFrame(published, PUBLISHED_SCHEMA)


def publish_report(spark: SparkSession, history: DataFrame, out_dir: str) -> DataFrame:
    """Publish the result tables with the history's newest snapshot as the current report."""
    return publish_tables(spark, history, labels.current_report(history), out_dir)


def run_daily_report(spark: SparkSession, queue: DataFrame, sheets: DataFrame, history_path: str,
                     manifest_path: str, out_dir: str, fallback_path: str | None = None,
                     run_date: datetime.date | None = None, base: DataFrame | None = None) -> DataFrame:
    """Import the queue, then analyse and publish.

    The current report is the date of the newest imported file.  When nothing is
    imported, the workbook at ``fallback_path`` is decoded, stored under the run
    date (default today) and analysed instead.  With neither, nothing is
    published and the result is empty.  ``base`` is a read-only history under
    the store (see :func:`adlake.sources.history.scan_history`); the store itself
    is written only by this library, so it is read without reconciling schemas.
    """
    manifest = importer.bulk_import(spark, queue, sheets, history_path, manifest_path)
    chosen = importer.select_current_report(manifest).select("report_date").head(1)
    if chosen:
        report_date = chosen[0]["report_date"]
    elif fallback_path is not None:
        report_date = run_date or datetime.date.today()
        fallback = workbook.report_rows_from_files(spark, fallback_path)
        store.write_history(fallback.withColumn("report_date", F.lit(report_date)), history_path)
    else:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    history = store.scan_history(spark, history_path, base=base, reconcile=False)
    current = history.filter(F.col("report_date") == F.lit(report_date))
    return publish_tables(spark, history, current, out_dir)


# DuckDB statement of what publish_report returns --------------------------------------

def _publish_report_sql() -> str:
    from adlake.operators.classify import CLASS_SUMMARY_SQL
    from adlake.operators.families import CLEAN_CAMPAIGN_FAMILY_SQL, FAILING_CAMPAIGN_FAMILY_SQL
    from adlake.operators.labels import ANALYSE_CURRENT_REPORT_SQL, SUPERSTAR_KEYWORDS_SQL
    from adlake.operators.scorecards import (GOOD_CAMPAIGNS_SQL, STRONG_KEYWORDS_SQL, WEAK_CAMPAIGNS_SQL,
                                             WEAK_KEYWORDS_SQL)
    from adlake.operators.trend import DAILY_TREND_SQL
    tables = [("analysed", ANALYSE_CURRENT_REPORT_SQL), ("failing_family", FAILING_CAMPAIGN_FAMILY_SQL),
              ("clean_family", CLEAN_CAMPAIGN_FAMILY_SQL), ("superstars", SUPERSTAR_KEYWORDS_SQL),
              ("strong_keywords", STRONG_KEYWORDS_SQL), ("weak_keywords", WEAK_KEYWORDS_SQL),
              ("good_campaigns", GOOD_CAMPAIGNS_SQL), ("weak_campaigns", WEAK_CAMPAIGNS_SQL),
              ("trend", DAILY_TREND_SQL), ("class_counts", CLASS_SUMMARY_SQL)]
    counts = " UNION ALL ".join(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS n_rows"
                                for name, sql in tables)
    return f"SELECT table_name, n_rows FROM ({counts}) WHERE n_rows > 0"


PUBLISH_REPORT_SQL = _publish_report_sql()
