"""Ready-to-run jobs: each takes a session and a folder of input tables.

Every job reads the tables it needs from ``tables_dir`` (see
:mod:`adlake.sources.tables`) and returns a lazy DataFrame; nothing runs until
the caller acts on it.  These are the functions a scheduler or notebook calls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators import (bids, changes, classify, families, labels, latest, periods, phrases, portfolios,
                              scorecards, sketches, trend)
from adlake.plans import daily_runs, importer, report, uploads
from adlake.session import work_dir
from adlake.sources import history, queue, sheets
from adlake.sources.tables import queue_files, sheet_rows, snapshot_rows, table_path, workbook_files
from adlake.streaming import history as stream
from adlake.streaming import importer as incremental
from adlake.streaming import vanished


# History views -----------------------------------------------------------------

def keyword_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.keyword_scope(snapshot_rows(spark, tables_dir))


def latest_keyword_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_keyword_state(snapshot_rows(spark, tables_dir))


def latest_entity_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_entity_state(snapshot_rows(spark, tables_dir))


def latest_campaign_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_campaign_name(snapshot_rows(spark, tables_dir))


def latest_ad_group_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_ad_group_name(snapshot_rows(spark, tables_dir))


def stale_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.stale_entities(snapshot_rows(spark, tables_dir))


def snapshot_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.snapshot_key_conflicts(snapshot_rows(spark, tables_dir))


def campaign_setting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.campaign_setting_changes(snapshot_rows(spark, tables_dir))


def keyword_bid_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.keyword_bid_changes(snapshot_rows(spark, tables_dir))


def entities_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.entities_by_date(snapshot_rows(spark, tables_dir))


def bid_change_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bids.bid_change_outcomes(snapshot_rows(spark, tables_dir))


def entity_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "periods"), "periods")
    periods.validity_periods(snapshot_rows(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


# Keyword and campaign classes ---------------------------------------------------

def _latest_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_keyword_rows(snapshot_rows(spark, tables_dir), latest.CLASS_COLUMNS)


def keyword_class_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.keyword_class_lenient(_latest_keywords(spark, tables_dir))


def keyword_class_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.keyword_class_strict(_latest_keywords(spark, tables_dir))


def campaign_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.campaign_flags(keyword_class_lenient(spark, tables_dir))


def campaign_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.campaign_classes(campaign_flags(spark, tables_dir))


def keyword_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.keyword_class_counts(keyword_class_lenient(spark, tables_dir))


def campaign_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.campaign_class_counts(campaign_class(spark, tables_dir))


def class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.class_summary_from_latest(_latest_keywords(spark, tables_dir))


def class_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.class_shares(class_summary(spark, tables_dir))


# Trend -------------------------------------------------------------------------

def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.daily_trend(snapshot_rows(spark, tables_dir))


def history_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.history_freshness(daily_trend(spark, tables_dir))


def trend_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.trend_dashboard(snapshot_rows(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.preview_rows(snapshot_rows(spark, tables_dir))


def approx_distinct_keywords_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.approx_distinct_keywords_by_date(snapshot_rows(spark, tables_dir))


def approx_acos_quantiles_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend.approx_acos_quantiles_by_date(snapshot_rows(spark, tables_dir))


def portfolio_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "portfolios"), "names")
    portfolios.portfolio_names(sheet_rows(spark, tables_dir), queue_files(spark, tables_dir)).write.parquet(path)
    return portfolios.portfolio_trend(snapshot_rows(spark, tables_dir), spark.read.parquet(path))


def distinct_keywords_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "keyword-summaries"), "summaries")
    sketches.store_summaries(snapshot_rows(spark, tables_dir), path)
    return sketches.distinct_keywords(sketches.read_summaries(spark, path))


# Keyword texts and bids ------------------------------------------------------------

def keyword_phrase_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phrases.keyword_phrase_performance(snapshot_rows(spark, tables_dir))


def competing_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phrases.competing_keywords(snapshot_rows(spark, tables_dir))


def bid_update_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.write_bid_updates(spark, snapshot_rows(spark, tables_dir), work_dir(spark, "bid-updates"))


# Metrics and labels --------------------------------------------------------------

def ad_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.ad_ratios(snapshot_rows(spark, tables_dir))


def display_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.display_metrics(snapshot_rows(spark, tables_dir))


def rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.rule_flags(labels.current_report(snapshot_rows(spark, tables_dir)))


def recommend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.recommend(labels.current_report(snapshot_rows(spark, tables_dir)))


def analyse_current_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.analyse_current_report(snapshot_rows(spark, tables_dir))


def superstar_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.superstar_keywords(analyse_current_report(spark, tables_dir))


def recommendation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.recommendation_counts(analyse_current_report(spark, tables_dir))


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_history(snapshot_rows(spark, tables_dir))


def recommendation_counts_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.recommendation_counts_by_date(snapshot_rows(spark, tables_dir))


# Campaign families -----------------------------------------------------------------

def failing_campaign_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return families.failing_campaign_family(analyse_current_report(spark, tables_dir))


def clean_campaign_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    return families.clean_campaign_family(analyse_current_report(spark, tables_dir))


def campaign_id_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return families.campaign_id_sets(analyse_current_report(spark, tables_dir))


def clean_campaign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return families.clean_campaign_ids(analyse_current_report(spark, tables_dir))


# Keyword detail and scorecards ---------------------------------------------------------

def backfill_campaign_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = snapshot_rows(spark, tables_dir)
    return (scorecards.backfill_campaign_name(latest.latest_keyword_rows(rows, ["campaign_name"]), rows)
            .select("campaign_id", "ad_group_id", "keyword_id", "campaign_name"))


def backfill_ad_group_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = snapshot_rows(spark, tables_dir)
    return (scorecards.backfill_ad_group_name(latest.latest_keyword_rows(rows, ["ad_group_name"]), rows)
            .select("campaign_id", "ad_group_id", "keyword_id", "ad_group_name"))


def keyword_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = snapshot_rows(spark, tables_dir)
    return scorecards.keyword_detail(latest.latest_keyword_rows(rows, latest.DETAIL_SOURCE_COLUMNS), rows)


def campaign_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.campaign_scorecard(keyword_detail(spark, tables_dir))


def weak_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.weak_keywords(keyword_detail(spark, tables_dir))


def strong_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.strong_keywords(keyword_detail(spark, tables_dir))


def good_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.good_campaigns(campaign_scorecard(spark, tables_dir))


def weak_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecards.weak_campaigns(campaign_scorecard(spark, tables_dir))


# Import folder and workbook sheets --------------------------------------------------------

def discover_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue.discover_reports(queue_files(spark, tables_dir))


def report_date_from_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue.report_dates(queue.discover_reports(queue_files(spark, tables_dir)))


def _report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.report_sheet_rows(sheet_rows(spark, tables_dir), queue_files(spark, tables_dir))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.normalize_headers(_report_rows(spark, tables_dir))


def pad_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.pad_missing_columns(_report_rows(spark, tables_dir))


def repair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.repair_ids(sheet_rows(spark, tables_dir), queue_files(spark, tables_dir))


def coerce_metrics_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.coerce_metrics(sheet_rows(spark, tables_dir), queue_files(spark, tables_dir))


def coerce_metrics_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.coerce_metrics(sheet_rows(spark, tables_dir), queue_files(spark, tables_dir),
                                 missing_as_zero=True)


def scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.scan_workbooks(sheet_rows(spark, tables_dir), queue_files(spark, tables_dir))


def file_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.file_schema_report(sheet_rows(spark, tables_dir), queue_files(spark, tables_dir))


def stamp_report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return importer.stamp_report_date(queue_files(spark, tables_dir), sheet_rows(spark, tables_dir))


# History store and imports ----------------------------------------------------------------

def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.scan_history(spark, table_path(tables_dir, "snapshot_rows"))


def bulk_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "import")
    return importer.bulk_import(spark, queue_files(spark, tables_dir), sheet_rows(spark, tables_dir),
                                os.path.join(work, "history"), os.path.join(work, "manifest"))


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "snapshots")
    history_path = os.path.join(work, "history")
    history.write_history(snapshot_rows(spark, tables_dir), history_path)
    importer.bulk_import(spark, queue_files(spark, tables_dir), sheet_rows(spark, tables_dir),
                         history_path, os.path.join(work, "manifest"))
    stored = history.scan_history(spark, history_path, reconcile=False)
    return stored.groupBy("report_date").agg(F.count(F.lit(1)).alias("n_rows"))


def import_workbook_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "workbooks")
    history_path, manifest_path = os.path.join(work, "history"), os.path.join(work, "manifest")
    history.write_history(snapshot_rows(spark, tables_dir), history_path)
    importer.import_workbook_files(spark, workbook_files(spark, tables_dir), history_path, manifest_path)
    return importer.rows_with_source(spark, history_path, manifest_path)


def select_current_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return importer.select_current_report(
        importer.import_manifest(queue_files(spark, tables_dir), sheet_rows(spark, tables_dir)))


# Daily report -----------------------------------------------------------------------------

def publish_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out_dir = os.path.join(work_dir(spark, "publish"), "tables")
    return report.publish_report(spark, snapshot_rows(spark, tables_dir), out_dir)


def run_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "daily")
    return report.run_daily_report(spark, queue_files(spark, tables_dir), sheet_rows(spark, tables_dir),
                                   os.path.join(work, "history"), os.path.join(work, "manifest"),
                                   os.path.join(work, "tables"), base=snapshot_rows(spark, tables_dir))


def replay_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "daily-runs")
    return daily_runs.run_days(spark, queue_files(spark, tables_dir), sheet_rows(spark, tables_dir),
                               *[os.path.join(work, part) for part in ("history", "manifest", "tables", "runs")],
                               base=snapshot_rows(spark, tables_dir))


# Streaming ---------------------------------------------------------------------------------

def _landed(tables_dir: str, name: str) -> str:
    """A table as a stream's path, whether it is stored as one file or as a folder of parts."""
    return f"{table_path(tables_dir, name)}*"


def streaming_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "stream-trend")
    sink = os.path.join(work, "trend")
    rows = stream.snapshot_stream(spark, _landed(tables_dir, "snapshot_rows"))
    stream.run_to_completion(stream.start_daily_trend(rows, sink, os.path.join(work, "checkpoint")))
    return stream.read_daily_trend(spark, sink)


def streaming_recommendation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "stream-labels")
    sink = os.path.join(work, "counts")
    rows = stream.snapshot_stream(spark, _landed(tables_dir, "snapshot_rows"))
    stream.run_to_completion(stream.start_recommendation_counts(rows, sink, os.path.join(work, "checkpoint")))
    return spark.read.parquet(sink)


def streaming_latest_entity_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "stream-latest")
    sink = os.path.join(work, "latest")
    rows = stream.snapshot_stream(spark, _landed(tables_dir, "snapshot_rows"))
    stream.run_to_completion(stream.start_latest_entity_state(rows, sink, os.path.join(work, "checkpoint")))
    return stream.read_latest_entity_state(spark, sink)


def streaming_vanished_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "stream-vanished")
    sink = os.path.join(work, "vanished")
    rows = stream.snapshot_stream(spark, _landed(tables_dir, "snapshot_rows"))
    stream.run_to_completion(vanished.start_vanished_entities(rows, sink, os.path.join(work, "checkpoint")))
    return vanished.read_vanished_entities(spark, sink)


def incremental_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = work_dir(spark, "incremental")
    history_path, manifest_path = os.path.join(work, "history"), os.path.join(work, "manifest")
    listing = incremental.listing_stream(spark, _landed(tables_dir, "queue_files"))
    stream.run_to_completion(incremental.start_incremental_import(
        listing, sheet_rows(spark, tables_dir), history_path, manifest_path,
        os.path.join(work, "checkpoint")))
    return incremental.history_sources(spark, history_path, manifest_path,
                                       base=snapshot_rows(spark, tables_dir))
