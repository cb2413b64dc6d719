"""Every history, sheet and import job against its DuckDB statement."""

from __future__ import annotations

import os

import pytest

from adlake.operators import (bids, changes, classify, families, labels, latest, periods, phrases, portfolios,
                              scorecards, trend)
from adlake.plans import importer, jobs, report
from adlake.sources import history, queue, sheets
from adlake.streaming import history as stream
from adlake.streaming import importer as incremental
from adlake.streaming import vanished
from compare import compare, duckdb_connection

PAIRS = {
    "keyword_scope": latest.KEYWORD_SCOPE_SQL,
    "latest_keyword_state": latest.LATEST_KEYWORD_STATE_SQL,
    "latest_entity_state": latest.LATEST_ENTITY_STATE_SQL,
    "latest_campaign_name": latest.LATEST_CAMPAIGN_NAME_SQL,
    "latest_ad_group_name": latest.LATEST_AD_GROUP_NAME_SQL,
    "stale_entities": latest.STALE_ENTITIES_SQL,
    "snapshot_key_conflicts": latest.SNAPSHOT_KEY_CONFLICTS_SQL,
    "keyword_class_lenient": classify.KEYWORD_CLASS_LENIENT_SQL,
    "keyword_class_strict": classify.KEYWORD_CLASS_STRICT_SQL,
    "campaign_flags": classify.CAMPAIGN_FLAGS_SQL,
    "campaign_class": classify.CAMPAIGN_CLASS_SQL,
    "keyword_class_counts": classify.KEYWORD_CLASS_COUNTS_SQL,
    "campaign_class_counts": classify.CAMPAIGN_CLASS_COUNTS_SQL,
    "class_summary": classify.CLASS_SUMMARY_SQL,
    "class_shares": classify.CLASS_SHARES_SQL,
    "daily_trend": trend.DAILY_TREND_SQL,
    "history_freshness": trend.HISTORY_FRESHNESS_SQL,
    "trend_dashboard": trend.TREND_DASHBOARD_SQL,
    "preview_rows": trend.PREVIEW_ROWS_SQL,
    "ad_ratios": labels.AD_RATIOS_SQL,
    "display_metrics": labels.DISPLAY_METRICS_SQL,
    "rule_flags": labels.RULE_FLAGS_SQL,
    "recommend": labels.RECOMMEND_SQL,
    "analyse_current_report": labels.ANALYSE_CURRENT_REPORT_SQL,
    "superstar_keywords": labels.SUPERSTAR_KEYWORDS_SQL,
    "recommendation_counts": labels.RECOMMENDATION_COUNTS_SQL,
    "label_history": labels.LABEL_HISTORY_SQL,
    "recommendation_counts_by_date": labels.RECOMMENDATION_COUNTS_BY_DATE_SQL,
    "failing_campaign_family": families.FAILING_CAMPAIGN_FAMILY_SQL,
    "clean_campaign_family": families.CLEAN_CAMPAIGN_FAMILY_SQL,
    "campaign_id_sets": families.CAMPAIGN_ID_SETS_SQL,
    "clean_campaign_ids": families.CLEAN_CAMPAIGN_IDS_SQL,
    "backfill_campaign_name": scorecards.BACKFILL_CAMPAIGN_NAME_SQL,
    "backfill_ad_group_name": scorecards.BACKFILL_AD_GROUP_NAME_SQL,
    "keyword_detail": scorecards.KEYWORD_DETAIL_SQL,
    "campaign_scorecard": scorecards.CAMPAIGN_SCORECARD_SQL,
    "weak_keywords": scorecards.WEAK_KEYWORDS_SQL,
    "strong_keywords": scorecards.STRONG_KEYWORDS_SQL,
    "good_campaigns": scorecards.GOOD_CAMPAIGNS_SQL,
    "weak_campaigns": scorecards.WEAK_CAMPAIGNS_SQL,
    "discover_reports": queue.DISCOVER_REPORTS_SQL,
    "report_date_from_name": queue.REPORT_DATE_FROM_NAME_SQL,
    "normalize_headers": sheets.NORMALIZE_HEADERS_SQL,
    "pad_missing_columns": sheets.PAD_MISSING_COLUMNS_SQL,
    "repair_ids": sheets.REPAIR_IDS_SQL,
    "coerce_metrics_null": sheets.COERCE_METRICS_NULL_SQL,
    "coerce_metrics_zero": sheets.COERCE_METRICS_ZERO_SQL,
    "scan_workbooks": sheets.SCAN_WORKBOOKS_SQL,
    "file_schema_report": sheets.FILE_SCHEMA_REPORT_SQL,
    "stamp_report_date": importer.STAMP_REPORT_DATE_SQL,
    "scan_history": history.SCAN_HISTORY_SQL,
    "bulk_import": importer.BULK_IMPORT_SQL,
    "write_snapshot": importer.WRITE_SNAPSHOT_SQL,
    "select_current_report": importer.SELECT_CURRENT_REPORT_SQL,
    "streaming_daily_trend": stream.STREAMING_DAILY_TREND_SQL,
    "streaming_latest_entity_state": stream.STREAMING_LATEST_ENTITY_STATE_SQL,
    "publish_report": report.PUBLISH_REPORT_SQL,
    "incremental_import": incremental.INCREMENTAL_IMPORT_SQL,
    "campaign_setting_changes": changes.CAMPAIGN_SETTING_CHANGES_SQL,
    "entities_by_date": changes.ENTITIES_BY_DATE_SQL,
    "streaming_recommendation_counts": stream.STREAMING_RECOMMENDATION_COUNTS_SQL,
    "keyword_bid_changes": changes.KEYWORD_BID_CHANGES_SQL,
    "streaming_vanished_entities": vanished.VANISHED_ENTITIES_SQL,
    "bid_change_outcomes": bids.BID_CHANGE_OUTCOMES_SQL,
    "bid_update_upload": bids.BID_UPDATE_UPLOAD_SQL,
    "keyword_phrase_performance": phrases.KEYWORD_PHRASE_PERFORMANCE_SQL,
    "competing_keywords": phrases.COMPETING_KEYWORDS_SQL,
    "portfolio_trend": portfolios.PORTFOLIO_TREND_SQL,
    "entity_validity_periods": periods.VALIDITY_PERIODS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    ok, detail = compare(getattr(jobs, name)(spark, tables), duckdb_connection(tables), PAIRS[name])
    assert ok, detail


@pytest.mark.parametrize("name", ["weak_keywords", "strong_keywords", "good_campaigns",
                                  "weak_campaigns", "daily_trend", "preview_rows"])
def test_ordered_outputs_keep_sql_order(spark, data_root, name):
    """Sorted tables agree with the statement's order on their sort columns."""
    tables = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(spark, tables)
    sort_cols = {"weak_keywords": ["campaign_name", "ad_group_name"], "strong_keywords": ["acos_pct"],
                 "good_campaigns": ["acos_pct"], "weak_campaigns": ["acos_pct"],
                 "daily_trend": ["report_date"], "preview_rows": list(df.columns)}[name]
    got = [tuple(r[c] for c in sort_cols) for r in df.collect()]
    con = duckdb_connection(tables)
    cur = con.execute(PAIRS[name])
    names = [d[0] for d in cur.description]
    want = [tuple(r[names.index(c)] for c in sort_cols) for r in cur.fetchall()]
    assert [tuple(map(_f, g)) for g in got] == [tuple(map(_f, w)) for w in want]


def _f(v):
    return float(v) if hasattr(v, "as_tuple") else v
