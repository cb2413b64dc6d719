"""Plan shape: no Python in the hot path, pruned scans, bounded shuffles."""

from __future__ import annotations

import os

import pytest

from adlake.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["latest_entity_state", "keyword_detail", "campaign_scorecard",
                                  "failing_campaign_family", "scan_workbooks", "class_summary",
                                  "recommendation_counts_by_date", "snapshot_key_conflicts"])
def test_no_python_udf_and_no_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_latest_rows_are_limited_before_the_shuffle(spark, data_root):
    df = jobs.latest_keyword_state(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["latest_entity_state", "latest_keyword_state", "keyword_detail"])
def test_whole_splits_are_not_sorted_for_the_newest_rows(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    sorted_later, read_first = plan.split("FileScan")[0].rsplit("Exchange", 1)
    assert " Sort [" in sorted_later and " Sort [" not in read_first


def test_trend_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.daily_trend(spark, os.path.join(data_root, "sf0.001")))
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "keyword_text" not in read_schema and "spend" in read_schema
    assert "PushedFilters: [IsNotNull(entity), EqualTo(entity,Campaign)]" in plan


def test_current_report_prunes_other_dates(spark, data_root, scratch):
    from adlake.operators import labels
    from adlake.sources import history, tables
    store = os.path.join(scratch, "store")
    history.write_history(tables.snapshot_rows(spark, os.path.join(data_root, "sf0.001")), store)
    plan = _plan(labels.current_report(history.scan_history(spark, store)))
    scan = [line for line in plan.split("\n") if "FileScan" in line and "product" in line][0]
    assert "PartitionFilters: [isnotnull(report_date" in scan and "(report_date#" in scan


@pytest.mark.parametrize("name,absent", [("keyword_class_lenient", ["keyword_text", "campaign_name", "bid"]),
                                         ("keyword_detail", ["bid", "sku", "placement"]),
                                         ("backfill_campaign_name", ["keyword_text", "impressions"])])
def test_keyword_views_read_only_needed_columns(spark, data_root, name, absent):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "keyword_id" in line]
    assert scans
    for scan in scans:
        columns = scan.split("FileScan parquet [")[1].split("]")[0]
        for c in absent:
            assert f"{c}#" not in columns, (c, columns)
