"""The daily run over the test tables, checked against counts taken from its inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlake.plans import jobs
from adlake.sources.tables import queue_files, sheet_rows, snapshot_rows


def test_daily_run_publishes_the_imported_report(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    published = {r["table_name"]: r["n_rows"] for r in jobs.run_daily_report(spark, tables).collect()}
    manifest = {r["path"]: r for r in jobs.bulk_import(spark, tables).collect()}
    imported = [r for r in manifest.values() if r["status"] == "imported"]
    newest = max(imported, key=lambda r: r["report_date"])
    # The analysed table is the newest imported file's data rows.
    assert published["analysed"] == newest["n_rows"]
    data_rows = (sheet_rows(spark, tables)
                 .filter((F.col("sheet_name") == "Sponsored Products Campaigns") & (F.col("row_num") >= 2)
                         & (F.col("file_id") == newest["file_id"])).count())
    assert data_rows == newest["n_rows"]
    # The trend has one row per date of the updated history that holds Campaign rows.
    stored_dates = {r[0] for r in snapshot_rows(spark, tables).filter(F.col("entity") == "Campaign")
                    .select("report_date").distinct().collect()}
    imported_dates = {r["report_date"] for r in imported}
    assert published["trend"] >= len(stored_dates - imported_dates)
    assert published["trend"] <= len(stored_dates | imported_dates)
    assert set(published) <= {"analysed", "failing_family", "clean_family", "superstars",
                              "strong_keywords", "weak_keywords", "good_campaigns", "weak_campaigns",
                              "trend", "class_counts"}
    assert all(n > 0 for n in published.values())
    assert queue_files(spark, tables).count() >= len(manifest)
