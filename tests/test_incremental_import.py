"""Incremental import over listing files that land in several batches (made-up queue)."""

from __future__ import annotations

import datetime
import os

from adlake.plans import importer
from adlake.sources import history
from adlake.streaming import history as stream
from adlake.streaming import importer as incremental
from test_import_queue import _inputs, _seeded_store


def _land(spark, rows, schema, staging, landing, name):
    """Write listing rows as one Parquet file and move it into the landing folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(staging, name))
    for f in os.listdir(os.path.join(staging, name)):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staging, name, f), os.path.join(landing, f"{name}.parquet"))


def test_files_applied_once_across_restarts(spark, scratch):
    queue, sheet_rows = _inputs(spark)
    store = _seeded_store(spark, scratch)
    landing, manifest, cp = (os.path.join(scratch, n) for n in ("landing", "manifest", "cp"))
    staging = os.path.join(scratch, "staging")
    os.makedirs(landing)
    by_time = sorted(queue.collect(), key=lambda r: (r["modified_at"], r["path"]))
    half = len(by_time) // 2
    for i, row in enumerate(by_time[:half]):
        _land(spark, [row], queue.schema, staging, landing, f"a{i:02d}")
    first = incremental.start_incremental_import(
        incremental.listing_stream(spark, landing, max_files_per_trigger=1), sheet_rows, store, manifest, cp)
    stream.run_to_completion(first)
    _land(spark, by_time[half:], queue.schema, staging, landing, "b")
    for _ in range(2):  # the second restart finds nothing new
        stream.run_to_completion(incremental.start_incremental_import(
            incremental.listing_stream(spark, landing), sheet_rows, store, manifest, cp))
    got = {r["report_date"]: (r["file_id"], r["n_rows"])
           for r in incremental.history_sources(spark, store, manifest).collect()}
    assert got == {datetime.date(2026, 3, 29): (None, 1), datetime.date(2026, 4, 1): (1, 2),
                   datetime.date(2026, 4, 2): (3, 1), datetime.date(2026, 3, 1): (4, 1)}
    assert history.scan_history(spark, store).count() == 5


def test_a_batch_reads_only_sheets_in_its_range(spark, scratch):
    path = os.path.join(scratch, "sheets")
    spark.range(100).withColumnRenamed("id", "file_id").write.parquet(path)
    batch = spark.createDataFrame([(41,), (43,), (None,)], "file_id long")
    sheets = incremental.sheets_of(batch, spark.read.parquet(path))
    assert sorted(r["file_id"] for r in sheets.collect()) == [41, 42, 43]
    assert "GreaterThanOrEqual(file_id,41)" in sheets._jdf.queryExecution().toString()
    assert incremental.sheets_of(batch.limit(0), sheets).count() == 0


def test_workbooks_landing_in_a_folder_are_imported_once(spark, scratch):
    from test_workbook import _xlsx
    sheet = "Sponsored Products Campaigns"

    def book(campaign, clicks):
        cells = [("Entity", "Campaign"), ("Campaign ID", campaign), ("Clicks", str(clicks))]
        header = "".join(f'<c r="{chr(65 + i)}1" t="inlineStr"><is><t>{h}</t></is></c>'
                         for i, (h, _) in enumerate(cells))
        data = "".join(f'<c r="{chr(65 + i)}2" t="inlineStr"><is><t>{v}</t></is></c>'
                       for i, (_, v) in enumerate(cells))
        return _xlsx({sheet: f'<sheetData><row r="1">{header}</row><row r="2">{data}</row></sheetData>'}, [])

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store, manifest, cp = (os.path.join(scratch, n) for n in ("store", "manifest", "cp"))
    with open(os.path.join(landing, "sp_20260401.xlsx"), "wb") as f:
        f.write(book("A", 1))
    with open(os.path.join(landing, "broken_20260402.xlsx"), "wb") as f:
        f.write(b"not a workbook")
    stream.run_to_completion(incremental.start_folder_import(spark, landing, store, manifest, cp))
    with open(os.path.join(landing, "sp_20260403.xlsx"), "wb") as f:
        f.write(book("B", 3))
    for _ in range(2):
        stream.run_to_completion(incremental.start_folder_import(spark, landing, store, manifest, cp))
    rows = sorted((r["report_date"], r["campaign_id"], r["clicks"])
                  for r in history.scan_history(spark, store).collect())
    assert rows == [(datetime.date(2026, 4, 1), "A", 1), (datetime.date(2026, 4, 3), "B", 3)]
    statuses = {r["path"].rsplit("/", 1)[1]: r["status"]
                for r in importer.read_manifest(spark, manifest).collect()}
    assert statuses == {"sp_20260401.xlsx": "imported", "broken_20260402.xlsx": "unreadable",
                        "sp_20260403.xlsx": "imported"}
