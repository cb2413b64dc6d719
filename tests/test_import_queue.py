"""Import runs over a made-up queue: statuses, replaced dates and reruns."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from adlake.plans import importer, report
from adlake.schema import QUEUE_SCHEMA, SHEET_ROWS_SCHEMA
from adlake.sources import history
from rows import history_rows

SHEET = "Sponsored Products Campaigns"
HEADER = ["Entity", "Campaign ID", "Clicks", "Orders", "Impressions", "Spend", "Sales"]


def _t(day, hour):
    return datetime.datetime(2026, 4, day, hour, 0, 0)


# file_id, name, modified, sheet names, data rows (None: no sheet rows at all)
QUEUE = [
    (1, "sp_20260401.xlsx", _t(1, 9), [SHEET], 2),
    (2, "sp_20260402_a.xlsx", _t(2, 9), [SHEET], 3),
    (3, "sp_20260402_b.xlsx", _t(2, 10), [SHEET], 1),
    (4, "sp_20260301-20260331.xlsx", _t(3, 9), [SHEET], 1),
    (5, "report.xlsx", _t(3, 9), [SHEET], 1),
    (6, "sp_20261340.xlsx", _t(3, 9), [SHEET], 1),
    (7, "sp_20260403.xlsx", _t(3, 9), None, None),
    (8, "sp_20260406.xlsx", _t(3, 9), ["Sponsored Brands Campaigns"], None),
    (9, "sp_20260404.xlsx", _t(4, 9), [SHEET], 0),
    (10, "sp_20260405.XLSX", _t(5, 9), [SHEET], 1),
    (11, "notes.csv", _t(5, 9), None, None),
]
EXPECTED = {1: "imported", 2: "superseded", 3: "imported", 4: "imported", 5: "no_date",
            6: "bad_date", 7: "unreadable", 8: "unreadable", 9: "empty"}


def _inputs(spark):
    queue = spark.createDataFrame([(fid, f"import_queue/{n}", n, 10 * fid, m, s)
                                   for fid, n, m, s, _ in QUEUE], QUEUE_SCHEMA)
    rows = []
    for fid, _, _, _, n in QUEUE:
        if n is None:
            continue
        rows.append((fid, SHEET, 1, HEADER))
        for i in range(n):
            rows.append((fid, SHEET, i + 2, ["Campaign", f"C{fid}", str(i + 1), "0", "100", "1.5", "0"]))
    return queue, spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)


def _seeded_store(spark, scratch):
    path = os.path.join(scratch, "history")
    history.write_history(history_rows(spark, [
        {"report_date": datetime.date(2026, 4, 1), "entity": "Campaign", "campaign_id": "OLD"},
        {"report_date": datetime.date(2026, 3, 29), "entity": "Campaign", "campaign_id": "KEEP"}]), path)
    return path


def test_manifest_statuses_and_replaced_dates(spark, scratch):
    queue, sheet_rows = _inputs(spark)
    store = _seeded_store(spark, scratch)
    manifest = importer.bulk_import(spark, queue, sheet_rows, store, os.path.join(scratch, "manifest"))
    got = {r["file_id"]: (r["status"], r["n_rows"]) for r in manifest.collect()}
    assert {k: v[0] for k, v in got.items()} == EXPECTED
    assert got[2] == ("superseded", 3) and got[3] == ("imported", 1) and got[9] == ("empty", 0)
    stored = history.scan_history(spark, store)
    by_date = {r["report_date"]: sorted(r["ids"]) for r in
               stored.groupBy("report_date").agg(F.collect_list("campaign_id").alias("ids")).collect()}
    assert by_date == {datetime.date(2026, 3, 29): ["KEEP"], datetime.date(2026, 4, 1): ["C1", "C1"],
                       datetime.date(2026, 4, 2): ["C3"], datetime.date(2026, 3, 1): ["C4"]}
    current = importer.select_current_report(manifest).collect()
    assert [(r["file_id"], r["report_date"]) for r in current] == [(3, datetime.date(2026, 4, 2))]


def test_rerun_on_the_same_queue_changes_nothing(spark, scratch):
    queue, sheet_rows = _inputs(spark)
    store = _seeded_store(spark, scratch)
    manifest_path = os.path.join(scratch, "manifest")
    first = sorted(importer.bulk_import(spark, queue, sheet_rows, store, manifest_path).collect())
    before = sorted(history.scan_history(spark, store).collect())
    second = sorted(importer.bulk_import(spark, queue, sheet_rows, store, manifest_path).collect())
    assert second == first
    assert sorted(history.scan_history(spark, store).collect()) == before


def test_changed_file_is_imported_again(spark, scratch):
    queue, sheet_rows = _inputs(spark)
    store = _seeded_store(spark, scratch)
    manifest_path = os.path.join(scratch, "manifest")
    importer.bulk_import(spark, queue, sheet_rows, store, manifest_path)
    grown = queue.withColumn("size_bytes", F.when(F.col("file_id") == 1, 999).otherwise(F.col("size_bytes")))
    extra = spark.createDataFrame([(1, SHEET, 4, ["Campaign", "C1", "9", "0", "1", "0", "0"])],
                                  SHEET_ROWS_SCHEMA)
    manifest = importer.bulk_import(spark, grown, sheet_rows.unionByName(extra), store, manifest_path)
    assert {r["file_id"]: r["n_rows"] for r in manifest.collect()}[1] == 3
    day1 = history.scan_history(spark, store).filter(F.col("report_date") == datetime.date(2026, 4, 1))
    assert day1.count() == 3


def test_no_current_report_and_no_fallback_publishes_nothing(spark, scratch):
    queue, sheet_rows = _inputs(spark)
    only_bad = queue.filter(F.col("file_id").isin(5, 6, 7))
    out = report.run_daily_report(spark, only_bad, sheet_rows, _seeded_store(spark, scratch),
                                  os.path.join(scratch, "manifest"), os.path.join(scratch, "out"))
    assert out.count() == 0 and not os.path.exists(os.path.join(scratch, "out"))


def test_fallback_workbook_is_stored_under_the_run_date(spark, scratch):
    from test_workbook import _xlsx
    header = "".join(f'<c r="{c}1" t="inlineStr"><is><t>{h}</t></is></c>'
                     for c, h in zip("ABCD", ["Entity", "Campaign ID", "Clicks", "Orders"]))
    data = ('<c r="A2" t="inlineStr"><is><t>Campaign</t></is></c><c r="B2"><v>1.5E+1</v></c>'
            '<c r="C2"><v>30</v></c><c r="D2"><v>0</v></c>')
    content = _xlsx({SHEET: f'<sheetData><row r="1">{header}</row><row r="2">{data}</row></sheetData>'}, [])
    folder = os.path.join(scratch, "fallback")
    os.makedirs(folder)
    with open(os.path.join(folder, "manual.xlsx"), "wb") as f:
        f.write(content)
    queue, sheet_rows = _inputs(spark)
    day = datetime.date(2026, 5, 1)
    store = _seeded_store(spark, scratch)
    out = report.run_daily_report(spark, queue.filter(F.col("file_id") == 5), sheet_rows, store,
                                  os.path.join(scratch, "manifest"), os.path.join(scratch, "out"),
                                  fallback_path=os.path.join(folder, "manual.xlsx"), run_date=day)
    published = {r["table_name"]: r["n_rows"] for r in out.collect()}
    assert published["analysed"] == 1 and published["failing_family"] == 1
    stored = history.scan_history(spark, store).filter(F.col("report_date") == day).collect()
    assert [(r["campaign_id"], r["clicks"]) for r in stored] == [("15", 30)]


def test_current_report_falls_back_only_without_an_import(spark, scratch):
    queue, sheet_rows = _inputs(spark)
    day = datetime.date(2026, 5, 1)
    manifest = importer.bulk_import(spark, queue, sheet_rows, _seeded_store(spark, scratch),
                                    os.path.join(scratch, "manifest"))
    chosen = importer.select_current_report(manifest, "import_queue/manual.xlsx", day).collect()
    assert [(r["file_id"], r["report_date"]) for r in chosen] == [(3, datetime.date(2026, 4, 2))]
    nothing = manifest.filter(F.col("status") != "imported")
    fallback = importer.select_current_report(nothing, "import_queue/manual.xlsx", day).collect()
    assert [(r["file_id"], r["path"], r["report_date"]) for r in fallback] == [
        (None, "import_queue/manual.xlsx", day)]
    assert importer.select_current_report(nothing).count() == 0


def test_a_run_that_dies_before_its_history_write_is_imported_again(spark, scratch):
    queue, sheet_rows = _inputs(spark)
    store = _seeded_store(spark, scratch)
    manifest = os.path.join(scratch, "manifest")
    # Simulate a crash: decisions staged, history never written, manifest not committed.
    importer.import_manifest(queue, sheet_rows).write.parquet(os.path.join(manifest, "_pending", "run_id=0"))
    result = {r["file_id"]: r["status"] for r in
              importer.bulk_import(spark, queue, sheet_rows, store, manifest).collect()}
    assert result == EXPECTED
    assert history.scan_history(spark, store).filter(F.col("campaign_id") == "C3").count() == 1
    assert not os.path.exists(os.path.join(manifest, "_pending", "run_id=0"))


def test_a_known_path_with_another_time_or_size_replaces_its_old_version(spark, scratch):
    store, manifest = os.path.join(scratch, "history"), os.path.join(scratch, "manifest")

    def run(campaign, hour, size, batch=None):
        queue = spark.createDataFrame([(1, "q/sp_20260401.xlsx", "sp_20260401.xlsx", size, _t(1, hour), [SHEET])],
                                      QUEUE_SCHEMA)
        cells = spark.createDataFrame([(1, SHEET, 1, ["Campaign ID"]), (1, SHEET, 2, [campaign])], SHEET_ROWS_SCHEMA)
        status = importer.bulk_import(spark, queue, cells, store, manifest, batch=batch).first()["status"]
        return status, [r["campaign_id"] for r in history.scan_history(spark, store).collect()]

    assert run("first", 9, 10) == ("imported", ["first"])
    assert run("older", 8, 10, batch="stream/0") == ("imported", ["older"])
    assert run("newer", 11, 10) == ("imported", ["newer"])
    assert run("larger", 11, 12) == ("imported", ["larger"])
    # A batch that is replayed after its run was recorded changes nothing.
    assert run("replayed", 12, 12, batch="stream/0") == ("imported", ["larger"])


def test_an_older_file_from_a_stream_does_not_replace_a_newer_one(spark, scratch):
    queue, sheet_rows = _inputs(spark)
    store, manifest = os.path.join(scratch, "history"), os.path.join(scratch, "manifest")
    importer.bulk_import(spark, queue.filter("file_id = 3"), sheet_rows, store, manifest)
    late = importer.bulk_import(spark, queue.filter("file_id = 2"), sheet_rows, store, manifest, batch="stream/0")
    assert [r["status"] for r in late.collect()] == ["superseded"]
    assert [r["campaign_id"] for r in history.scan_history(spark, store).collect()] == ["C3"]
