"""Imports into a lasting history: workbooks from a table, and one run a day (made-up files)."""

from __future__ import annotations

import datetime
import os
import random

from pyspark.sql import functions as F

from adlake.operators import latest, scorecards, trend
from adlake.plans import daily_runs, importer, report
from adlake.schema import SHEET_ROWS_SCHEMA, WORKBOOK_FILES_SCHEMA
from adlake.sources import history
from rows import history_rows
from test_import_queue import EXPECTED, SHEET, _inputs, _seeded_store
from test_workbook import _xlsx


def _day(n: int) -> datetime.date:
    return datetime.date(2026, 4, n)


def _book(campaigns: list[str], sheet: str = SHEET, tail: str = "</sheetData>") -> bytes:
    def row(n, cells):
        return f'<row r="{n}">' + "".join(f'<c r="{c}{n}" t="inlineStr"><is><r><t>{v[:1]}</t></r><r><t>{v[1:]}</t></r></is></c>'
                                          for c, v in zip("AB", cells)) + "</row>"
    rows = [row(1, ["campaign id", "Spend"]), *[row(i + 2, [c, "1.005"]) for i, c in enumerate(campaigns)]]
    return _xlsx({"Portfolios": "<sheetData/>", sheet: "<sheetData>" + "".join(rows) + tail}, [])


def _workbooks(spark, books: dict[str, bytes]):
    return spark.createDataFrame([
        (i, f"inbox/{name}", name, len(content), datetime.datetime(2026, 4, 9, i), content)
        for i, (name, content) in enumerate(books.items(), 1)], WORKBOOK_FILES_SCHEMA)


def test_workbooks_of_a_table_replace_their_dates_whole_or_not_at_all(spark, scratch):
    store, manifest = os.path.join(scratch, "history"), os.path.join(scratch, "manifest")
    history.write_history(history_rows(spark, [{"report_date": _day(n), "campaign_id": f"stored{n}"} for n in range(1, 9)]), store)
    whole = _book(["x", "x"])
    files = _workbooks(spark, {
        "r_20260401_a.xlsx": _book(["lost"]), "r_20260401_b.xlsx": whole,
        "r_20260402.xlsx": whole[:len(whole) // 2],                    # the download broke off
        "r_20260403.xlsx": _book(["a", "b"], tail="<row"),             # the sheet ends within a row
        "r_20260404.xlsx": _book(["a"], sheet="sponsored products campaigns"),
        "r_20260405.xlsx": _book([]), "r_20260406.XLSX": whole, "r_20260431.xlsx": whole, "r.xlsx": whole,
        "r_20260407.xlsx": b"<html>made-up page</html>", "r_20260410.xlsx": _book(["new"])})
    for _ in range(2):  # the second time changes nothing
        entries = importer.import_workbook_files(spark, files, store, manifest)
        assert {r["file_id"]: r["status"] for r in entries.collect()} == {
            1: "superseded", 2: "imported", 3: "unreadable", 4: "unreadable", 5: "unreadable", 6: "empty",
            8: "bad_date", 9: "no_date", 10: "unreadable", 11: "imported"}
        rows = sorted((r["report_date"].day, r["file_id"], r["campaign_id"], r["spend"])
                      for r in importer.rows_with_source(spark, store, manifest).collect())
        assert rows == [(1, 2, "x", 1.01), (1, 2, "x", 1.01),
                        *[(n, None, f"stored{n}", None) for n in range(2, 9)], (10, 11, "new", 1.01)]


def test_daily_runs_end_where_one_import_of_all_files_does(spark, scratch):
    queue, sheets = _inputs(spark)
    once = _seeded_store(spark, os.path.join(scratch, "once"))
    importer.bulk_import(spark, queue, sheets, once, os.path.join(scratch, "once", "manifest"))
    store = _seeded_store(spark, os.path.join(scratch, "daily"))
    places = [os.path.join(scratch, part) for part in ("manifest", "tables", "runs")]
    first = daily_runs.run_days(spark, queue.filter("file_id < 4"), sheets, store, *places)
    assert [r["run_date"] for r in first.orderBy("run_date").collect()] == [_day(1), _day(2)]
    runs = [tuple(r) for r in daily_runs.run_days(spark, queue, sheets, store, *places).orderBy("run_date").collect()]
    assert runs == [(_day(1), 1, _day(1), 2, 2, 3), (_day(2), 1, _day(2), 1, 3, 4),
                    (_day(3), 1, datetime.date(2026, 3, 1), 1, 4, 5), (_day(4), 0, None, 0, 4, 5)]
    assert sorted(map(str, history.scan_history(spark, store).collect())) == sorted(
        map(str, history.scan_history(spark, once).collect()))
    assert sorted(os.listdir(places[1])) == [f"run_date={_day(n)}" for n in (1, 2, 3)]
    assert {r["file_id"] for r in importer.read_manifest(spark, places[0]).collect()} == set(EXPECTED)
    # Finished runs stay as they are, unless a file of their day turns up late.
    before = {p: os.path.getmtime(os.path.join(places[1], p)) for p in os.listdir(places[1])}
    assert daily_runs.open_days(spark, queue, places[0], places[2]) == []
    daily_runs.run_days(spark, queue, sheets, store, *places)
    assert before == {p: os.path.getmtime(os.path.join(places[1], p)) for p in os.listdir(places[1])}
    late = queue.filter("file_id = 1").withColumns({"path": F.lit("q/late.xlsx"), "file_id": F.lit(77).cast("long")})
    assert daily_runs.open_days(spark, queue.union(late), places[0], places[2]) == [_day(1)]


def test_the_cells_of_one_report_are_typed_in_several_tasks(spark, scratch):
    queue, _ = _inputs(spark)
    cells = [(1, SHEET, 1, ["Campaign ID"]), *[(1, SHEET, n, [f"c{n}"]) for n in range(2, 66)]]
    spark.createDataFrame([(1, _day(1), "imported")], "file_id long, report_date date, status string").write.parquet(f"{scratch}/entries")
    rows = importer.imported_rows(queue, spark.createDataFrame(cells, SHEET_ROWS_SCHEMA).coalesce(1),
                                  spark.read.parquet(f"{scratch}/entries"))
    tasks = [r["task"] for r in rows.select(F.spark_partition_id().alias("task")).collect()]
    assert len(tasks) == 64 and len(set(tasks)) > 1


def test_a_condensed_history_stands_for_its_dates(spark):
    rnd = random.Random(5)
    pick = {"entity": ["Campaign", "Keyword", "Product Targeting", "Ad Group", None], "campaign_id": ["1", "2", None],
            "ad_group_id": ["7", "8", None], "keyword_id": ["k", "l", "m", None], "campaign_name": ["b", "a", "", None],
            "ad_group_name": ["x", "y", "", None], "clicks": [0, 3, None], "orders": [0, 1], "spend": [0.5, 2.005, None],
            "sales": [float("nan"), 9.0, 0.0]}
    rows = history_rows(spark, [{"report_date": _day(rnd.randint(1, 6)), **{c: rnd.choice(v) for c, v in pick.items()}}
                                for _ in range(600)]).localCheckpoint()
    old = F.col("report_date") < _day(5)
    short = report.condensed(rows.filter(old)).localCheckpoint()
    assert short.count() < rows.filter(old).count() / 2

    def tables(history):
        keywords = latest.latest_keyword_rows(history, latest.DETAIL_SOURCE_COLUMNS)
        return [sorted(map(str, t.collect())) for t in (scorecards.keyword_detail(keywords, history), trend.daily_trend(history))]
    assert tables(short.unionByName(rows.filter(~old))) == tables(rows)


def test_a_file_without_a_header_row_is_stored_as_its_manifest_says(spark, scratch):
    queue, _ = _inputs(spark)
    sheets = spark.createDataFrame([(1, SHEET, n, ["Campaign"]) for n in (2, 3)], SHEET_ROWS_SCHEMA)
    store = _seeded_store(spark, scratch)
    entries = importer.bulk_import(spark, queue.filter("file_id = 1"), sheets, store, os.path.join(scratch, "manifest"))
    assert [(r["status"], r["n_rows"]) for r in entries.collect()] == [("imported", 2)]
    stored = history.scan_history(spark, store).filter(F.col("report_date") == _day(1)).collect()
    assert [r["campaign_id"] for r in stored] == [None, None]
