"""Cell typing and header handling of report sheets, on made-up sheet rows."""

from __future__ import annotations

from decimal import Decimal

import datetime

from adlake.schema import QUEUE_SCHEMA, SHEET_ROWS_SCHEMA
from adlake.sources import sheets

SHEET = "Sponsored Products Campaigns"
T0 = datetime.datetime(2026, 4, 1, 8, 0, 0)


def _queue(spark, names):
    rows = [(i + 1, f"import_queue/{n}", n, 100, T0, [SHEET]) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, QUEUE_SCHEMA)


def _sheet(spark, file_id, header, *data):
    rows = [(file_id, SHEET, 1, header)] + [(file_id, SHEET, i + 2, cells) for i, cells in enumerate(data)]
    return spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)


def test_ids_are_repaired_and_unknown_headers_kept(spark):
    header = ["Product", "Entity", "campaign id", "Asset Id", "Clicks", "Ad Group ID", "Keyword ID"]
    data = [
        ["Sponsored Products", "Campaign", "1.458999E+10", "5.0", "12.0", "-1.0", "007"],
        ["Sponsored Products", "Campaign", "14589990000.0", None, "2.7", None, "12"],
        ["Sponsored Products", "Campaign", "abc", "7", "nan", "1.40000000000042E+14", "  "],
        ["Sponsored Products", "Campaign", None, "-2.5", "abc", "3e2", "1e1"],
    ]
    q = _queue(spark, ["sp_20260401.xlsx"])
    scanned = {r["row_num"]: r for r in sheets.scan_workbooks(_sheet(spark, 1, header, *data), q).collect()}
    assert scanned[2]["campaign_id"] == "14589990000"
    assert scanned[3]["campaign_id"] == "14589990000"
    assert scanned[4]["campaign_id"] == "abc"
    assert scanned[5]["campaign_id"] is None
    assert scanned[2]["ad_group_id"] is None  # -1 means no ID
    assert scanned[4]["ad_group_id"] == "140000000000042"
    assert scanned[5]["ad_group_id"] == "300"
    assert scanned[2]["keyword_id"] == "007" and scanned[3]["keyword_id"] == "12"
    assert scanned[5]["keyword_id"] == "10"
    assert [scanned[i]["clicks"] for i in (2, 3, 4, 5)] == [12, 3, None, None]
    assert scanned[2]["extras"] == {"Asset Id": "5.0"}
    assert scanned[3]["extras"] == {"Asset Id": None}
    ids = {(r["row_num"], r["column_name"]): r["id"]
           for r in sheets.repair_ids(_sheet(spark, 1, header, *data), q).collect()}
    assert ids[(2, "Campaign ID")] == "14589990000"
    assert ids[(2, "Asset Id")] == "5"
    assert ids[(5, "Asset Id")] == "-2"
    assert ids[(4, "Asset Id")] == "7"


def test_metrics_null_and_zero(spark):
    header = ["Impressions", "clicks", "Orders", "Spend"]
    data = [["1,000", " 12 ", "--", "1.005"], ["+5e2", "", None, "-0.125"]]
    q = _queue(spark, ["sp_20260401.xlsx"])
    s = _sheet(spark, 1, header, *data)
    null = {r["row_num"]: r for r in sheets.coerce_metrics(s, q).collect()}
    zero = {r["row_num"]: r for r in sheets.coerce_metrics(s, q, missing_as_zero=True).collect()}
    assert null[2]["impressions"] is None and null[2]["clicks"] == 12 and null[2]["orders"] is None
    assert str(null[2]["spend"]) == "1.01" and null[2]["sales"] is None
    assert null[3]["impressions"] == 500 and str(null[3]["spend"]) == "-0.13"
    assert zero[2]["impressions"] == 0 and zero[2]["orders"] == 0 and str(zero[2]["sales"]) == "0.00"
    assert zero[3]["clicks"] == 0


def test_headers_normalized_and_missing_columns_listed(spark):
    header = ["campaign ID", "Campaign Id ", "Entity", "Mystery", "Mystery"]
    q = _queue(spark, ["sp_20260401.xlsx"])
    rows = sheets.report_sheet_rows(_sheet(spark, 1, header), q)
    norm = {r["position"]: r["header"] for r in sheets.normalize_headers(rows).collect()}
    assert norm == {1: "Campaign ID", 2: "Campaign Id ", 3: "Entity", 4: "Mystery", 5: "Mystery"}
    missing = {r["column_name"] for r in sheets.pad_missing_columns(rows).collect()}
    assert "Campaign ID" not in missing and "Entity" not in missing
    assert "Report Date" in missing and len(missing) == 36
    report = sheets.file_schema_report(_sheet(spark, 1, header), q).collect()[0]
    assert report["n_columns"] == 5 and report["n_missing"] == 36 and report["n_renamed"] == 1
    assert report["extra_columns"] == ["Campaign Id ", "Mystery", "Mystery"]


def test_only_discovered_files_are_scanned(spark):
    q = _queue(spark, ["sp_20260401.XLSX", "notes.csv", "~$sp_20260401.xlsx"])
    s = _sheet(spark, 1, ["Entity"], ["Campaign"]).unionByName(_sheet(spark, 3, ["Entity"], ["Keyword"]))
    got = [(r["file_id"], r["entity"]) for r in sheets.scan_workbooks(s, q).collect()]
    assert got == [(3, "Keyword")]


def test_minimal_sheet_pads_every_missing_column(spark):
    q = _queue(spark, ["sp_20260401.xlsx"])
    s = _sheet(spark, 1, ["Product", "Entity", "Campaign ID", "Clicks"],
               ["Sponsored Products", "Campaign", "1.458999e10", "112"])
    row = sheets.scan_workbooks(s, q).collect()[0].asDict()
    assert row["campaign_id"] == "14589990000" and row["clicks"] == 112
    report_columns = {k: v for k, v in row.items() if k not in ("file_id", "row_num", "extras")}
    assert len(report_columns) == 37
    assert sum(v is None for v in report_columns.values()) == 33
    missing = {r["column_name"] for r in sheets.pad_missing_columns(sheets.report_sheet_rows(s, q)).collect()}
    assert len(missing) == 34 and "Report Date" in missing


def test_cells_are_rounded_once_and_ids_are_cut_exactly(spark):
    from pyspark.sql import functions as F

    from adlake.sources.sheets import typed_cell
    cases = [("clicks", "2.49999999999", 2), ("clicks", "2.5", 3), ("clicks", "-2.5", -3), ("clicks", "1E+3", 1000),
             ("clicks", "--", None), ("sales", "1.0049999999999999", Decimal("1.00")), ("sales", "1.005", Decimal("1.01")),
             ("click_through_rate", "1.5E+30", 1.5e30), ("campaign_id", "12.9999999", "12"), ("campaign_id", "-0.9999999", "0"),
             ("campaign_id", "-1.0", None), ("campaign_id", "-5.0", "-5"), ("campaign_id", "007", "007"),
             ("campaign_id", "1.5E+30", "15" + "0" * 29), ("campaign_id", " 1.458999E+10 ", "14589990000"),
             ("campaign_id", "125E-1", "12"), ("campaign_id", ".5", "0"), ("campaign_id", "1E+9999", "1" + "0" * 9999),
             ("campaign_id", "1E0003", "1000"), ("campaign_id", "7E-99999999999", "0"), ("campaign_id", "1E+99999999999", "1E+99999999999"),
             ("campaign_id", None, None), ("campaign_id", "1.2.3", "1.2.3")]
    for column, text, expected in cases:
        row = spark.createDataFrame([(text,)], "t string").select(typed_cell(column, F.col("t"))).first()
        assert row[0] == expected, (column, text)


def test_a_sheet_without_a_header_row_keeps_its_rows(spark):
    q = _queue(spark, ["sp_20260401.xlsx"])
    s = spark.createDataFrame([(1, SHEET, 2, ["Campaign", "5"]), (1, SHEET, 3, None)], SHEET_ROWS_SCHEMA)
    rows = sheets.scan_workbooks(s, q).collect()
    assert [(r["row_num"], r["entity"], r["extras"]) for r in rows] == [(2, None, {}), (3, None, {})]
    assert [r["clicks"] for r in sheets.coerce_metrics(s, q, missing_as_zero=True).collect()] == [0, 0]
    assert sheets.repair_ids(s, q).count() == 0
