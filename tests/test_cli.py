"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import os

from adlake.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = set(job_names())
    assert {"daily_trend", "bulk_import", "run_daily_report", "keyword_bid_changes"} <= names
    assert not any(n.startswith("_") for n in names)


def test_list_and_write(spark, data_root, scratch, capsys):
    assert main(["--list"]) == 0
    assert "daily_trend" in capsys.readouterr().out
    out = os.path.join(scratch, "trend")
    assert main(["daily_trend", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_two_daily_runs_build_one_history(spark, scratch):
    from test_workbook import _xlsx
    folder, store, manifest, out = (os.path.join(scratch, n) for n in ("in", "history", "manifest", "out"))
    os.makedirs(folder)
    for day in ("20260401", "20260402"):
        cells = [["Entity", "Campaign ID", "Clicks"], ["Campaign", f"C{day}", "30"]]
        rows = "".join("<row>" + "".join(f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in r) + "</row>" for r in cells)
        with open(os.path.join(folder, f"sp_{day}.xlsx"), "wb") as f:
            f.write(_xlsx({"Sponsored Products Campaigns": f"<sheetData>{rows}</sheetData>"}, []))
        assert main(["daily", folder, "--history", store, "--manifest", manifest, "--out", out]) == 0
        assert [r["campaign_id"] for r in spark.read.parquet(os.path.join(out, "analysed")).collect()] == [f"C{day}"]
    assert sorted(os.listdir(store))[-2:] == ["report_date=2026-04-01", "report_date=2026-04-02"]
