"""Bid outcomes, bid updates, phrases and competing keywords on made-up rows."""

from __future__ import annotations

import datetime
import glob
import os
from decimal import Decimal

from adlake.operators import bids, phrases
from adlake.plans import uploads
from rows import history_rows


def _day(n: int) -> datetime.date:
    return datetime.date(2026, 4, n)


def _keyword(day=None, **values) -> dict:
    row = {"entity": "Keyword", "campaign_id": "C", "ad_group_id": "G", "keyword_id": "K", **values}
    return row | ({"report_date": _day(day)} if day else {})


def test_periods_before_and_after_a_bid_change_are_compared(spark):
    rows = [
        _keyword(1, bid=1.0, clicks=10, impressions=100, orders=1),
        _keyword(1, bid=0.5, clicks=5, impressions=100),             # same date: the greatest value counts
        _keyword(2, clicks=20, impressions=100, orders=2),           # takes the ad group's default, 1.00
        {"entity": "Ad Group", "ad_group_id": "G", "ad_group_default_bid": 0.999, "report_date": _day(2)},
        _keyword(3, clicks=99, impressions=100),                     # no bid at all: skipped
        _keyword(4, bid=2.0, clicks=30, impressions=100, spend=float("nan"), sales=10.0),
        _keyword(5, bid=2.0, clicks=40, impressions=0),
        _keyword(5, keyword_id=None, bid=1.0),                       # another target, without a change
    ]
    found = bids.bid_change_outcomes(history_rows(spark, rows)).collect()
    assert len(found) == 1
    r = found[0]
    assert (r["change_date"], r["old_bid"], r["new_bid"], r["n_before"], r["n_after"]) == (
        _day(4), Decimal("1.00"), Decimal("2.00"), 2, 2)
    assert round(r["ctr_before"], 9) == 0.15 and r["ctr_after"] == 0.3
    assert round(r["cr_before"], 9) == 0.1 and r["cr_after"] is None and r["acos_after"] is None


STAR = {"impressions": 5000, "clicks": 500, "orders": 100, "spend": 10.0, "sales": 1000.0}
COSTLY = {"impressions": 5000, "clicks": 500, "orders": 100, "spend": 900.0, "sales": 1000.0}


def test_bid_updates_are_written_as_an_upload_sheet(spark, scratch):
    rows = [
        _keyword(keyword_id="up", bid=1.13, **STAR),
        _keyword(keyword_id="up", bid=1.13, **STAR),                  # equal rows give one update
        _keyword(keyword_id="down", bid=0.5, ad_group_id="lone", **COSTLY),
        _keyword(keyword_id="default", bid=float("nan"), **COSTLY),
        {"entity": "Ad Group", "ad_group_id": "G", "ad_group_default_bid": 1.0},
        _keyword(keyword_id="torn", bid=1.0, **STAR), _keyword(keyword_id="torn", bid=2.0, **STAR),
        _keyword(keyword_id="old", bid=1.0, state="archived", **STAR),
        _keyword(keyword_id="tiny", bid=0.02, **STAR),                # 0.024 rounds back to 0.02
        _keyword(keyword_id=None, bid=1.0, **STAR),
        _keyword(keyword_id="none", ad_group_id="lone", **STAR),
    ]
    sheet = uploads.write_bid_updates(spark, history_rows(spark, rows), scratch)
    assert {r["keyword_id"]: str(r["bid"]) for r in sheet.collect()} == {"up": "1.36", "down": "0.40", "default": "0.80"}
    lines = [line for f in glob.glob(os.path.join(scratch, "upload", "*.csv")) for line in open(f).read().splitlines()]
    assert lines[0] == "Product,Entity,Operation,Campaign ID,Ad Group ID,Keyword ID,Product Targeting ID,Bid"
    assert "Sponsored Products,Keyword,update,C,G,up,,1.36" in lines
    assert {r["keyword_id"] for r in spark.read.parquet(os.path.join(scratch, "left_out")).collect()} == {"torn"}


def test_each_keyword_counts_once_per_phrase(spark):
    rows = [
        _keyword(keyword_id="1", keyword_text="Big  big\tBIG box", clicks=5, impressions=50, spend=1.005, sales=2.0),
        _keyword(keyword_id="1", keyword_text="big", clicks=7),
        _keyword(keyword_id="2", keyword_text=" big box\n", orders=1, spend=float("nan")),
        _keyword(keyword_id="3", keyword_text=" \t"), _keyword(keyword_id="4"),
        _keyword(keyword_id="5", keyword_text="big", report_date=_day(1) - datetime.timedelta(1)),
    ]
    found = {r["phrase"]: r for r in phrases.keyword_phrase_performance(history_rows(spark, rows)).collect()}
    assert {p: r["n_words"] for p, r in found.items()} == {
        "big": 1, "box": 1, "big big": 2, "big box": 2, "big big big": 3, "big big box": 3}
    big = found["big"]
    assert (big["n_keywords"], big["clicks"], big["orders"], str(big["spend"])) == (2, 7, 1, "1.01")
    assert big["acos"] == 0.505 and found["big big"]["n_keywords"] == 1


def test_competing_keywords_are_in_different_ad_groups(spark):
    def row(keyword, group, text="red  Mug", match="exact", state="enabled"):
        return _keyword(keyword_id=keyword, ad_group_id=group, keyword_text=text, match_type=match, state=state)
    rows = [row("a", "1"), row("b", "2", " RED mug "), row("c", "2", "red mug"), row("d", "3", match="broad"),
            row("e", "4", state="paused"), row("f", None), row("g", "5", "mug"), row("h", "6", ""), row("i", "7", "")]
    found = phrases.competing_keywords(history_rows(spark, rows)).collect()
    assert {(r["keyword_id"], r["n_ad_groups"], r["keyword_text"]) for r in found} == {
        (k, 2, "red mug") for k in "abc"}
