"""Setting and bid changes between consecutive snapshots, on hand-made rows."""

from __future__ import annotations

import datetime

from adlake.operators import changes
from rows import history_rows

D1, D2, D3 = (datetime.date(2026, 4, d) for d in (1, 8, 15))


def test_campaign_setting_changes(spark):
    rows = [
        {"report_date": D1, "entity": "Campaign", "campaign_id": "C", "state": "enabled", "daily_budget": 10.0},
        {"report_date": D2, "entity": "Campaign", "campaign_id": "C", "state": "paused", "daily_budget": 10.0},
        # An exact copy on the same date changes nothing.
        {"report_date": D2, "entity": "Campaign", "campaign_id": "C", "state": "paused", "daily_budget": 10.0},
        {"report_date": D3, "entity": "Campaign", "campaign_id": "C", "state": "paused", "daily_budget": None},
        # Other levels and rows without a campaign ID are not campaigns.
        {"report_date": D2, "entity": "Keyword", "campaign_id": "C", "state": "archived"},
        {"report_date": D2, "entity": "Campaign", "campaign_id": None, "state": "archived"},
    ]
    got = sorted((r["report_date"], r["setting"], r["old_value"], r["new_value"])
                 for r in changes.campaign_setting_changes(history_rows(spark, rows)).collect())
    assert got == [(D2, "state", "enabled", "paused"), (D3, "daily_budget", "10.0", None)]


def test_keyword_bid_changes(spark):
    base = {"entity": "Keyword", "campaign_id": "C", "ad_group_id": "G", "keyword_id": "K"}
    rows = [
        {**base, "report_date": D1, "bid": 0.50, "clicks": 10, "sales": 20.0},
        {**base, "report_date": D2, "bid": 0.50, "clicks": 12, "sales": 22.0},
        {**base, "report_date": D3, "bid": 0.75, "clicks": 30, "sales": 90.0},
        {"entity": "Product Targeting", "campaign_id": "C", "ad_group_id": "G", "product_targeting_id": "T",
         "report_date": D1, "bid": None},
        {"entity": "Product Targeting", "campaign_id": "C", "ad_group_id": "G", "product_targeting_id": "T",
         "report_date": D3, "bid": 1.10},
        {"entity": "Ad Group", "campaign_id": "C", "ad_group_id": "G", "report_date": D3, "bid": 9.0},
    ]
    got = sorted(((r["entity"], r["report_date"], r["previous_report_date"], r["old_bid"], r["new_bid"],
                   r["old_clicks"], r["new_clicks"])
                  for r in changes.keyword_bid_changes(history_rows(spark, rows)).collect()), key=repr)
    assert got == sorted([("Keyword", D3, D2, 0.50, 0.75, 12, 30),
                          ("Product Targeting", D3, D1, None, 1.10, None, None)], key=repr)


def test_entities_by_date_counts_sibling_ads_once(spark):
    rows = [{"entity": "Product Ad", "campaign_id": "C", "ad_group_id": "G", "ad_id": a} for a in ("A1", "A2")]
    rows.append({"entity": "Keyword", "campaign_id": "C", "ad_group_id": "G", "keyword_id": "K"})
    got = {r["entity"]: (r["n_rows"], r["n_entities"])
           for r in changes.entities_by_date(history_rows(spark, rows)).collect()}
    assert got == {"Product Ad": (2, 1), "Keyword": (1, 1)}
