"""Campaign families, name backfill and scorecards on small hand-made hierarchies."""

from __future__ import annotations

import datetime

from adlake.operators import classify, families, labels, latest, scorecards
from rows import history_rows

D1, D2 = datetime.date(2026, 4, 1), datetime.date(2026, 4, 2)


def _kw(cid, kid, **metrics):
    base = {"entity": "Keyword", "campaign_id": cid, "ad_group_id": f"{cid}-g", "keyword_id": kid,
            "report_date": D2}
    base.update(metrics)
    return base


NORMAL_KW = dict(impressions=5000, clicks=20, orders=1, spend=10.0, sales=100.0)
SUPER_KW = dict(impressions=5000, clicks=50, orders=6, spend=29.99, sales=100.0)


def _analysed(spark):
    rows = [
        # Campaign A needs a rebuild: 21 clicks, no orders; its children follow it.
        {"entity": "Campaign", "campaign_id": "A", "clicks": 21, "orders": 0, "impressions": 5000,
         "report_date": D2},
        _kw("A", "a1", **NORMAL_KW),
        # Campaign B: all keywords NORMAL -> clean.
        {"entity": "Campaign", "campaign_id": "B", "clicks": 5, "orders": 1, "impressions": 5000,
         "report_date": D2},
        _kw("B", "b1", **NORMAL_KW), _kw("B", "b2", **NORMAL_KW),
        # Campaign C: one SUPERSTAR keyword flags it -> in neither family.
        _kw("C", "c1", **NORMAL_KW), _kw("C", "c2", **SUPER_KW),
        # Campaign D: a healthy campaign row with no children -> clean.
        {"entity": "Campaign", "campaign_id": "D", "clicks": 5, "orders": 1, "impressions": 5000,
         "report_date": D2},
        # A row without a campaign ID belongs to no family.
        _kw(None, "n1", **NORMAL_KW),
    ]
    return labels.labelled(history_rows(spark, rows))


def test_families(spark):
    analysed = _analysed(spark)
    failing = {r["campaign_id"] for r in families.failing_campaign_family(analysed).collect()}
    clean = sorted(r["campaign_id"] for r in families.clean_campaign_family(analysed).collect())
    assert failing == {"A"}
    assert families.failing_campaign_family(analysed).count() == 2
    assert clean == ["B", "B", "B", "D"]
    sets = {(r["id_set"], r["campaign_id"]) for r in families.campaign_id_sets(analysed).collect()}
    assert {c for s, c in sets if s == "all"} == {"A", "B", "C", "D"}
    assert {c for s, c in sets if s == "flagged"} == {"A", "C"}
    assert {r["campaign_id"] for r in families.clean_campaign_ids(analysed).collect()} == {"B", "D"}


def test_names_backfill_and_renamed_campaign(spark):
    rows = [
        {"entity": "Campaign", "campaign_id": "K", "campaign_name": "Old name", "report_date": D1},
        {"entity": "Campaign", "campaign_id": "K", "campaign_name": "", "report_date": D2},
        {"entity": "Ad Group", "campaign_id": "K", "ad_group_id": "K-g", "ad_group_name": "Group",
         "report_date": D1},
        _kw("K", "k1"),                            # no names of its own
        _kw("K", "k2", campaign_name=""),          # its own '' wins
        _kw("K", "k3", campaign_name="Other"),     # a second name on keyword rows
    ]
    history = history_rows(spark, rows)
    lk = latest.latest_keyword_state(history)
    names = {r["keyword_id"]: r["campaign_name"] for r in scorecards.backfill_campaign_name(lk, history).collect()}
    # The newest non-empty name may come from any level: k3's row on D2 says "Other";
    # the campaign row's own newest name is '' and so does not count.
    assert names == {"k1": "Other", "k2": "", "k3": "Other"}
    groups = {r["keyword_id"]: r["ad_group_name"] for r in scorecards.backfill_ad_group_name(lk, history).collect()}
    assert set(groups.values()) == {"Group"}
    card = scorecards.campaign_scorecard(scorecards.keyword_detail(lk, history))
    assert sorted((r["campaign_name"], r["n_keywords"]) for r in card.collect()) == [("", 1), ("Other", 2)]
    assert classify.campaign_flags(classify.keyword_class_lenient(lk)).count() == 1


def test_all_null_metrics_total_zero_and_sort_first(spark):
    rows = [_kw("Z", "z1"), _kw("Z", "z2"), _kw("Y", "y1", **NORMAL_KW)]
    history = history_rows(spark, rows)
    detail = scorecards.keyword_detail(latest.latest_keyword_state(history), history)
    good = scorecards.good_campaigns(scorecards.campaign_scorecard(detail)).collect()
    assert good[0]["campaign_id"] == "Z" and good[0]["acos_pct"] is None
    assert good[0]["total_impressions"] == 0 and str(good[0]["total_spend"]) == "0.00"
    assert good[1]["acos_pct"] == 10.0


def test_failing_and_clean_families_are_disjoint_on_the_tables(spark, data_root):
    import os
    from adlake.sources.tables import snapshot_rows
    for folder in ("sf0.01", "odd"):
        analysed = labels.analyse_current_report(snapshot_rows(spark, os.path.join(data_root, folder)))
        failing = families.failing_campaign_family(analysed).select("campaign_id").distinct()
        clean = families.clean_campaign_family(analysed).select("campaign_id").distinct()
        assert failing.join(clean, "campaign_id").count() == 0
        ids = {r["campaign_id"] for r in families.clean_campaign_ids(analysed).collect()}
        assert ids == {r["campaign_id"] for r in clean.collect()}
