"""Rule boundaries: action labels and keyword classes on hand-made rows."""

from __future__ import annotations

import pytest

from adlake.operators import classify, labels
from rows import history_rows

# entity, impressions, clicks, orders, spend, sales, recommendation, lenient, strict
BOUNDARIES = [
    ("Campaign", 5000, 21, 0, 10.00, 0.00, "REBUILD_CAMPAIGN", None, None),
    ("Campaign", 5000, 21, None, 10.00, 0.00, "REBUILD_CAMPAIGN", None, None),
    ("Campaign", 5000, 20, 0, 10.00, 0.00, "NOT_BIDDABLE", None, None),
    ("Keyword", 5000, 50, 6, 29.99, 100.00, "SUPERSTAR", "AVERAGE", "AVERAGE"),
    ("Keyword", 3000, 30, 6, 20.00, 100.00, "SUPERSTAR", "STRONG", "STRONG"),
    ("Keyword", 2999, 30, 6, 20.00, 100.00, "NORMAL", "AVERAGE", "AVERAGE"),
    ("Keyword", 5000, 50, 6, 30.00, 100.00, "NORMAL", "AVERAGE", "AVERAGE"),
    ("Keyword", 10000, 60, 9, 20.00, 100.00, "NORMAL", "STRONG", "STRONG"),
    ("Keyword", 5000, 50, 6, 40.00, 100.00, "HIGH_ACOS", "AVERAGE", "AVERAGE"),
    ("Keyword", 5000, 20, 1, 10.00, 100.00, "NORMAL", "AVERAGE", "AVERAGE"),
    ("Keyword", 1000, 3, 0, 1.00, 0.00, "LOW_CR", "AVERAGE", "AVERAGE"),
    ("Keyword", 1000, 2, 0, 1.00, 0.00, "LOW_CTR", "AVERAGE", "AVERAGE"),
    ("Keyword", 999, 2, 0, 1.00, 0.00, "LOW_IMPRESSIONS", "WEAK", "AVERAGE"),
    ("Keyword", 999, 2, 0, 1.00, 2.00, "HIGH_ACOS", "WEAK", "WEAK"),
    ("Keyword", 999, 2, 0, 0.80, 2.00, "HIGH_ACOS", "AVERAGE", "AVERAGE"),
    ("Keyword", 0, 0, 0, 0.00, 0.00, "NO_IMPRESSIONS", "WEAK", "AVERAGE"),
    ("Keyword", None, None, None, None, None, "NO_IMPRESSIONS", "WEAK", "AVERAGE"),
    (None, 5000, 50, 6, 29.99, 100.00, "NORMAL", None, None),
    (None, 5000, 50, 6, 40.00, 100.00, "HIGH_ACOS", None, None),
    # Exact decimal money: 1.20 / 3.00 is exactly 0.40 (a double quotient falls just below).
    ("Keyword", 5000, 50, 6, 1.20, 3.00, "HIGH_ACOS", "AVERAGE", "AVERAGE"),
]


def _frame(spark):
    rows = []
    for i, (entity, imp, clk, ords, spend, sales, *_rest) in enumerate(BOUNDARIES):
        rows.append({"entity": entity, "campaign_id": "1", "ad_group_id": "2", "keyword_id": str(100 + i),
                     "impressions": imp, "clicks": clk, "orders": ords, "spend": spend, "sales": sales})
    return history_rows(spark, rows)


def test_recommendation_boundaries(spark):
    got = {r["keyword_id"]: r["recommendation"] for r in labels.labelled(_frame(spark)).collect()}
    for i, case in enumerate(BOUNDARIES):
        assert got[str(100 + i)] == case[6], case


@pytest.mark.parametrize("strict", [False, True])
def test_keyword_class_boundaries(spark, strict):
    classed = classify.classify_keywords(_frame(spark), strict=strict)
    got = {r["keyword_id"]: r["keyword_class"] for r in classed.collect()}
    for i, case in enumerate(BOUNDARIES):
        want = case[8] if strict else case[7]
        if want is not None:
            assert got[str(100 + i)] == want, case


def test_strict_weak_implies_lenient_weak(spark):
    lenient = {r["keyword_id"]: r["keyword_class"]
               for r in classify.classify_keywords(_frame(spark), strict=False).collect()}
    for r in classify.classify_keywords(_frame(spark), strict=True).collect():
        if r["keyword_class"] == "WEAK":
            assert lenient[r["keyword_id"]] == "WEAK"


def test_nan_money_counts_as_null(spark):
    frame = history_rows(spark, [{"entity": "Keyword", "keyword_id": "9", "impressions": 5000,
                                  "clicks": 50, "orders": 6, "spend": float("nan"), "sales": 100.0}])
    row = labels.ad_ratios(frame).collect()[0]
    assert row["spend"] is None and row["acos"] is None


def test_display_percentages_round_half_away_from_zero(spark):
    # 1/8 = 12.5%; 1/16 = 6.25% -> 6.3; 3/1000 = 0.3%; a negative denominator stays negative.
    frame = history_rows(spark, [
        {"keyword_id": "a", "impressions": 8, "clicks": 1, "orders": 1, "spend": 1.0, "sales": -8.0},
        {"keyword_id": "b", "impressions": 16, "clicks": 1, "orders": 0, "spend": 0.01, "sales": 0.16},
        {"keyword_id": "c", "impressions": 1000, "clicks": 3, "orders": 0, "spend": 0.0, "sales": 0.0},
    ])
    got = {r["keyword_id"]: r for r in labels.display_metrics(frame).collect()}
    assert got["a"]["ctr_pct"] == 12.5 and got["a"]["acos_pct"] == -12.5
    assert got["b"]["ctr_pct"] == 6.3 and got["b"]["acos_pct"] == 6.3
    assert got["c"]["ctr_pct"] == 0.3 and got["c"]["cr_pct"] == 0.0 and got["c"]["acos_pct"] is None
