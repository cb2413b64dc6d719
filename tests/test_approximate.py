"""Approximate per-date statistics against exact answers computed in Python."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from adlake.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keywords_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(tables, "snapshot_rows.parquet")) \
        .select("report_date", "entity", "keyword_id").collect()
    exact = defaultdict(set)
    for r in rows:
        if r["entity"] == "Keyword" and r["keyword_id"] is not None:
            exact[r["report_date"]].add(r["keyword_id"])
    got = {r["report_date"]: r["n_keywords"] for r in jobs.approx_distinct_keywords_by_date(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, ids in exact.items():
        assert abs(got[d] - len(ids)) <= 0.05 * len(ids)


def _cents(x):
    if x is None or x != x:
        return None
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_acos_quantiles_rank_within_one_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(tables, "snapshot_rows.parquet")) \
        .select("report_date", "entity", "spend", "sales").collect()
    values = defaultdict(list)
    for r in rows:
        if r["entity"] in ("Keyword", "Product Targeting"):
            spend, sales = _cents(r["spend"]), _cents(r["sales"])
            if spend is not None and sales is not None and sales > 0:
                values[r["report_date"]].append(float(spend / sales))
    got = {r["report_date"]: r for r in jobs.approx_acos_quantiles_by_date(spark, tables).collect()}
    assert set(got) == set(values)
    for d, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "acos_p50"), (0.9, "acos_p90")):
            v = got[d][col]
            lo, hi = bisect.bisect_left(vals, v - 1e-12), bisect.bisect_right(vals, v + 1e-12)
            assert hi > lo, "the estimate must be one of the date's values"
            target = q * n
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1
