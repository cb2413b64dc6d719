"""Properties checked against brute-force Python versions on generated histories."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adlake.operators import latest
from adlake.schema import ENTITY_KEY, HISTORY_COLUMNS
from rows import history_rows

DATES = [datetime.date(2026, 1, d) for d in range(1, 6)]
ENTRY = st.fixed_dictionaries({
    "report_date": st.sampled_from(DATES),
    "entity": st.sampled_from(["Campaign", "Keyword", "Product Ad", None]),
    "campaign_id": st.sampled_from(["1", "2", None]),
    "ad_group_id": st.sampled_from(["g", None]),
    "keyword_id": st.sampled_from(["k1", "k2", None]),
    "clicks": st.one_of(st.none(), st.integers(0, 50)),
    "spend": st.one_of(st.none(), st.sampled_from([0.0, 1.25, float("nan")])),
})


def _brute_latest(rows):
    """Newest row per entity key, ties broken on the remaining columns (nulls first)."""
    def order(row):
        rest = [c for c in HISTORY_COLUMNS if c != "report_date" and c not in ENTITY_KEY]
        return (row["report_date"], *[_desc_sort_key(row.get(c)) for c in rest])
    best = {}
    for row in rows:
        key = tuple(row.get(c) for c in ENTITY_KEY)
        if key not in best or order(row) > order(best[key]):
            best[key] = row
    return best


def _desc_sort_key(v):
    # max() over an ascending tiebreak means: null (first) wins, then the smallest value.
    if v is None:
        return (1, 0)
    if isinstance(v, float) and v != v:
        return (0, float("-inf"))  # NaN sorts last ascending, so it loses ties
    return (0, -v) if isinstance(v, (int, float)) else (0, tuple(-ord(ch) for ch in v))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ENTRY, min_size=1, max_size=25))
def test_latest_entity_state_matches_brute_force(spark, rows):
    got = latest.latest_entity_state(history_rows(spark, rows).repartition(3)).collect()
    want = _brute_latest(rows)
    assert len(got) == len(want)
    for r in got:
        w = want[tuple(r[c] for c in ENTITY_KEY)]
        assert r["report_date"] == w["report_date"] and r["clicks"] == w.get("clicks")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ENTRY, min_size=1, max_size=25), seed=st.integers(0, 1000))
def test_row_order_does_not_change_latest_state(spark, rows, seed):
    import random
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = sorted(map(tuple, latest.latest_entity_state(history_rows(spark, rows)).collect()), key=repr)
    b = sorted(map(tuple, latest.latest_entity_state(history_rows(spark, shuffled).repartition(2)).collect()),
               key=repr)
    assert repr(a) == repr(b)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789.eE+- ", max_size=12),
    st.sampled_from(["007", "1.458999E+10", "14589990000.0", "-1", "-1.0", "nan", "--", "abc"])),
    min_size=1, max_size=40))
def test_id_repair_is_idempotent(spark, cells):
    from pyspark.sql import functions as F
    from adlake.sources.sheets import repair_id
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    once = df.select(repair_id(F.col("cell")).alias("once"))
    rows = once.select("once", repair_id(F.col("once")).alias("twice")).collect()
    assert all(r["once"] == r["twice"] for r in rows)


def test_class_counts_sum_to_latest_keywords(spark, data_root):
    import os
    from adlake.operators import classify
    from adlake.sources.tables import snapshot_rows
    history = snapshot_rows(spark, os.path.join(data_root, "odd"))
    lk = latest.latest_keyword_state(history)
    counts = classify.keyword_class_counts(classify.keyword_class_lenient(lk)).collect()
    assert sum(r["n"] for r in counts) == lk.count()
    campaigns = classify.campaign_classes(classify.campaign_flags(classify.keyword_class_lenient(lk)))
    by_class = classify.campaign_class_counts(campaigns).collect()
    assert sum(r["n"] for r in by_class) == lk.select("campaign_id").distinct().count()
