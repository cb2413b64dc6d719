"""The date-partitioned history: latest state, date replacement and schema drift."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from adlake.operators import latest
from adlake.sources import history
from rows import history_rows

D1, D2 = datetime.date(2026, 4, 1), datetime.date(2026, 4, 2)


def test_latest_state_over_two_snapshots(spark):
    rows = []
    for cid, name, c1, c2 in [("C1", "Camp X", 10, 15), ("C2", "Camp Y", 20, 25),
                              ("C3", "Camp Z", 30, 30), ("C4", "Camp MỚI TINH", None, 5)]:
        if c1 is not None:
            rows.append({"report_date": D1, "entity": "Campaign", "campaign_id": cid,
                         "campaign_name": name, "clicks": c1})
        rows.append({"report_date": D2, "entity": "Campaign", "campaign_id": cid,
                     "campaign_name": name, "clicks": c2})
    got = sorted((r["campaign_id"], r["report_date"], r["clicks"])
                 for r in latest.latest_entity_state(history_rows(spark, rows)).collect())
    assert got == [("C1", D2, 15), ("C2", D2, 25), ("C3", D2, 30), ("C4", D2, 5)]


def test_sibling_product_ads_collapse_the_same_way_every_time(spark):
    rows = [{"entity": "Product Ad", "campaign_id": "C", "ad_group_id": "G", "ad_id": a, "clicks": c}
            for a, c in [("A2", 3), ("A1", 7), ("A3", 1)]]
    frame = history_rows(spark, rows)
    first = latest.latest_entity_state(frame).collect()
    assert len(first) == 1
    assert latest.latest_entity_state(frame.repartition(3)).collect() == first


def test_a_full_filter_only_costs_transport(spark, monkeypatch):
    rows = [{"report_date": D1 if i % 3 else day, "entity": "Campaign", "campaign_id": str(i) if i else None,
             "clicks": day.day} for i in range(300) for day in (D1, D2)]
    want = {(str(i) if i else None, 1 if i % 3 else 2) for i in range(300)}
    for words in (1, 1 << 20):
        monkeypatch.setattr(latest, "FILTER_WORDS", words)
        got = latest.latest_entity_state(history_rows(spark, rows)).collect()
        assert len(got) == 300
        assert {(r["campaign_id"], r["report_date"].day) for r in got} == want


def test_writing_a_date_twice_replaces_only_that_date(spark, scratch):
    path = os.path.join(scratch, "history")
    two = history_rows(spark, [{"report_date": D1, "campaign_id": "123", "clicks": 10},
                               {"report_date": D1, "campaign_id": "456", "clicks": 20}])
    history.write_history(two, path)
    history.write_history(history_rows(spark, [{"report_date": D2, "campaign_id": "789"}]), path)
    history.write_history(two, path)
    got = history.scan_history(spark, path).groupBy("report_date").count().collect()
    assert sorted((r[0], r[1]) for r in got) == [(D1, 2), (D2, 1)]
    history.write_history(history_rows(spark, [{"report_date": D1, "campaign_id": "999"}]), path)
    d1 = history.scan_history(spark, path).filter(F.col("report_date") == D1).collect()
    assert [r["campaign_id"] for r in d1] == ["999"]


def test_empty_write_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "history")
    history.write_history(history_rows(spark, [{"report_date": D1, "campaign_id": "1"}]), path)
    history.write_history(history_rows(spark, []), path)
    assert history.scan_history(spark, path).count() == 1


def test_missing_history_reads_as_empty_with_schema(spark, scratch):
    df = history.scan_history(spark, os.path.join(scratch, "nothing-here"))
    assert df.count() == 0 and df.columns[0] == "report_date" and len(df.columns) == 38


def test_snapshots_with_drifting_types_are_conformed(spark, scratch):
    path = os.path.join(scratch, "history")
    # Two snapshots written by other tools: one stores clicks as text, the other lacks spend.
    spark.createDataFrame([("1", "12")], "campaign_id string, clicks string") \
        .write.parquet(os.path.join(path, f"report_date={D1}"))
    spark.createDataFrame([("2", 7, 1.5)], "campaign_id string, clicks long, sales double") \
        .write.parquet(os.path.join(path, f"report_date={D2}"))
    got = sorted((r["report_date"], r["campaign_id"], r["clicks"], r["sales"])
                 for r in history.scan_history(spark, path).collect())
    assert got == [(D1, "1", 12, None), (D2, "2", 7, 1.5)]


def test_files_of_one_date_may_differ_in_types_and_columns(spark, scratch):
    path = os.path.join(scratch, "history")
    day = os.path.join(path, f"report_date={D1}")
    spark.createDataFrame([(1.40000000000042e14, "12.0")], "campaign_id double, clicks string").coalesce(1).write.parquet(day)
    spark.createDataFrame([("007", 7, 1.5, "on")], "campaign_id string, clicks long, sales double, state string") \
        .coalesce(1).write.mode("append").parquet(day)
    got = sorted((r["campaign_id"], r["clicks"], r["sales"], r["state"], r["report_date"])
                 for r in history.scan_history(spark, path).collect())
    assert got == [("007", 7, 1.5, "on", D1), ("140000000000042", 12, None, None, D1)]


def test_types_that_change_back_and_forth_are_read_by_schema(spark, scratch):
    path = os.path.join(scratch, "history with a space")
    for day in range(1, 8):  # clicks are text on days 3, 4 and 6
        kind = "string" if day in (3, 4, 6) else "long"
        spark.createDataFrame([(str(day), str(day) if kind == "string" else day)], f"campaign_id string, clicks {kind}") \
            .coalesce(1).write.parquet(os.path.join(path, f"report_date=2024-03-0{day}"))
    rows = history.scan_history(spark, path)
    assert sorted((str(r["report_date"]), r["campaign_id"], r["clicks"]) for r in rows.collect()) == \
        [(f"2024-03-0{day}", str(day), day) for day in range(1, 8)]
