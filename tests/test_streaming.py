"""Streams over snapshot files that land in several batches, out of date order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adlake.operators import latest, trend
from adlake.plans import jobs
from adlake.sources.history import conform
from adlake.streaming import history as stream


def _land(spark, data_root, folder, dates):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "snapshot_rows.parquet"))
    for i, d in enumerate(dates):
        rows.filter(F.col("report_date") == d).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return rows


def _move_into(folder, target, names):
    for n in names:
        for f in os.listdir(os.path.join(folder, n)):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, n, f), os.path.join(target, f"{n}-{f}"))


def test_trend_stream_with_late_dates_and_restart(spark, data_root, scratch):
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    all_rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "snapshot_rows.parquet"))
    dates = sorted({r[0] for r in all_rows.select("report_date").distinct().collect()}, reverse=True)
    _land(spark, data_root, staging, dates)
    names = [f"part{i}" for i in range(len(dates))]
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    # First run sees the newest half of the dates; the older dates land later.
    _move_into(staging, landing, names[: len(names) // 2])
    stream.run_to_completion(stream.start_daily_trend(
        stream.snapshot_stream(spark, landing, max_files_per_trigger=2), sink, cp))
    _move_into(staging, landing, names[len(names) // 2:])
    stream.run_to_completion(stream.start_daily_trend(
        stream.snapshot_stream(spark, landing, max_files_per_trigger=3), sink, cp))
    # A restart with nothing new adds nothing.
    stream.run_to_completion(stream.start_daily_trend(stream.snapshot_stream(spark, landing), sink, cp))
    got = sorted(tuple(r) for r in stream.read_daily_trend(spark, sink).collect())
    want = sorted(tuple(r) for r in trend.daily_trend(all_rows).collect())
    assert got == want


def test_latest_state_stream_never_goes_back_in_time(spark, data_root, scratch):
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    all_rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "snapshot_rows.parquet"))
    dates = sorted({r[0] for r in all_rows.select("report_date").distinct().collect()}, reverse=True)
    _land(spark, data_root, staging, dates)
    names = [f"part{i}" for i in range(len(dates))]
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    for chunk in (names[:3], names[3:]):  # newest dates first, older ones after a restart
        _move_into(staging, landing, chunk)
        stream.run_to_completion(stream.start_latest_entity_state(
            stream.snapshot_stream(spark, landing, max_files_per_trigger=4), sink, cp))
    got = {tuple(r[:5]): (r["report_date"], r["clicks"])
           for r in stream.read_latest_entity_state(spark, sink).collect()}
    newest = latest.latest_entity_state(all_rows).collect()
    assert len(got) == len(newest)
    for r in newest:
        assert got[tuple(r[c] for c in ["entity", "campaign_id", "ad_group_id", "keyword_id",
                                        "product_targeting_id"])][0] == r["report_date"]


def test_latest_state_sink_keeps_few_folders(spark, scratch):
    landing, sink, cp = (os.path.join(scratch, n) for n in ("landing", "sink", "cp"))
    for i in range(7):  # made-up rows: campaign 0 changes in every batch, campaign i only in batch i
        rows = spark.range(2).select(F.lit("Campaign").alias("entity"), (F.col("id") * i).cast("string").alias("campaign_id"),
                                     F.lit(i).cast("long").alias("clicks"), F.date_add(F.lit("2026-01-01").cast("date"), i).alias("report_date"))
        conform(rows).distinct().coalesce(1).write.mode("append").parquet(landing)
        stream.run_to_completion(stream.start_latest_entity_state(stream.snapshot_stream(spark, landing), sink, cp))
        got = {r["campaign_id"]: r["clicks"] for r in stream.read_latest_entity_state(spark, sink).collect()}
        assert got == {"0": i} | {str(k): k for k in range(1, i + 1)}
    assert sorted(f for f in os.listdir(sink) if f.startswith("level=")) == ["level=0", "level=1", "level=2"]


def test_label_count_stream_matches_batch_counts_after_a_restart(spark, data_root, scratch):
    from adlake.operators import labels
    staging, landing = os.path.join(scratch, "staging"), os.path.join(scratch, "landing")
    os.makedirs(landing)
    all_rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "snapshot_rows.parquet"))
    dates = sorted({r[0] for r in all_rows.select("report_date").distinct().collect()})
    _land(spark, data_root, staging, dates)
    names = [f"part{i}" for i in range(len(dates))]
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    for chunk in (names[::2], names[1::2]):  # every other date first, the rest after a restart
        _move_into(staging, landing, chunk)
        stream.run_to_completion(stream.start_recommendation_counts(
            stream.snapshot_stream(spark, landing, max_files_per_trigger=5), sink, cp))
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    want = sorted(tuple(r) for r in labels.recommendation_counts_by_date(all_rows).collect())
    assert got == want


@pytest.mark.parametrize("job", ["streaming_daily_trend", "streaming_latest_entity_state",
                                 "streaming_recommendation_counts", "incremental_import"])
def test_streams_read_tables_stored_as_folders(spark, data_root, scratch, job):
    """A table of several part files gives the same result as one file."""
    given = os.path.join(data_root, "sf0.001")
    for name in ("snapshot_rows", "queue_files", "sheet_rows"):
        spark.read.parquet(f"{given}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    parts, whole = (getattr(jobs, job)(spark, folder).collect() for folder in (scratch, given))
    assert len(whole) > 0 and sorted(map(str, parts)) == sorted(map(str, whole))
