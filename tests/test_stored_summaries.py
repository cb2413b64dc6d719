"""Periods, sketches, portfolios and vanished entities: tables stored beside the history."""

from __future__ import annotations

import datetime
import itertools
import os

from pyspark.sql import functions as F

from adlake.operators import periods, portfolios, sketches
from adlake.schema import ENTITY_KEY, QUEUE_SCHEMA, SHEET_ROWS_SCHEMA
from adlake.sources.tables import snapshot_rows
from adlake.streaming import history as stream
from adlake.streaming import vanished
from rows import history_rows


def _day(n: int) -> datetime.date:
    return datetime.date(2026, 4, n)


def _rows(spark, states: dict[str, str]):
    """Campaigns with a state per date: a letter is a state, a blank means no row."""
    return history_rows(spark, [{"report_date": _day(i + 1), "entity": "Campaign", "campaign_id": c, "state": s}
                                for c, text in states.items() for i, s in enumerate(text) if s != " "])


def test_periods_end_with_a_change_or_a_gap(spark):
    history = _rows(spark, {"a": "eepp", "b": "e ee", "c": "ee"})
    found = {(r["campaign_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["state"])
             for r in periods.validity_periods(history).collect()}
    assert found == {("a", 1, 3, "e"), ("a", 3, None, "p"), ("b", 1, 2, "e"), ("b", 3, None, "e"), ("c", 1, 3, "e")}


def test_periods_give_back_the_state_of_every_date(spark, data_root):
    history = snapshot_rows(spark, os.path.join(data_root, "sf0.001"))
    stored = periods.validity_periods(history).cache()
    by_date = periods.settings_by_date(history).cache()
    for (date,) in history.select("report_date").distinct().orderBy("report_date").collect()[::9]:
        then = by_date.filter(F.col("report_date") == date).drop("report_date")
        now = periods.state_on(stored, date)
        assert now.exceptAll(then).isEmpty() and then.exceptAll(now).isEmpty()


def test_sketches_are_replaced_by_date_and_merge(spark, scratch):
    path = os.path.join(scratch, "summaries")

    def keywords(day, ids):
        return history_rows(spark, [{"report_date": _day(day), "entity": "Keyword", "keyword_id": str(i)} for i in ids])
    sketches.store_summaries(keywords(1, range(500)).union(keywords(2, range(400, 700))), path)
    sketches.store_summaries(keywords(1, range(600)), path)
    found = {(r[0].day, r[1].day): r[2] for r in sketches.distinct_keywords(sketches.read_summaries(spark, path)).collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 2)}
    for pair, exact in {(1, 1): 600, (1, 2): 700, (2, 2): 300}.items():
        assert abs(found[pair] - exact) <= 0.05 * exact


def test_sketches_are_close_to_exact_counts(spark, data_root, scratch):
    history = snapshot_rows(spark, os.path.join(data_root, "sf0.01"))
    sketches.store_summaries(history, scratch + "/s")
    keywords = [set(r[1]) for r in history.filter("entity = 'Keyword'").groupBy("report_date")
                .agg(F.collect_set("keyword_id")).orderBy("report_date").collect()]
    dates = sorted({r[0] for r in sketches.read_summaries(spark, scratch + "/s").select("report_date").collect()})
    for r in sketches.distinct_keywords(sketches.read_summaries(spark, scratch + "/s")).collect():
        exact = len(set().union(*keywords[dates.index(r["from_date"]):dates.index(r["to_date"]) + 1]))
        assert abs(r["n_keywords"] - exact) <= 0.05 * exact


def test_newest_workbook_names_a_portfolio(spark):
    time = datetime.datetime(2026, 4, 1, 8)
    queue = spark.createDataFrame([(i, f"q/{i}.xlsx", f"{i}.xlsx", 1, time + datetime.timedelta(hours=i), [])
                                   for i in (1, 2, 3)], QUEUE_SCHEMA)
    sheets = spark.createDataFrame([
        (1, "Portfolios", 1, ["Portfolio ID", "Portfolio Name"]), (1, "Portfolios", 2, ["1.2E+1", "old"]),
        (1, "Portfolios", 3, ["13", "only here"]),
        (2, "Portfolios", 1, [None, "portfolio name", "PORTFOLIO ID"]), (2, "Portfolios", 2, ["x", "", "12"]),
        (2, "Portfolios", 3, ["x", "new", "12.0"]), (2, "Portfolios", 4, ["x", "later row", "12"]),
        (3, "Portfolios", 1, ["Name"]), (3, "Portfolios", 2, ["12"])], SHEET_ROWS_SCHEMA)
    names = portfolios.portfolio_names(sheets, queue)
    assert {tuple(r) for r in names.collect()} == {("12", "new"), ("13", "only here")}
    history = history_rows(spark, [{"entity": "Campaign", "portfolio_id": p, "spend": s, "sales": 2.0}
                                   for p, s in [("12", 1.0), ("12", 2.0), ("99", 4.0), (None, 8.0)]])
    found = {(r["portfolio_id"], r["portfolio_name"], r["total_spend"], r["acos"])
             for r in portfolios.portfolio_trend(history, names).collect()}
    assert found == {("12", "new", 3.0, 0.75), ("99", None, 4.0, 2.0), (None, None, 8.0, 4.0)}


def test_vanished_entities_do_not_depend_on_the_order_of_arrival(spark, scratch):
    history = _rows(spark, {"a": "e e ", "b": "eeee", "c": "ee  ", "d": "   e"})
    want = {("a", 1, 2), ("a", 3, 4), ("c", 2, 3)}
    for k, order in enumerate(itertools.islice(itertools.permutations(range(1, 5)), 0, 24, 9)):
        landing, sink, checkpoint = (os.path.join(scratch, f"{part}{k}") for part in ("in", "out", "checkpoint"))
        for day in order:  # each day is a batch, and the stream restarts in between
            history.filter(F.col("report_date") == _day(day)).coalesce(1).write.mode("append").parquet(landing)
            rows = stream.snapshot_stream(spark, landing)
            stream.run_to_completion(vanished.start_vanished_entities(rows, sink, checkpoint))
        found = vanished.read_vanished_entities(spark, sink).collect()
        assert {(r["campaign_id"], r["last_report_date"].day, r["missing_since"].day) for r in found} == want
        assert len(found) == len(want)
        reports = vanished.read_changes(spark, sink).groupBy(*ENTITY_KEY, "last_report_date", "missing_since").agg(
            F.max(F.abs("change")).alias("n"), F.sum("change").alias("left")).collect()
        assert all(r["n"] == 1 and r["left"] in (0, 1) for r in reports)
