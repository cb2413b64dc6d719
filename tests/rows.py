"""Build small history frames for tests: every canonical column, most of them null."""

from __future__ import annotations

import datetime

from adlake.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

DAY = datetime.date(2026, 4, 1)


def history_rows(spark, rows: list[dict]):
    """A history DataFrame whose rows set only the given columns (report_date defaults to DAY)."""
    full = [tuple(r.get(c, DAY if c == "report_date" else None) for c in HISTORY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA)
