"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["snapshot_rows", "sheet_rows", "queue_files"]


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def compare(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """True when both give the same rows (as multisets, or in order when ``ordered``)."""
    got = normalise([tuple(r) for r in spark_df.collect()])
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = normalise(cur.fetchall())
    if list(spark_df.columns) != names:
        return False, f"columns differ: {spark_df.columns} vs {names}"
    if ordered:
        same = got == want
    else:
        same = Counter(got) == Counter(want)
    if same:
        return True, f"{len(got)} rows"
    g, w = Counter(got), Counter(want)
    only_spark = list((g - w).elements())[:3]
    only_sql = list((w - g).elements())[:3]
    return False, f"spark={len(got)} sql={len(want)} only_spark={only_spark} only_sql={only_sql}"
