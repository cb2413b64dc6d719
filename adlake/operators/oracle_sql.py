"""Shared fragments of the DuckDB SQL that states what the history queries return.

Each query module keeps its own statement as a top-level ``*_SQL`` constant next
to the DataFrame code; tests run both over the same tables and compare.  The
statements read the views ``snapshot_rows``, ``sheet_rows`` and ``queue_files``.

Money is compared exactly: ``acos >= 0.40`` is written ``spend >= 0.40 * sales``
on decimal cents, because a double quotient such as 1.20 / 3.00 falls just below
0.40.
"""

from __future__ import annotations

from adlake.schema import HISTORY_COLUMNS

HISTORY_SELECT = ", ".join(HISTORY_COLUMNS)

CURRENT_REPORT = ("(SELECT * FROM snapshot_rows "
                  "WHERE report_date = (SELECT max(report_date) FROM snapshot_rows))")

KEYWORD_SCOPE = ("(SELECT * FROM snapshot_rows WHERE entity IN ('Keyword', 'Product Targeting') "
                 "AND keyword_id IS NOT NULL)")


def tiebreak(keys: list[str], columns: list[str] | None = None) -> str:
    """ORDER BY of the newest row per key: date first, then the other columns."""
    rest = columns if columns is not None else [c for c in HISTORY_COLUMNS
                                                if c != "report_date" and c not in keys]
    return ", ".join(["report_date DESC NULLS LAST", *[f"{c} ASC NULLS FIRST" for c in rest]])


def latest_rows(source: str, keys: list[str], columns: list[str] | None = None) -> str:
    """The newest row per key of ``source`` (null key parts group together): the whole
    row, or only the key, report date and ``columns`` (ties then ordered by those)."""
    out = HISTORY_SELECT if columns is None else ", ".join([*keys, "report_date", *columns])
    return (f"(SELECT {out} FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY {', '.join(keys)} ORDER BY {tiebreak(keys, columns)}) AS rn FROM {source}) "
            f"WHERE rn = 1)")


def merged_rows(source: str, keys: list[str], columns: list[str]) -> str:
    """One row per key of ``source``: the greatest non-null value of each of ``columns``."""
    doubles = {"bid", "ad_group_default_bid", "daily_budget", "percentage", "spend", "sales"}
    values = ", ".join(f"max(CASE WHEN NOT isnan({c}) THEN {c} END) AS {c}" if c in doubles else f"max({c}) AS {c}"
                       for c in columns)
    return f"(SELECT {', '.join(keys)}, {values} FROM {source} GROUP BY {', '.join(keys)})"


def cents(col: str) -> str:
    return f"CASE WHEN NOT isnan({col}) THEN round({col}, 2)::DECIMAL(18, 2) END"


def with_metrics(source: str) -> str:
    """``source`` plus spend_c, sales_c (cents) and the lenient ratios ctr, cr, acos.

    ACoS divides whole cents, so the double is the correctly rounded exact quotient.
    """
    return f"""(SELECT *,
        CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr,
        CASE WHEN clicks > 0 THEN orders / clicks END AS cr,
        CASE WHEN sales_c > 0 THEN CAST(spend_c * 100 AS BIGINT) / CAST(sales_c * 100 AS BIGINT) END AS acos
      FROM (SELECT *, {cents('spend')} AS spend_c, {cents('sales')} AS sales_c FROM {source}))"""


def acos_test(op: str, threshold: str, strict: bool = False) -> str:
    """Exact test ``spend / sales <op> threshold``; null where the ratio is null."""
    flipped = {"<": ">", ">": "<", "<=": ">=", ">=": "<="}[op]
    negative = f" WHEN sales_c < 0 THEN spend_c {flipped} {threshold} * sales_c" if strict else ""
    return f"(CASE WHEN sales_c > 0 THEN spend_c {op} {threshold} * sales_c{negative} END)"


def percent_1dp(num: str, den: str) -> str:
    """100 * num / den for integral operands, rounded half away from zero to 0.1."""
    return (f"(CASE WHEN ({den}) <> 0 THEN (CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
            f" * ((2000 * abs({num}) + abs({den})) // (2 * abs({den}))) / 10 END)")


BIDDABLE = "entity IN ('Keyword', 'Product Targeting')"


def flags(source: str) -> str:
    """``source`` with metrics and the seven rule predicates (three-valued)."""
    return f"""(SELECT *,
        impressions IS NULL OR impressions = 0 AS no_impressions,
        impressions > 0 AND impressions < 1000 AS low_impressions,
        impressions >= 1000 AND ctr < 0.003 AS low_ctr,
        ctr >= 0.003 AND cr < 0.05 AS low_cr,
        {acos_test('>=', '0.40')} AS high_acos,
        entity = 'Campaign' AND clicks > 20 AND (orders IS NULL OR orders = 0) AS rebuild_campaign,
        {BIDDABLE} AND impressions >= 3000 AND ctr >= 0.01 AND cr >= 0.12
          AND {acos_test('<', '0.30')} AS superstar
      FROM {with_metrics(source)})"""


def labelled(source: str) -> str:
    """``source`` with metrics, flags and the recommendation label."""
    return f"""(SELECT *, CASE
        WHEN rebuild_campaign THEN 'REBUILD_CAMPAIGN'
        WHEN NOT ({BIDDABLE}) THEN 'NOT_BIDDABLE'
        WHEN superstar THEN 'SUPERSTAR'
        WHEN high_acos THEN 'HIGH_ACOS'
        WHEN low_cr THEN 'LOW_CR'
        WHEN low_ctr THEN 'LOW_CTR'
        WHEN no_impressions THEN 'NO_IMPRESSIONS'
        WHEN low_impressions THEN 'LOW_IMPRESSIONS'
        ELSE 'NORMAL' END AS recommendation
      FROM {flags(source)})"""


CLASS_COLUMNS = ["impressions", "clicks", "orders", "spend", "sales"]


def keyword_classes(strict: bool, columns: list[str] | None = None) -> str:
    """Latest keywords (reduced to ``columns``, default the class inputs) with their
    lenient or strict class."""
    latest = latest_rows(KEYWORD_SCOPE, ["campaign_id", "ad_group_id", "keyword_id"],
                         columns or CLASS_COLUMNS)
    cmp = "<>" if strict else ">"
    metrics = f"""(SELECT *,
        CASE WHEN impressions {cmp} 0 THEN clicks / impressions END AS ctr,
        CASE WHEN clicks {cmp} 0 THEN orders / clicks END AS cr
      FROM (SELECT *, {cents('spend')} AS spend_c, {cents('sales')} AS sales_c FROM {latest}))"""
    weak_tests = ["ctr < 0.003", "cr < 0.05", "impressions < 1000", acos_test(">", "0.40", strict)]
    if not strict:
        weak_tests = [f"coalesce({w}, true)" for w in weak_tests]
    strong = ("ctr >= 0.006 AND cr >= 0.15 AND impressions >= 3000 AND "
              + acos_test("<", "0.30", strict))
    return f"""(SELECT *, CASE WHEN {' AND '.join(weak_tests)} THEN 'WEAK'
        WHEN {strong} THEN 'STRONG' ELSE 'AVERAGE' END AS keyword_class
      FROM {metrics})"""
