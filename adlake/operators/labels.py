"""Per-row metrics and action labels.

All of these are narrow transformations (no shuffle): each output row depends
on one input row.  The current report is the history's newest snapshot; its
date is looked up first, so a date-partitioned store reads only that partition
and a plain Parquet table skips other dates' row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.metrics import cents, money_percent_1dp, percent_1dp, ratio
from adlake.functions.rules import RULES, RuleThresholds, SUPERSTAR, recommendation, rule_flag_columns
from adlake.operators import oracle_sql as sql
from adlake.schema import HISTORY_COLUMNS, IDENTITY_COLUMNS


def newest_report_date(history: DataFrame):
    """The greatest report date of the history (None when it is empty).

    One value comes back to the driver.  On a date-partitioned store this reads
    partition values only, and the literal it returns lets the next scan prune
    every other date's partition (a subquery filter would not be pruned).
    """
    return history.agg(F.max("report_date")).first()[0]


def current_report(history: DataFrame) -> DataFrame:
    """Every row of the newest snapshot; repeated rows stay separate."""
    return history.filter(F.col("report_date") == F.lit(newest_report_date(history)))


def with_ratios(df: DataFrame, strict: bool = False, money_prefix: str = "_") -> DataFrame:
    """Add ``ctr``, ``cr`` and ``acos`` (double) computed from the row alone.

    Spend and sales are first cleaned to exact cents (NaN as null); the cleaned
    values are kept as ``<money_prefix>spend`` and ``<money_prefix>sales``.
    """
    spend, sales = f"{money_prefix}spend", f"{money_prefix}sales"
    return (df.withColumn(spend, cents("spend")).withColumn(sales, cents("sales"))
            .withColumn("ctr", ratio("clicks", "impressions", strict))
            .withColumn("cr", ratio("orders", "clicks", strict))
            .withColumn("acos", ratio(spend, sales, strict)))


def ad_ratios(history: DataFrame) -> DataFrame:
    """Click-through, conversion and cost-of-sales ratios of every stored row."""
    return (with_ratios(history)
            .select(*IDENTITY_COLUMNS, "impressions", "clicks", "orders",
                    F.col("_spend").alias("spend"), F.col("_sales").alias("sales"),
                    "ctr", "cr", "acos"))


def display_metric_columns(spend: str = "spend", sales: str = "sales") -> list:
    """ctr_pct, cr_pct, acos_pct: exact percentages rounded to one decimal.

    ``spend`` and ``sales`` name decimal(18, 2) columns.  Null when a side is null
    or the denominator is 0; a negative denominator gives a negative value.
    """
    return [percent_1dp("clicks", "impressions").alias("ctr_pct"),
            percent_1dp("orders", "clicks").alias("cr_pct"),
            money_percent_1dp(spend, sales).alias("acos_pct")]


def display_metrics(history: DataFrame) -> DataFrame:
    """Money to cents and the three ratios as percentages, for every stored row."""
    clean = history.withColumn("_spend", cents("spend")).withColumn("_sales", cents("sales"))
    return clean.select(*IDENTITY_COLUMNS, F.col("_spend").alias("spend"),
                        F.col("_sales").alias("sales"), *display_metric_columns("_spend", "_sales"))


def rule_flags(report: DataFrame, t: RuleThresholds = RULES) -> DataFrame:
    """The seven rule predicates of every row of a report (three-valued)."""
    flags = rule_flag_columns(t)
    return with_ratios(report).select(*IDENTITY_COLUMNS,
                                      *[flags[n].alias(n) for n in
                                        ["no_impressions", "low_impressions", "low_ctr", "low_cr",
                                         "high_acos", "rebuild_campaign", "superstar"]])


def labelled(report: DataFrame, t: RuleThresholds = RULES) -> DataFrame:
    """All history columns plus ctr, cr, acos and recommendation."""
    return (with_ratios(report)
            .withColumn("recommendation", recommendation(t))
            .select(*HISTORY_COLUMNS, "ctr", "cr", "acos", "recommendation"))


def recommend(report: DataFrame, t: RuleThresholds = RULES) -> DataFrame:
    """One action label per row: identifying columns, ratios and recommendation."""
    return labelled(report, t).select(*IDENTITY_COLUMNS, "ctr", "cr", "acos", "recommendation")


def analyse_current_report(history: DataFrame, t: RuleThresholds = RULES) -> DataFrame:
    """Every row of the newest snapshot with its ratios and action label."""
    return labelled(current_report(history), t)


def superstar_keywords(analysed: DataFrame) -> DataFrame:
    """Analysed rows labelled SUPERSTAR, all columns, repeated rows kept."""
    return analysed.filter(F.col("recommendation") == SUPERSTAR)


def recommendation_counts(analysed: DataFrame) -> DataFrame:
    """Rows per action label, largest first."""
    return (analysed.groupBy("recommendation").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("recommendation")))


def label_history(history: DataFrame, t: RuleThresholds = RULES) -> DataFrame:
    """The action rules applied to every stored row of every date."""
    return recommend(history, t)


def recommendation_counts_by_date(history: DataFrame, t: RuleThresholds = RULES) -> DataFrame:
    """Rows per (report date, action label) over the whole history.

    Only the columns the rules read are scanned; the aggregate is pre-combined
    map-side, so the shuffle carries one row per date and label per partition.
    """
    needed = history.select("report_date", "entity", "impressions", "clicks", "orders",
                            "spend", "sales")
    return (with_ratios(needed).withColumn("recommendation", recommendation(t))
            .groupBy("report_date", "recommendation").agg(F.count(F.lit(1)).alias("n")))


# DuckDB statements of what the queries above return ------------------------------

_IDENTITY = ", ".join(IDENTITY_COLUMNS)

AD_RATIOS_SQL = f"""
SELECT {_IDENTITY}, impressions, clicks, orders, spend_c AS spend, sales_c AS sales, ctr, cr, acos
FROM {sql.with_metrics('snapshot_rows')}
"""

DISPLAY_METRICS_SQL = f"""
SELECT {_IDENTITY}, spend_c AS spend, sales_c AS sales,
       {sql.percent_1dp('clicks', 'impressions')} AS ctr_pct,
       {sql.percent_1dp('orders', 'clicks')} AS cr_pct,
       {sql.percent_1dp('CAST(spend_c * 100 AS BIGINT)', 'CAST(sales_c * 100 AS BIGINT)')} AS acos_pct
FROM (SELECT *, {sql.cents('spend')} AS spend_c, {sql.cents('sales')} AS sales_c FROM snapshot_rows)
"""

RULE_FLAGS_SQL = f"""
SELECT {_IDENTITY}, no_impressions, low_impressions, low_ctr, low_cr, high_acos,
       rebuild_campaign, superstar
FROM {sql.flags(sql.CURRENT_REPORT)}
"""

RECOMMEND_SQL = f"""
SELECT {_IDENTITY}, ctr, cr, acos, recommendation FROM {sql.labelled(sql.CURRENT_REPORT)}
"""

ANALYSE_CURRENT_REPORT_SQL = f"""
SELECT {sql.HISTORY_SELECT}, ctr, cr, acos, recommendation FROM {sql.labelled(sql.CURRENT_REPORT)}
"""

SUPERSTAR_KEYWORDS_SQL = f"""
SELECT {sql.HISTORY_SELECT}, ctr, cr, acos, recommendation FROM {sql.labelled(sql.CURRENT_REPORT)}
WHERE recommendation = 'SUPERSTAR'
"""

RECOMMENDATION_COUNTS_SQL = f"""
SELECT recommendation, count(*) AS n FROM {sql.labelled(sql.CURRENT_REPORT)}
GROUP BY recommendation ORDER BY n DESC
"""

LABEL_HISTORY_SQL = f"""
SELECT {_IDENTITY}, ctr, cr, acos, recommendation FROM {sql.labelled('snapshot_rows')}
"""

RECOMMENDATION_COUNTS_BY_DATE_SQL = f"""
SELECT report_date, recommendation, count(*) AS n FROM {sql.labelled('snapshot_rows')}
GROUP BY report_date, recommendation
"""
