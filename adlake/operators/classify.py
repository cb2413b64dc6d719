"""Keyword and campaign classes over the latest keyword states.

Keywords are classed WEAK, STRONG or AVERAGE from their newest row; a campaign
is classed from its keywords.  Two null policies exist: lenient (a missing
metric counts as weak; used for the published counts) and strict (a missing
metric prevents weak; used for the keyword and campaign lists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.metrics import cents, ratio
from adlake.functions.rules import CLASSES, STRONG, WEAK, ClassThresholds, campaign_class
from adlake.functions.rules import keyword_class as keyword_class_expr
from adlake.operators import oracle_sql as sql
from adlake.schema import KEYWORD_KEY


def classify_keywords(latest_keywords: DataFrame, strict: bool,
                      t: ClassThresholds = CLASSES) -> DataFrame:
    """Add ``keyword_class`` to latest keyword rows.

    Lenient: ratios are null unless the denominator is > 0, and a null metric
    counts as weak.  Strict: ratios are null only for a zero denominator, and a
    null metric prevents weak.
    """
    spend, sales = cents("spend"), cents("sales")
    ctr = ratio("clicks", "impressions", strict)
    cr = ratio("orders", "clicks", strict)
    acos = ratio(spend, sales, strict)
    return latest_keywords.withColumn(
        "keyword_class",
        keyword_class_expr(ctr, cr, F.col("impressions"), acos, null_counts_as_weak=not strict, t=t))


def keyword_class_lenient(latest_keywords: DataFrame, t: ClassThresholds = CLASSES) -> DataFrame:
    return classify_keywords(latest_keywords, strict=False, t=t).select(*KEYWORD_KEY, "keyword_class")


def keyword_class_strict(latest_keywords: DataFrame, t: ClassThresholds = CLASSES) -> DataFrame:
    return classify_keywords(latest_keywords, strict=True, t=t).select(*KEYWORD_KEY, "keyword_class")


def campaign_flags(keyword_classes: DataFrame) -> DataFrame:
    """Per campaign ID among the classed keywords: any WEAK, any STRONG."""
    kc = F.col("keyword_class")
    return (keyword_classes.groupBy("campaign_id")
            .agg(F.bool_or(kc == WEAK).alias("has_weak"), F.bool_or(kc == STRONG).alias("has_strong")))


def campaign_classes(flags: DataFrame) -> DataFrame:
    """GOOD, WEAK or AVERAGE per campaign ID from its keyword flags."""
    return flags.select("campaign_id",
                        campaign_class(F.col("has_weak"), F.col("has_strong")).alias("campaign_class"))


def keyword_class_counts(keyword_classes: DataFrame) -> DataFrame:
    """Latest keywords per class; absent classes have no row."""
    return keyword_classes.groupBy("keyword_class").agg(F.count(F.lit(1)).alias("n"))


def campaign_class_counts(classes: DataFrame) -> DataFrame:
    """Campaigns per class; absent classes have no row."""
    return classes.groupBy("campaign_class").agg(F.count(F.lit(1)).alias("n"))


def class_summary(keyword_counts: DataFrame, campaign_counts: DataFrame) -> DataFrame:
    """Keyword and campaign class counts stacked with a ``kind`` tag."""
    kw = keyword_counts.select(F.lit("keyword").alias("kind"),
                               F.col("keyword_class").alias("class"), "n")
    camp = campaign_counts.select(F.lit("campaign").alias("kind"),
                                  F.col("campaign_class").alias("class"), "n")
    return kw.unionByName(camp)


def class_shares(summary: DataFrame) -> DataFrame:
    """Each class as a percentage of its kind (unrounded).

    The summary has at most three rows per kind, so the window is tiny.
    """
    total = F.sum("n").over(Window.partitionBy("kind"))
    return summary.withColumn("share_pct", F.col("n") * F.lit(100.0) / total)


def class_summary_from_latest(latest_keywords: DataFrame, t: ClassThresholds = CLASSES) -> DataFrame:
    """Published class counts from latest keyword rows, lenient policy."""
    classes = keyword_class_lenient(latest_keywords, t)
    return class_summary(keyword_class_counts(classes),
                         campaign_class_counts(campaign_classes(campaign_flags(classes))))


# DuckDB statements of what the queries above return ------------------------------

KEYWORD_CLASS_LENIENT_SQL = (f"SELECT campaign_id, ad_group_id, keyword_id, keyword_class "
                             f"FROM {sql.keyword_classes(strict=False)}")

KEYWORD_CLASS_STRICT_SQL = (f"SELECT campaign_id, ad_group_id, keyword_id, keyword_class "
                            f"FROM {sql.keyword_classes(strict=True)}")

CAMPAIGN_FLAGS_SQL = f"""
SELECT campaign_id, bool_or(keyword_class = 'WEAK') AS has_weak,
       bool_or(keyword_class = 'STRONG') AS has_strong
FROM {sql.keyword_classes(strict=False)} GROUP BY campaign_id
"""

CAMPAIGN_CLASS_SQL = f"""
SELECT campaign_id, CASE WHEN NOT has_weak THEN 'GOOD' WHEN NOT has_strong THEN 'WEAK'
                         ELSE 'AVERAGE' END AS campaign_class
FROM ({CAMPAIGN_FLAGS_SQL})
"""

KEYWORD_CLASS_COUNTS_SQL = f"""
SELECT keyword_class, count(*) AS n FROM {sql.keyword_classes(strict=False)} GROUP BY keyword_class
"""

CAMPAIGN_CLASS_COUNTS_SQL = f"""
SELECT campaign_class, count(*) AS n FROM ({CAMPAIGN_CLASS_SQL}) GROUP BY campaign_class
"""

CLASS_SUMMARY_SQL = f"""
SELECT 'keyword' AS kind, keyword_class AS class, n FROM ({KEYWORD_CLASS_COUNTS_SQL})
UNION ALL
SELECT 'campaign', campaign_class, n FROM ({CAMPAIGN_CLASS_COUNTS_SQL})
"""

CLASS_SHARES_SQL = f"""
SELECT kind, class, n, 100.0 * n / sum(n) OVER (PARTITION BY kind) AS share_pct
FROM ({CLASS_SUMMARY_SQL})
"""
