"""Keyword detail rows and campaign scorecards for the published lists.

Name backfills are left joins of one-row-per-key tables (latest keywords with
latest names).  Their sizes grow with the account, so the strategy is left to
adaptive execution: broadcast when the measured name table is small, otherwise
a sort-merge join whose skewed partitions (a hot campaign's keywords) are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.metrics import cents, money_percent_1dp
from adlake.functions.rules import CLASSES, STRONG, WEAK, ClassThresholds, campaign_class
from adlake.operators.classify import classify_keywords
from adlake.operators.labels import display_metric_columns
from adlake.operators import oracle_sql as sql
from adlake.operators.latest import latest_ad_group_name, latest_campaign_name
from adlake.schema import KEYWORD_KEY, MONEY

DETAIL_COLUMNS = ["campaign_name", "campaign_id", "ad_group_name", "ad_group_id", "keyword_id",
                  "keyword_text", "match_type", "state", "report_date", "impressions", "clicks",
                  "orders", "spend", "sales", "ctr_pct", "cr_pct", "acos_pct"]
SCORECARD_COLUMNS = ["campaign_name", "campaign_id", "n_keywords", "n_weak", "n_strong",
                     "total_impressions", "total_clicks", "total_orders", "total_spend",
                     "total_sales", "acos_pct"]


def _backfill(latest_keywords: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """The row's own name when not null (even ''), else the newest name of its ID."""
    lookup = names.select(F.col(id_col).alias("_name_id"), F.col(name_col).alias("_newest_name"))
    joined = latest_keywords.join(lookup, latest_keywords[id_col] == lookup["_name_id"], "left")
    return (joined.withColumn(name_col, F.coalesce(latest_keywords[name_col], F.col("_newest_name")))
            .drop("_name_id", "_newest_name"))


def backfill_campaign_name(latest_keywords: DataFrame, history: DataFrame) -> DataFrame:
    """Every latest keyword with a campaign name: its own, else its campaign's newest."""
    return _backfill(latest_keywords, latest_campaign_name(history), "campaign_id", "campaign_name")


def backfill_ad_group_name(latest_keywords: DataFrame, history: DataFrame) -> DataFrame:
    """Every latest keyword with an ad group name: its own, else its ad group's newest."""
    return _backfill(latest_keywords, latest_ad_group_name(history), "ad_group_id", "ad_group_name")


def keyword_detail(latest_keywords: DataFrame, history: DataFrame,
                   t: ClassThresholds = CLASSES) -> DataFrame:
    """Display rows of every latest keyword: backfilled names, cents, percentages and
    the strict keyword class."""
    named = backfill_ad_group_name(backfill_campaign_name(latest_keywords, history), history)
    classed = classify_keywords(named, strict=True, t=t)
    clean = classed.withColumn("spend", cents("spend")).withColumn("sales", cents("sales"))
    return clean.select(*DETAIL_COLUMNS[:-3], *display_metric_columns("spend", "sales"),
                        "keyword_class")


def campaign_scorecard(detail: DataFrame) -> DataFrame:
    """Per (campaign name, campaign ID): keyword counts, strict weak and strong counts,
    totals of the rounded metrics (all-null sums are 0), ACoS of the totals and class.

    A renamed campaign can give two rows, because the name is part of the key.
    """
    kc = F.col("keyword_class")

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0))

    agg = (detail.groupBy("campaign_name", "campaign_id")
           .agg(F.count(F.lit(1)).alias("n_keywords"),
                F.count_if(kc == WEAK).alias("n_weak"),
                F.count_if(kc == STRONG).alias("n_strong"),
                total("impressions").alias("total_impressions"),
                total("clicks").alias("total_clicks"),
                total("orders").alias("total_orders"),
                total("spend").cast(MONEY).alias("total_spend"),
                total("sales").cast(MONEY).alias("total_sales")))
    return agg.select(
        *SCORECARD_COLUMNS[:-1],
        F.when(F.col("total_sales") > 0,
               money_percent_1dp("total_spend", "total_sales")).alias("acos_pct"),
        campaign_class(F.col("n_weak") > 0, F.col("n_strong") > 0).alias("campaign_class"))


def weak_keywords(detail: DataFrame) -> DataFrame:
    """Strictly weak keywords by campaign name, then ad group name (nulls first)."""
    return (detail.filter(F.col("keyword_class") == WEAK).drop("keyword_class")
            .orderBy(F.col("campaign_name").asc_nulls_first(), F.col("ad_group_name").asc_nulls_first(),
                     *KEYWORD_KEY))


def strong_keywords(detail: DataFrame) -> DataFrame:
    """Strong keywords, lowest ACoS first (nulls first)."""
    return (detail.filter(F.col("keyword_class") == STRONG).drop("keyword_class")
            .orderBy(F.col("acos_pct").asc_nulls_first(), *KEYWORD_KEY))


def good_campaigns(scorecard: DataFrame) -> DataFrame:
    """GOOD campaigns, lowest ACoS first; campaigns without sales (null ACoS) first."""
    return (scorecard.filter(F.col("campaign_class") == "GOOD").drop("campaign_class")
            .orderBy(F.col("acos_pct").asc_nulls_first(), "campaign_id", "campaign_name"))


def weak_campaigns(scorecard: DataFrame) -> DataFrame:
    """WEAK campaigns, highest ACoS first, null ACoS first."""
    return (scorecard.filter(F.col("campaign_class") == "WEAK").drop("campaign_class")
            .orderBy(F.col("acos_pct").desc_nulls_first(), "campaign_id", "campaign_name"))


# DuckDB statements of what the queries above return ------------------------------

_DETAIL_SOURCE = ["campaign_name", "ad_group_name", "keyword_text", "match_type", "state",
                  "impressions", "clicks", "orders", "spend", "sales"]

_NEWEST_NAME = """(SELECT {id}, {name} FROM (
  SELECT {id}, {name}, row_number() OVER (
    PARTITION BY {id} ORDER BY report_date DESC, {name} ASC NULLS FIRST) AS rn
  FROM snapshot_rows WHERE {name} IS NOT NULL AND {name} <> '') WHERE rn = 1)"""

BACKFILL_CAMPAIGN_NAME_SQL = f"""
SELECT k.campaign_id, k.ad_group_id, k.keyword_id, coalesce(k.campaign_name, n.campaign_name) AS campaign_name
FROM {sql.latest_rows(sql.KEYWORD_SCOPE, KEYWORD_KEY, ["campaign_name"])} k
LEFT JOIN {_NEWEST_NAME.format(id='campaign_id', name='campaign_name')} n ON k.campaign_id = n.campaign_id
"""

BACKFILL_AD_GROUP_NAME_SQL = f"""
SELECT k.campaign_id, k.ad_group_id, k.keyword_id, coalesce(k.ad_group_name, n.ad_group_name) AS ad_group_name
FROM {sql.latest_rows(sql.KEYWORD_SCOPE, KEYWORD_KEY, ["ad_group_name"])} k
LEFT JOIN {_NEWEST_NAME.format(id='ad_group_id', name='ad_group_name')} n ON k.ad_group_id = n.ad_group_id
"""

_SPEND_UNITS, _SALES_UNITS = "CAST(k.spend_c * 100 AS BIGINT)", "CAST(k.sales_c * 100 AS BIGINT)"

KEYWORD_DETAIL_SQL = f"""
SELECT coalesce(k.campaign_name, cn.campaign_name) AS campaign_name, k.campaign_id,
       coalesce(k.ad_group_name, an.ad_group_name) AS ad_group_name, k.ad_group_id, k.keyword_id,
       k.keyword_text, k.match_type, k.state, k.report_date, k.impressions, k.clicks, k.orders,
       k.spend_c AS spend, k.sales_c AS sales,
       {sql.percent_1dp('k.clicks', 'k.impressions')} AS ctr_pct,
       {sql.percent_1dp('k.orders', 'k.clicks')} AS cr_pct,
       {sql.percent_1dp(_SPEND_UNITS, _SALES_UNITS)} AS acos_pct,
       k.keyword_class
FROM {sql.keyword_classes(strict=True, columns=_DETAIL_SOURCE)} k
LEFT JOIN {_NEWEST_NAME.format(id='campaign_id', name='campaign_name')} cn ON k.campaign_id = cn.campaign_id
LEFT JOIN {_NEWEST_NAME.format(id='ad_group_id', name='ad_group_name')} an ON k.ad_group_id = an.ad_group_id
"""

CAMPAIGN_SCORECARD_SQL = f"""
SELECT campaign_name, campaign_id, n_keywords, n_weak, n_strong, total_impressions, total_clicks,
       total_orders, total_spend, total_sales,
       CASE WHEN total_sales > 0 THEN {sql.percent_1dp('CAST(total_spend * 100 AS BIGINT)',
                                                      'CAST(total_sales * 100 AS BIGINT)')} END AS acos_pct,
       CASE WHEN n_weak = 0 THEN 'GOOD' WHEN n_strong = 0 THEN 'WEAK' ELSE 'AVERAGE' END AS campaign_class
FROM (SELECT campaign_name, campaign_id, count(*) AS n_keywords,
             count(*) FILTER (WHERE keyword_class = 'WEAK') AS n_weak,
             count(*) FILTER (WHERE keyword_class = 'STRONG') AS n_strong,
             CAST(coalesce(sum(impressions), 0) AS BIGINT) AS total_impressions,
             CAST(coalesce(sum(clicks), 0) AS BIGINT) AS total_clicks,
             CAST(coalesce(sum(orders), 0) AS BIGINT) AS total_orders,
             CAST(coalesce(sum(spend), 0) AS DECIMAL(18, 2)) AS total_spend,
             CAST(coalesce(sum(sales), 0) AS DECIMAL(18, 2)) AS total_sales
      FROM ({KEYWORD_DETAIL_SQL}) GROUP BY campaign_name, campaign_id)
"""

_DETAIL_OUT = ", ".join(DETAIL_COLUMNS)
_SCORECARD_OUT = ", ".join(SCORECARD_COLUMNS)

WEAK_KEYWORDS_SQL = f"""
SELECT {_DETAIL_OUT} FROM ({KEYWORD_DETAIL_SQL}) WHERE keyword_class = 'WEAK'
ORDER BY campaign_name ASC NULLS FIRST, ad_group_name ASC NULLS FIRST
"""

STRONG_KEYWORDS_SQL = f"""
SELECT {_DETAIL_OUT} FROM ({KEYWORD_DETAIL_SQL}) WHERE keyword_class = 'STRONG'
ORDER BY acos_pct ASC NULLS FIRST
"""

GOOD_CAMPAIGNS_SQL = f"""
SELECT {_SCORECARD_OUT} FROM ({CAMPAIGN_SCORECARD_SQL}) WHERE campaign_class = 'GOOD'
ORDER BY acos_pct ASC NULLS FIRST
"""

WEAK_CAMPAIGNS_SQL = f"""
SELECT {_SCORECARD_OUT} FROM ({CAMPAIGN_SCORECARD_SQL}) WHERE campaign_class = 'WEAK'
ORDER BY acos_pct DESC NULLS FIRST
"""
