"""Account-level trend and per-date statistics of the history.

Counters in a snapshot are restated, not deltas, so the trend sums only
``Campaign`` rows per date (child levels would count the same activity again).
The number of report dates is small and fixed while entities grow, so every
aggregate here is keyed by date and pre-combined map-side; the shuffle carries
one partial row per date and input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.metrics import cents, ratio
from adlake.operators import oracle_sql as sql
from adlake.schema import BIDDABLE_ENTITIES

TREND_COLUMNS = ["report_date", "total_spend", "total_sales", "total_clicks", "total_orders"]
PREVIEW_COLUMNS = ["report_date", "entity", "campaign_id", "ad_group_id", "keyword_id",
                   "product_targeting_id"]


def daily_trend(history: DataFrame) -> DataFrame:
    """Per report date, totals of spend, sales, clicks and orders over Campaign rows.

    Repeated rows are summed as stored (no deduplication).  Money is rounded to
    cents per row and NaN or null counts as 0.  Oldest date first.
    """
    campaigns = history.filter(F.col("entity") == "Campaign")
    return campaigns.groupBy("report_date").agg(*trend_aggregates()).orderBy("report_date")


def trend_aggregates() -> list:
    """total_spend, total_sales, total_clicks, total_orders of a group of rows."""
    zero = F.lit(0)
    return [F.sum(F.coalesce(cents("spend"), zero)).cast("double").alias("total_spend"),
            F.sum(F.coalesce(cents("sales"), zero)).cast("double").alias("total_sales"),
            F.sum(F.coalesce(F.col("clicks"), zero)).cast("long").alias("total_clicks"),
            F.sum(F.coalesce(F.col("orders"), zero)).cast("long").alias("total_orders")]


def history_freshness(trend: DataFrame) -> DataFrame:
    """The newest report date of the trend; no row when the trend is empty."""
    return (trend.agg(F.max("report_date").alias("latest_report_date"))
            .filter(F.col("latest_report_date").isNotNull()))


def trend_dashboard(history: DataFrame) -> DataFrame:
    """The trend page's data: daily totals plus the newest report date on every row.

    The newest date is a scalar subquery over the trend (one row per date), so no
    window funnels the rows into a single task.
    """
    trend = daily_trend(history)
    newest = trend.select(F.max("report_date")).scalar()
    return trend.withColumn("latest_report_date", newest).orderBy("report_date")


def approx_distinct_keywords_by_date(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keyword IDs per date (relative sd ``rsd``)."""
    keywords = history.filter((F.col("entity") == "Keyword") & F.col("keyword_id").isNotNull())
    return (keywords.groupBy("report_date")
            .agg(F.approx_count_distinct("keyword_id", rsd).cast("double").alias("n_keywords")))


def approx_acos_quantiles_by_date(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of keyword-level ACoS per date.

    Uses Spark's mergeable quantile sketch; with ``accuracy`` 10000 the rank
    error is at most 0.01% of a date's value count.
    """
    biddable = history.filter(F.col("entity").isin(*BIDDABLE_ENTITIES))
    with_acos = biddable.select("report_date",
                                ratio(cents("spend"), cents("sales")).alias("acos"))
    q = F.percentile_approx("acos", [0.5, 0.9], accuracy)
    return (with_acos.filter(F.col("acos").isNotNull())
            .groupBy("report_date").agg(q.alias("_q"))
            .select("report_date", F.col("_q")[0].alias("acos_p50"), F.col("_q")[1].alias("acos_p90")))


def preview_rows(history: DataFrame, n: int = 20, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``columns`` (default: the identifying columns) in
    ascending order, nulls first, strings by code point.

    A top-k: each partition keeps its best ``n`` rows before one merge.
    """
    columns = columns or PREVIEW_COLUMNS
    return (history.select(*columns)
            .orderBy(*[F.col(c).asc_nulls_first() for c in columns])
            .limit(n))


# DuckDB statements of what the queries above return ------------------------------

DAILY_TREND_SQL = f"""
SELECT report_date,
       CAST(sum(coalesce({sql.cents('spend')}, 0)) AS DOUBLE) AS total_spend,
       CAST(sum(coalesce({sql.cents('sales')}, 0)) AS DOUBLE) AS total_sales,
       CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS total_clicks,
       CAST(sum(coalesce(orders, 0)) AS BIGINT) AS total_orders
FROM snapshot_rows WHERE entity = 'Campaign'
GROUP BY report_date ORDER BY report_date
"""

HISTORY_FRESHNESS_SQL = f"""
SELECT max(report_date) AS latest_report_date FROM ({DAILY_TREND_SQL}) HAVING count(*) > 0
"""

TREND_DASHBOARD_SQL = f"""
SELECT *, max(report_date) OVER () AS latest_report_date FROM ({DAILY_TREND_SQL}) ORDER BY report_date
"""

PREVIEW_ROWS_SQL = f"""
SELECT {', '.join(PREVIEW_COLUMNS)} FROM snapshot_rows
ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in PREVIEW_COLUMNS)} LIMIT 20
"""
