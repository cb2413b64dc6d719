"""Bids: what earlier changes brought, and which bids to upload next.

Per-date rows of one target are merged before any window, so a window partition holds at
most one row per report date.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.metrics import cents
from adlake.functions.rules import HIGH_ACOS, SUPERSTAR
from adlake.operators import oracle_sql as sql
from adlake.operators.labels import current_report, labelled, with_ratios
from adlake.operators.latest import merged_rows
from adlake.schema import BIDDABLE_ENTITIES, ENTITY_KEY, MONEY

RATIOS = ["ctr", "cr", "acos"]
METRICS = ["impressions", "clicks", "orders", "spend", "sales"]


def default_bids(history: DataFrame, by: list[str]) -> DataFrame:
    """The greatest default bid of every ad group, per ``by`` (ad_group_id and perhaps a date)."""
    groups = history.filter((F.col("entity") == "Ad Group") & F.col("ad_group_id").isNotNull())
    return merged_rows(groups.select(*by, "ad_group_default_bid"), by)


def bid_change_outcomes(history: DataFrame) -> DataFrame:
    """Ratios before and after every bid change of a keyword or product target.

    A target's bid on a date is its own or, if missing, its ad group's default bid, in
    cents; dates without either are skipped.  Dates between two changes form a period.
    Each row compares the period that a change starts with the one before: their number
    of dates and the means of the daily click-through, conversion and cost-of-sales
    ratios, without missing ones.
    """
    by_date = ["report_date", "ad_group_id"]
    targets = merged_rows(history.filter(F.col("entity").isin(*BIDDABLE_ENTITIES))
                          .select(*ENTITY_KEY, "report_date", "bid", *METRICS), [*ENTITY_KEY, "report_date"])
    daily = (with_ratios(targets.join(default_bids(history, by_date), by_date, "left"))
             .select(*ENTITY_KEY, "report_date", cents(F.coalesce("bid", "ad_group_default_bid")).alias("bid"), *RATIOS)
             .filter(F.col("bid").isNotNull()))
    in_order = Window.partitionBy(*ENTITY_KEY).orderBy("report_date")
    starts = F.coalesce(F.col("bid") != F.lag("bid").over(in_order), F.lit(True))
    periods = (daily.withColumn("_starts", starts.cast("int"))
               .withColumn("_period", F.sum("_starts").over(in_order))
               .groupBy(*ENTITY_KEY, "_period")
               .agg(F.min("report_date").alias("change_date"), F.max("bid").alias("new_bid"),
                    F.count(F.lit(1)).alias("n_after"), *[F.avg(r).alias(f"{r}_after") for r in RATIOS]))
    next_period = Window.partitionBy(*ENTITY_KEY).orderBy("_period")
    before = {"old_bid": "new_bid", "n_before": "n_after", **{f"{r}_before": f"{r}_after" for r in RATIOS}}
    return (periods.select("*", *[F.lag(now).over(next_period).alias(then) for then, now in before.items()])
            .filter(F.col("old_bid").isNotNull())
            .select(*ENTITY_KEY, "change_date", "old_bid", "new_bid", "n_before", "n_after",
                    *[f"{r}_{when}" for r in RATIOS for when in ("before", "after")]))


UPLOAD_KEY = ["entity", "keyword_id", "product_targeting_id"]
UPLOAD_COLUMNS = ["product", "entity", "operation", "campaign_id", "ad_group_id", "keyword_id",
                  "product_targeting_id", "bid"]


def bid_updates(history: DataFrame, increase: str = "0.20", decrease: str = "0.20") -> DataFrame:
    """New bids for the current report's keywords and product targets, one row per
    different update, with ``n_updates``, how many different ones the same ID has.

    Targets labelled SUPERSTAR get their bid raised, those labelled HIGH_ACOS lowered; a
    missing bid is the ad group's default.  Archived targets, rows that lack an ID or a
    bid, and bids that stay the same give no update.
    """
    report = current_report(history)
    bid = F.coalesce(_number("bid"), F.col("_default"))
    factor = (F.when(F.col("recommendation") == SUPERSTAR, F.lit(1 + Decimal(increase)))
              .when(F.col("recommendation") == HIGH_ACOS, F.lit(1 - Decimal(decrease))))
    defaults = default_bids(report, ["ad_group_id"]).withColumnRenamed("ad_group_default_bid", "_default")
    keyword, target = [F.when(F.col("entity") == entity, F.col(c)) for entity, c in
                       zip(BIDDABLE_ENTITIES, ("keyword_id", "product_targeting_id"))]
    updates = (labelled(report).filter(~F.col("state").eqNullSafe("archived") & factor.isNotNull()
                                       & F.col("campaign_id").isNotNull() & F.col("ad_group_id").isNotNull()
                                       & F.coalesce(keyword, target).isNotNull())
               .join(defaults, "ad_group_id", "left")
               .withColumn("_old", cents(bid))
               .withColumn("_new", (bid.cast("decimal(20,6)") * factor).cast(MONEY))
               .filter(F.col("_old") != F.col("_new"))
               .select(F.lit("Sponsored Products").alias("product"), "entity", F.lit("update").alias("operation"),
                       "campaign_id", "ad_group_id", "keyword_id", "product_targeting_id", F.col("_new").alias("bid"))
               .distinct())
    own = Window.partitionBy("entity", F.coalesce(keyword, target))
    return updates.withColumn("n_updates", F.count(F.lit(1)).over(own))


def _number(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


# DuckDB statements of what the queries above return ------------------------------

_KEY = ", ".join(ENTITY_KEY)
_TARGETS = sql.merged_rows(f"(SELECT * FROM snapshot_rows WHERE {sql.BIDDABLE})", [*ENTITY_KEY, "report_date"],
                           ["bid", *METRICS])
_SAME_TARGET = " AND ".join(f"p.{c} IS NOT DISTINCT FROM o.{c}" for c in ENTITY_KEY)

BID_CHANGE_OUTCOMES_SQL = f"""
WITH defaults AS (SELECT report_date, ad_group_id,
                         max(CASE WHEN NOT isnan(ad_group_default_bid) THEN ad_group_default_bid END) AS default_bid
                  FROM snapshot_rows WHERE entity = 'Ad Group' GROUP BY ALL),
daily AS (SELECT *, CAST(round(coalesce(bid, default_bid), 2) AS DECIMAL(18, 2)) AS bid_c
          FROM {sql.with_metrics(_TARGETS)} LEFT JOIN defaults USING (report_date, ad_group_id)
          WHERE coalesce(bid, default_bid) IS NOT NULL),
marked AS (SELECT *, lag(bid_c) OVER (PARTITION BY {_KEY} ORDER BY report_date) IS DISTINCT FROM bid_c AS starts
           FROM daily),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY {_KEY} ORDER BY report_date) AS period FROM marked),
p AS (SELECT {_KEY}, period, min(report_date) AS change_date, any_value(bid_c) AS bid, count(*) AS n,
             avg(ctr) AS ctr, avg(cr) AS cr, avg(acos) AS acos FROM numbered GROUP BY ALL)
SELECT {', '.join('p.' + c for c in ENTITY_KEY)}, p.change_date, o.bid AS old_bid, p.bid AS new_bid,
       o.n AS n_before, p.n AS n_after, o.ctr AS ctr_before, p.ctr AS ctr_after, o.cr AS cr_before,
       p.cr AS cr_after, o.acos AS acos_before, p.acos AS acos_after
FROM p JOIN p o ON p.period = o.period + 1 AND {_SAME_TARGET}
"""

BID_UPDATE_UPLOAD_SQL = f"""
WITH defaults AS (SELECT ad_group_id,
                         max(CASE WHEN NOT isnan(ad_group_default_bid) THEN ad_group_default_bid END) AS default_bid
                  FROM {sql.CURRENT_REPORT} WHERE entity = 'Ad Group' AND ad_group_id IS NOT NULL GROUP BY ALL),
priced AS (SELECT l.*, coalesce(CASE WHEN NOT isnan(bid) THEN bid END, default_bid) AS present,
                  CASE entity WHEN 'Keyword' THEN keyword_id ELSE product_targeting_id END AS own_id,
                  CASE recommendation WHEN 'SUPERSTAR' THEN 1.2 ELSE 0.8 END AS factor
           FROM {sql.labelled(sql.CURRENT_REPORT)} l LEFT JOIN defaults USING (ad_group_id)
           WHERE recommendation IN ('SUPERSTAR', 'HIGH_ACOS') AND {sql.BIDDABLE} AND state IS DISTINCT FROM 'archived'),
updates AS (SELECT DISTINCT 'Sponsored Products' AS product, entity, 'update' AS operation, campaign_id, ad_group_id,
                   keyword_id, product_targeting_id, own_id,
                   CAST(round(CAST(present AS DECIMAL(20, 6)) * factor, 2) AS DECIMAL(18, 2)) AS bid
            FROM priced WHERE campaign_id IS NOT NULL AND ad_group_id IS NOT NULL AND own_id IS NOT NULL
              AND round(CAST(present AS DECIMAL(20, 6)) * factor, 2) <> round(CAST(present AS DECIMAL(20, 6)), 2))
SELECT {', '.join(UPLOAD_COLUMNS)} FROM updates
QUALIFY count(*) OVER (PARTITION BY entity, own_id) = 1
"""
