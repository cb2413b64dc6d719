"""Change tracking between consecutive snapshots.

Snapshots restate settings every date, so a setting change shows up as a
difference between a campaign's rows on two consecutive report dates.  The
windows here are partitioned by campaign and ordered by date; a campaign has
at most one row per snapshot date after de-duplication, so each window
partition is bounded by the number of dates, not by the size of the account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.operators.latest import first_rows
from adlake.schema import ENTITY_KEY, HISTORY_COLUMNS

TRACKED_SETTINGS = ["state", "daily_budget", "bidding_strategy", "targeting_type"]


def campaign_setting_changes(history: DataFrame) -> DataFrame:
    """Campaign settings that differ from the campaign's previous snapshot.

    One row per (campaign, report date, setting) whose value differs, null-safely,
    from the same campaign's value on its previous report date: campaign_id,
    report_date, previous_report_date, setting, old_value, new_value (as text).
    A campaign's first snapshot has nothing to compare with.  When a date holds
    several Campaign rows for one ID, ties are broken on the settings themselves.
    """
    campaigns = (history.filter((F.col("entity") == "Campaign") & F.col("campaign_id").isNotNull())
                 .select("campaign_id", "report_date", *TRACKED_SETTINGS))
    # One shuffle by campaign serves both windows (per date, then across dates).
    one_per_date = first_rows(campaigns.repartition("campaign_id"), ["campaign_id", "report_date"],
                               date_col="report_date")
    by_date = Window.partitionBy("campaign_id").orderBy("report_date")
    with_prev = one_per_date.select(
        "campaign_id", "report_date",
        F.lag("report_date").over(by_date).alias("previous_report_date"),
        *[F.col(c).cast("string").alias(c) for c in TRACKED_SETTINGS],
        *[F.lag(F.col(c).cast("string")).over(by_date).alias(f"_prev_{c}") for c in TRACKED_SETTINGS])
    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")),
               F.struct(F.lit(c).alias("setting"), F.col(f"_prev_{c}").alias("old_value"),
                        F.col(c).alias("new_value")))
        for c in TRACKED_SETTINGS])
    return (with_prev.filter(F.col("previous_report_date").isNotNull())
            .select("campaign_id", "report_date", "previous_report_date", F.explode(changes).alias("_c"))
            .filter(F.col("_c").isNotNull())
            .select("campaign_id", "report_date", "previous_report_date", "_c.setting", "_c.old_value",
                    "_c.new_value"))


BID_METRICS = ["clicks", "orders", "spend", "sales"]


def keyword_bid_changes(history: DataFrame) -> DataFrame:
    """Keyword and product-target bids that differ from the previous snapshot.

    One row per (target, report date) whose bid differs, null-safely, from the
    same target's bid on its previous report date, with the clicks, orders,
    spend and sales stored on both dates, so the effect of a bid change can be
    read off.  A target is Keyword or Product Targeting with its entity key; when
    a date holds several rows for it, ties are broken on bid and metrics.
    """
    targets = (history.filter(F.col("entity").isin("Keyword", "Product Targeting"))
               .select(*ENTITY_KEY, "report_date", "bid", *BID_METRICS))
    # One shuffle by target serves both windows (per date, then across dates).
    one_per_date = first_rows(targets.repartition(*ENTITY_KEY), [*ENTITY_KEY, "report_date"],
                               date_col="report_date")
    by_date = Window.partitionBy(*ENTITY_KEY).orderBy("report_date")
    previous = [F.lag(c).over(by_date).alias(f"previous_{c}") for c in ["report_date", "bid", *BID_METRICS]]
    with_prev = one_per_date.select(*ENTITY_KEY, "report_date", "bid", *BID_METRICS, *previous)
    return (with_prev.filter(F.col("previous_report_date").isNotNull()
                             & ~F.col("bid").eqNullSafe(F.col("previous_bid")))
            .select(*ENTITY_KEY, "report_date", "previous_report_date",
                    F.col("previous_bid").alias("old_bid"), F.col("bid").alias("new_bid"),
                    *[F.col(f"previous_{c}").alias(f"old_{c}") for c in BID_METRICS],
                    *[F.col(c).alias(f"new_{c}") for c in BID_METRICS]))


def entities_by_date(history: DataFrame) -> DataFrame:
    """Per report date and entity level: stored rows and distinct entity keys.

    Distinct keys are counted by grouping on the key first (combined map-side),
    so no per-group set of keys is ever collected.
    """
    per_key = history.groupBy("report_date", *ENTITY_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_key.groupBy("report_date", "entity")
            .agg(F.sum("_rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_entities")))


# DuckDB statements of what the queries above return ------------------------------

_TIEBREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in TRACKED_SETTINGS)
_SETTINGS_TEXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in TRACKED_SETTINGS)
_PREVIOUS = ", ".join(f"lag({c}) OVER (PARTITION BY campaign_id ORDER BY report_date) AS prev_{c}"
                      for c in TRACKED_SETTINGS)
_UNPIVOT = " UNION ALL ".join(
    f"SELECT campaign_id, report_date, previous_report_date, '{c}' AS setting, prev_{c} AS old_value, "
    f"{c} AS new_value FROM p WHERE previous_report_date IS NOT NULL AND {c} IS DISTINCT FROM prev_{c}"
    for c in TRACKED_SETTINGS)

CAMPAIGN_SETTING_CHANGES_SQL = f"""
WITH one AS (
  SELECT campaign_id, report_date, {_SETTINGS_TEXT} FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id, report_date ORDER BY {_TIEBREAK}) AS rn
    FROM snapshot_rows WHERE entity = 'Campaign' AND campaign_id IS NOT NULL)
  WHERE rn = 1),
p AS (SELECT *, lag(report_date) OVER (PARTITION BY campaign_id ORDER BY report_date)
                  AS previous_report_date, {_PREVIOUS} FROM one)
{_UNPIVOT}
"""

ENTITIES_BY_DATE_SQL = f"""
SELECT report_date, entity, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_entities
FROM (SELECT report_date, {', '.join(ENTITY_KEY)}, count(*) AS c FROM snapshot_rows
      GROUP BY report_date, {', '.join(ENTITY_KEY)})
GROUP BY report_date, entity
"""

_KEY = ", ".join(ENTITY_KEY)
_BID_COLUMNS = ["bid", *BID_METRICS]

KEYWORD_BID_CHANGES_SQL = f"""
WITH one AS (
  SELECT {_KEY}, report_date, {', '.join(_BID_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY}, report_date
                                 ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in _BID_COLUMNS)}) AS rn
    FROM snapshot_rows WHERE entity IN ('Keyword', 'Product Targeting'))
  WHERE rn = 1),
p AS (SELECT *, {', '.join(f"lag({c}) OVER (PARTITION BY {_KEY} ORDER BY report_date) AS previous_{c}"
                            for c in ['report_date', *_BID_COLUMNS])} FROM one)
SELECT {_KEY}, report_date, previous_report_date, previous_bid AS old_bid, bid AS new_bid,
       {', '.join(f'previous_{c} AS old_{c}' for c in BID_METRICS)},
       {', '.join(f'{c} AS new_{c}' for c in BID_METRICS)}
FROM p WHERE previous_report_date IS NOT NULL AND bid IS DISTINCT FROM previous_bid
"""
