"""The history as periods in which an entity's settings stayed the same.

A snapshot restates every setting on every date.  Most change rarely, so periods are far
fewer than rows, and the account's state on a date is a range filter over them.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.operators import oracle_sql as sql
from adlake.operators.latest import merged_rows

PERIOD_KEY = ["entity", "campaign_id", "ad_group_id", "ad_id", "keyword_id", "product_targeting_id", "placement"]
SETTINGS = ["portfolio_id", "campaign_name", "ad_group_name", "start_date", "end_date", "targeting_type", "state",
            "daily_budget", "sku", "ad_group_default_bid", "bid", "keyword_text", "match_type", "bidding_strategy",
            "percentage", "product_targeting_expression"]
# Rows below these levels copy the name of their parent; it is no setting of theirs.
NAMED_LEVELS = {"campaign_name": "Campaign", "ad_group_name": "Ad Group"}


def settings_by_date(history: DataFrame) -> DataFrame:
    """One row per entity and report date with the entity's own settings."""
    own = history.withColumns({name: F.when(F.col("entity") == level, F.col(name))
                               for name, level in NAMED_LEVELS.items()})
    keys = [*PERIOD_KEY, "report_date"]
    return merged_rows(own.select(*keys, *SETTINGS), keys)


def validity_periods(history: DataFrame) -> DataFrame:
    """One row per entity and period: the key, valid_from, valid_to and the settings.

    A period is a longest run of successive report dates on which the entity has rows and
    equal settings.  valid_to is the first report date after it, null if there is none.
    """
    # Report dates are bounded by the calendar, so one task may number them.
    in_order = Window.orderBy("report_date")
    dates = history.select("report_date").distinct().select(
        "report_date", F.row_number().over(in_order).alias("_n"), F.lead("report_date").over(in_order).alias("_next"))
    settings = F.struct(*SETTINGS)
    entity = Window.partitionBy(*PERIOD_KEY).orderBy("report_date")
    goes_on = ((F.lag("_n").over(entity) == F.col("_n") - 1) & F.lag(settings).over(entity).eqNullSafe(settings))
    return (settings_by_date(history).join(dates, "report_date")
            .withColumn("_starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("_period", F.sum("_starts").over(entity))
            .groupBy(*PERIOD_KEY, "_period")
            .agg(F.min("report_date").alias("valid_from"), F.max_by("_next", "report_date").alias("valid_to"),
                 F.first(settings).alias("_settings"))
            .select(*PERIOD_KEY, "valid_from", "valid_to", "_settings.*"))


def state_on(periods: DataFrame, date: datetime.date) -> DataFrame:
    """The entities that have rows on a report date, with their settings, from periods alone.

    Any other date gives the state of the last report date before it."""
    after = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date))
    return periods.filter((F.col("valid_from") <= F.lit(date)) & after).select(*PERIOD_KEY, *SETTINGS)


# DuckDB statement of what validity_periods returns ---------------------------------

_OWN = ", ".join(f"CASE entity WHEN '{level}' THEN {name} END AS {name}" for name, level in NAMED_LEVELS.items())
_BY_DATE = sql.merged_rows(f"(SELECT * REPLACE ({_OWN}) FROM snapshot_rows)", [*PERIOD_KEY, "report_date"], SETTINGS)
_PACKED = "struct_pack(" + ", ".join(f"{c} := {c}" for c in SETTINGS) + ")"

VALIDITY_PERIODS_SQL = f"""
WITH dates AS (SELECT report_date, row_number() OVER w AS n, lead(report_date) OVER w AS next_date
               FROM (SELECT DISTINCT report_date FROM snapshot_rows) WINDOW w AS (ORDER BY report_date)),
daily AS (SELECT {', '.join(PERIOD_KEY)}, report_date, n, next_date, {_PACKED} AS s
          FROM {_BY_DATE} JOIN dates USING (report_date)),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY {', '.join(PERIOD_KEY)}, s ORDER BY n) AS run FROM daily)
SELECT {', '.join(PERIOD_KEY)}, min(report_date) AS valid_from, arg_max_null(next_date, report_date) AS valid_to,
       {', '.join('s.' + c for c in SETTINGS)}
FROM runs GROUP BY {', '.join(PERIOD_KEY)}, s, run
"""
