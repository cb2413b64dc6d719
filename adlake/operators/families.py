"""Campaign families of the current report.

A family is every analysed row, at any entity level, that shares a campaign ID.
One grouped aggregate per campaign ID (partially combined before the shuffle)
records whether the campaign has a row labelled for rebuild and whether it has
any flagged row; the families are then semi joins against it.  Nothing is
collected to the driver.  The planner broadcasts the per-campaign table only
when adaptive execution has measured it below the broadcast threshold, and
otherwise sort-merges with skewed partitions split, so a hot campaign that owns
a large share of rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.functions.rules import HARMLESS_LABELS, REBUILD_CAMPAIGN
from adlake.operators import oracle_sql as sql


def campaign_label_flags(analysed: DataFrame,
                         harmless: tuple[str, ...] = HARMLESS_LABELS) -> DataFrame:
    """Per non-null campaign ID: ``failing`` (a REBUILD_CAMPAIGN row) and ``flagged``
    (a row whose label is not harmless; one SUPERSTAR row flags its campaign)."""
    label = F.col("recommendation")
    return (analysed.filter(F.col("campaign_id").isNotNull())
            .groupBy("campaign_id")
            .agg(F.bool_or(label == REBUILD_CAMPAIGN).alias("failing"),
                 F.bool_or(~label.isin(*harmless)).alias("flagged")))


def failing_campaign_family(analysed: DataFrame) -> DataFrame:
    """Every analysed row of campaigns labelled for rebuild."""
    failing = campaign_label_flags(analysed).filter("failing").select("campaign_id")
    return analysed.join(failing, "campaign_id", "left_semi").select(*analysed.columns)


def clean_campaign_family(analysed: DataFrame,
                          harmless: tuple[str, ...] = HARMLESS_LABELS) -> DataFrame:
    """Every analysed row of campaigns with no row needing action; null IDs never qualify."""
    clean = clean_campaign_ids(analysed, harmless)
    return analysed.join(clean, "campaign_id", "left_semi").select(*analysed.columns)


def campaign_id_sets(analysed: DataFrame,
                     harmless: tuple[str, ...] = HARMLESS_LABELS) -> DataFrame:
    """The 'all', 'failing' and 'flagged' campaign-ID sets, one row per (set, ID)."""
    flags = campaign_label_flags(analysed, harmless)
    sets = F.array(F.lit("all"), F.when(F.col("failing"), F.lit("failing")),
                   F.when(F.col("flagged"), F.lit("flagged")))
    return (flags.select(F.explode(sets).alias("id_set"), "campaign_id")
            .filter(F.col("id_set").isNotNull()))


def clean_campaign_ids(analysed: DataFrame,
                       harmless: tuple[str, ...] = HARMLESS_LABELS) -> DataFrame:
    """Campaign IDs present in the report with no flagged row."""
    return campaign_label_flags(analysed, harmless).filter(~F.col("flagged")).select("campaign_id")


# DuckDB statements of what the queries above return ------------------------------

_ANALYSED = sql.labelled(sql.CURRENT_REPORT)
_OUT = f"{sql.HISTORY_SELECT}, ctr, cr, acos, recommendation"
_FLAGGED = ("(SELECT DISTINCT campaign_id FROM _a WHERE campaign_id IS NOT NULL "
            "AND recommendation NOT IN ('NORMAL', 'NOT_BIDDABLE'))")

FAILING_CAMPAIGN_FAMILY_SQL = f"""
WITH _a AS (SELECT * FROM {_ANALYSED})
SELECT {_OUT} FROM _a WHERE campaign_id IN (
  SELECT campaign_id FROM _a WHERE recommendation = 'REBUILD_CAMPAIGN' AND campaign_id IS NOT NULL)
"""

CLEAN_CAMPAIGN_FAMILY_SQL = f"""
WITH _a AS (SELECT * FROM {_ANALYSED})
SELECT {_OUT} FROM _a WHERE campaign_id IS NOT NULL AND campaign_id NOT IN {_FLAGGED}
"""

CAMPAIGN_ID_SETS_SQL = f"""
WITH _a AS (SELECT * FROM {_ANALYSED})
SELECT DISTINCT 'all' AS id_set, campaign_id FROM _a WHERE campaign_id IS NOT NULL
UNION ALL
SELECT DISTINCT 'failing', campaign_id FROM _a
WHERE campaign_id IS NOT NULL AND recommendation = 'REBUILD_CAMPAIGN'
UNION ALL
SELECT 'flagged', campaign_id FROM {_FLAGGED}
"""

CLEAN_CAMPAIGN_IDS_SQL = f"""
WITH _a AS (SELECT * FROM {_ANALYSED})
SELECT DISTINCT campaign_id FROM _a WHERE campaign_id IS NOT NULL AND campaign_id NOT IN {_FLAGGED}
"""
