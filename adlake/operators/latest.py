"""Newest-row-per-key views of the snapshot history.

Snapshots restate every entity's settings and counters, so "the state of X" is
the row of X with the greatest report date.  Most stored rows are superseded, so
whole rows are moved and sorted only after a screen:

1. Each key's greatest date is found by hashing, from the key columns alone.
2. These pairs of key and date set bits in a filter of fixed size.  A row whose
   bits are not all set is older than its key's newest row and is left out.
3. The rows that pass are dealt out evenly, so a task sorts a bounded share of
   them however the history is stored.  ``row_number() = 1`` then picks one row
   per key; Spark limits the rows per key before it brings a key together, so a
   key with very many rows on one date (for example all product ads of one hot
   ad group) does not land in one task.

A row that passes by chance only costs its transport.

Rows that tie on the greatest date are ordered by every remaining column, so
the same input always gives the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.operators import oracle_sql as sql
from adlake.schema import BIDDABLE_ENTITIES, ENTITY_KEY, HISTORY_COLUMNS, KEYWORD_KEY


# The same keys with the most selective column first.  The sort that feeds each
# window compares its first key through a cheap prefix, and a high-cardinality
# first key settles most comparisons there; the grouping itself is unchanged.
ENTITY_SORT_KEYS = ["ad_group_id", "keyword_id", "product_targeting_id", "campaign_id", "entity"]
KEYWORD_SORT_KEYS = ["keyword_id", "ad_group_id", "campaign_id"]

# Words of 64 bits in the filter that tells newest rows from older ones (a power of two).
# Some ten million keys let 1 in 20 older rows pass; more keys let more pass.
FILTER_WORDS = 1 << 20


def _tiebreak(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def latest_rows(df: DataFrame, keys: Sequence[str], date_col: str = "report_date") -> DataFrame:
    """The row with the greatest ``date_col`` per key; null key parts group together."""
    return first_rows(maybe_newest(df, keys, date_col), keys, date_col)


def first_rows(df: DataFrame, keys: Sequence[str], date_col: str = "report_date") -> DataFrame:
    """What ``latest_rows`` returns, by sorting all rows: for few or narrow rows, and where
    ``date_col`` is also a key."""
    others = [c for c in df.columns if c != date_col and c not in keys]
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc_nulls_last(), *_tiebreak(others))
    return (df.withColumn("_latest_rank", F.row_number().over(w))
            .filter(F.col("_latest_rank") == 1)
            .drop("_latest_rank"))


def maybe_newest(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """All rows with their key's greatest date, and few others, in partitions of even size."""
    def marked(rows: DataFrame) -> DataFrame:
        """Add the filter word of a row's key and date, and its three bits there."""
        bits = " | ".join(f"shiftleft(1L, cast(shiftright(_hash, {at}) & 63 as int))" for at in (0, 6, 12))
        return (rows.withColumn("_hash", F.xxhash64(*keys, date_col))
                .withColumns({"_word": F.expr(f"shiftright(_hash, 20) & {FILTER_WORDS - 1}L"), "_bits": F.expr(bits)}))

    newest = df.groupBy(*keys).agg(F.max(date_col).alias(date_col))
    words = marked(newest).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    return (marked(df).join(F.broadcast(words), "_word")
            .filter(F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits"))
            .hint("rebalance", "_hash").select(*df.columns))


def merged_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (null parts are equal): the greatest non-null value of every other
    column, where NaN counts as null and texts compare by code point.

    Repeated rows and several reports of one date thus count as one row.
    """
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    values = [(F.when(~F.isnan(c), F.col(c)) if kind == "double" else F.col(c), c)
              for c, kind in kinds.items() if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(value).alias(c) for value, c in values])


def keyword_scope(history: DataFrame) -> DataFrame:
    """Keyword-level rows that keyword classification works on.

    Entity 'Keyword' or 'Product Targeting' with a keyword ID; no state filter and
    repeated rows kept.  Product Targeting rows without a keyword ID drop out.
    """
    return history.filter(F.col("entity").isin(*BIDDABLE_ENTITIES)
                          & F.col("keyword_id").isNotNull())


def latest_entity_state(history: DataFrame) -> DataFrame:
    """Newest whole row of every entity (entity, campaign, ad group, keyword, target).

    Sibling product ads of one ad group share a key and collapse into one row.
    """
    return latest_rows(history, ENTITY_SORT_KEYS).select(*HISTORY_COLUMNS)


def latest_keyword_state(history: DataFrame) -> DataFrame:
    """Newest whole row of every keyword (campaign, ad group, keyword ID)."""
    return latest_rows(keyword_scope(history), KEYWORD_SORT_KEYS).select(*HISTORY_COLUMNS)


# Columns the keyword classes read, and those the keyword detail rows show.
CLASS_COLUMNS = ["impressions", "clicks", "orders", "spend", "sales"]
DETAIL_SOURCE_COLUMNS = ["campaign_name", "ad_group_name", "keyword_text", "match_type", "state",
                         *CLASS_COLUMNS]


def latest_keyword_rows(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The newest row of every keyword, reduced to its key, report date and ``columns``.

    Rows tied on the newest date are ordered by ``columns`` only, which is enough
    for a deterministic answer in those columns and lets the scan read just them.
    """
    narrow = keyword_scope(history).select(*KEYWORD_KEY, "report_date", *columns)
    return latest_rows(narrow, KEYWORD_SORT_KEYS)


def newest_names(history: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """The newest non-empty name per ID with its report date; on a tie the first by text.

    An ID has few names, so each name's newest date is found first, by hashing; only
    those are sorted.
    """
    named = (history.filter(F.col(name_col).isNotNull() & (F.col(name_col) != ""))
             .groupBy(id_col, name_col).agg(F.max("report_date").alias("report_date")))
    return first_rows(named, [id_col])


def _latest_name(history: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return newest_names(history, id_col, name_col).select(id_col, name_col)


def latest_campaign_name(history: DataFrame) -> DataFrame:
    """Newest non-empty campaign name per campaign ID, from rows of any entity level.

    A name of blanks counts; names are not trimmed or re-cased.
    """
    return _latest_name(history, "campaign_id", "campaign_name")


def latest_ad_group_name(history: DataFrame) -> DataFrame:
    """Newest non-empty ad group name per ad group ID, from rows of any entity level."""
    return _latest_name(history, "ad_group_id", "ad_group_name")


def stale_entities(history: DataFrame) -> DataFrame:
    """Entities whose newest row predates the newest snapshot of the history.

    Only each key's newest date is needed, so this is a hash aggregate (combined
    map-side) rather than a sorting window.  The newest snapshot date is a
    scalar subquery; on a date-partitioned store it reads partition values only.
    """
    newest = history.select(F.max("report_date")).scalar()
    return (history.groupBy(*ENTITY_KEY).agg(F.max("report_date").alias("last_report_date"))
            .filter(F.col("last_report_date") < newest))


def snapshot_key_conflicts(history: DataFrame) -> DataFrame:
    """Entity keys stored more than once on one date, with their number of distinct rows.

    Step one counts rows per (date, key) on the key columns only, with map-side
    partial aggregation, so the whole-row shuffle is limited to the few keys
    that repeat.  Distinct rows compare every column with null = null and
    NaN = NaN (Spark normalises NaN in grouping keys).
    """
    date_key = ["report_date", *ENTITY_KEY]
    repeated = (history.groupBy(*date_key).count()
                .filter(F.col("count") >= 2)
                .withColumnRenamed("count", "n_rows"))
    copies = history.join(repeated.select(*date_key), on=[_null_safe_eq(history, repeated, c)
                                                          for c in date_key], how="left_semi")
    distinct_rows = (copies.groupBy(*HISTORY_COLUMNS).count()
                     .groupBy(*date_key).agg(F.count(F.lit(1)).alias("n_distinct")))
    return (repeated.join(distinct_rows, on=[_null_safe_eq(repeated, distinct_rows, c)
                                             for c in date_key], how="inner")
            .select(*[repeated[c] for c in date_key], "n_rows", "n_distinct"))


def _null_safe_eq(left: DataFrame, right: DataFrame, col: str) -> Column:
    return left[col].eqNullSafe(right[col])


# DuckDB statements of what the views above return ------------------------------

KEYWORD_SCOPE_SQL = f"SELECT {sql.HISTORY_SELECT} FROM {sql.KEYWORD_SCOPE}"

LATEST_ENTITY_STATE_SQL = f"SELECT * FROM {sql.latest_rows('snapshot_rows', ENTITY_KEY)}"

LATEST_KEYWORD_STATE_SQL = f"SELECT * FROM {sql.latest_rows(sql.KEYWORD_SCOPE, KEYWORD_KEY)}"

LATEST_CAMPAIGN_NAME_SQL = """
SELECT campaign_id, campaign_name FROM (
  SELECT campaign_id, campaign_name, row_number() OVER (
    PARTITION BY campaign_id ORDER BY report_date DESC, campaign_name ASC NULLS FIRST) AS rn
  FROM snapshot_rows WHERE campaign_name IS NOT NULL AND campaign_name <> '')
WHERE rn = 1
"""

LATEST_AD_GROUP_NAME_SQL = """
SELECT ad_group_id, ad_group_name FROM (
  SELECT ad_group_id, ad_group_name, row_number() OVER (
    PARTITION BY ad_group_id ORDER BY report_date DESC, ad_group_name ASC NULLS FIRST) AS rn
  FROM snapshot_rows WHERE ad_group_name IS NOT NULL AND ad_group_name <> '')
WHERE rn = 1
"""

STALE_ENTITIES_SQL = """
SELECT entity, campaign_id, ad_group_id, keyword_id, product_targeting_id,
       max(report_date) AS last_report_date
FROM snapshot_rows
GROUP BY entity, campaign_id, ad_group_id, keyword_id, product_targeting_id
HAVING max(report_date) < (SELECT max(report_date) FROM snapshot_rows)
"""

SNAPSHOT_KEY_CONFLICTS_SQL = f"""
SELECT report_date, entity, campaign_id, ad_group_id, keyword_id, product_targeting_id,
       CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM (SELECT {sql.HISTORY_SELECT}, count(*) AS copies FROM snapshot_rows GROUP BY ALL)
GROUP BY report_date, entity, campaign_id, ad_group_id, keyword_id, product_targeting_id
HAVING sum(copies) >= 2
"""
