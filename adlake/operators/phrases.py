"""Keyword texts of the current report, compared across campaigns and ad groups.

Texts are compared in lower case with single blanks between words, so case and spacing in
the account don't matter; accents and punctuation do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.metrics import cents, ratio
from adlake.operators import oracle_sql as sql
from adlake.operators.labels import current_report
from adlake.operators.latest import merged_rows
from adlake.schema import MONEY

METRICS = ["impressions", "clicks", "orders", "spend", "sales"]


def plain_text(text: str) -> Column:
    """A keyword text in lower case, its words joined by single blanks."""
    return F.trim(F.regexp_replace(F.lower(text), "[ \t\r\n]+", " "))


def _keywords(report: DataFrame, columns: list[str]) -> DataFrame:
    """A report's keywords, one row per keyword ID, with plain texts."""
    rows = report.filter((F.col("entity") == "Keyword") & F.col("keyword_id").isNotNull())
    return merged_rows(rows.withColumn("keyword_text", plain_text("keyword_text"))
                       .select("keyword_id", "keyword_text", *columns), ["keyword_id"])


def phrases_of(text: str, longest: int = 3) -> Column:
    """The different phrases of 1 to ``longest`` neighbouring words in a plain text."""
    words = F.filter(F.split(text, " "), lambda w: w != "")

    def of_length(n: int) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.array_join(F.slice(words, i + 1, n), " "))
    return F.array_distinct(F.concat(*[of_length(n) for n in range(1, longest + 1)]))


def keyword_phrase_performance(history: DataFrame) -> DataFrame:
    """What every phrase of one to three words brings over all keywords that contain it.

    A keyword counts once for a phrase, however often it repeats it.  Missing metrics add
    nothing; the ratios are those of the sums.
    """
    keywords = _keywords(current_report(history), METRICS).select(
        F.explode(phrases_of("keyword_text")).alias("phrase"), "impressions", "clicks", "orders",
        cents("spend").alias("spend"), cents("sales").alias("sales"))
    sums = keywords.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("n_keywords"),
        *[F.sum(F.coalesce(c, F.lit(0))).cast("long" if c in METRICS[:3] else MONEY).alias(c) for c in METRICS])
    return (sums.withColumns({"ctr": ratio("clicks", "impressions"), "cr": ratio("orders", "clicks"),
                              "acos": ratio("spend", "sales")})
            .select("phrase", F.size(F.split("phrase", " ")).alias("n_words"), "n_keywords", *METRICS,
                    "ctr", "cr", "acos"))


def competing_keywords(history: DataFrame) -> DataFrame:
    """Enabled keywords whose text and match type another ad group has too.

    Ad groups are counted by grouping, and only texts with several of them are joined back
    to their keywords, so no keyword is paired with another.
    """
    columns = ["campaign_id", "ad_group_id", "match_type", "clicks", "orders", "spend", "sales"]
    keywords = (_keywords(current_report(history).filter(F.col("state") == "enabled"), columns)
                .filter((F.col("keyword_text") != "") & F.col("match_type").isNotNull()
                        & F.col("ad_group_id").isNotNull()))
    same = ["keyword_text", "match_type"]
    shared = (keywords.select(*same, "ad_group_id").distinct()
              .groupBy(*same).agg(F.count(F.lit(1)).alias("n_ad_groups")).filter("n_ad_groups > 1"))
    return (keywords.join(shared, same)
            .withColumns({"spend": cents("spend"), "sales": cents("sales")})
            .select("keyword_text", "match_type", "n_ad_groups", "campaign_id", "ad_group_id", "keyword_id",
                    "clicks", "orders", "spend", "sales", ratio("spend", "sales").alias("acos")))


# DuckDB statements of what the queries above return ------------------------------

_PLAIN = r"trim(regexp_replace(lower(keyword_text), '[ \t\r\n]+', ' ', 'g'))"


def _sql_keywords(where: str, columns: list[str]) -> str:
    rows = (f"(SELECT * REPLACE ({_PLAIN} AS keyword_text) FROM {sql.CURRENT_REPORT} "
            f"WHERE entity = 'Keyword' AND keyword_id IS NOT NULL AND {where})")
    return sql.merged_rows(rows, ["keyword_id"], ["keyword_text", *columns])


KEYWORD_PHRASE_PERFORMANCE_SQL = f"""
WITH k AS (SELECT *, string_split(keyword_text, ' ') AS w FROM {_sql_keywords('true', METRICS)} WHERE keyword_text <> ''),
p AS (SELECT DISTINCT keyword_id, n AS n_words, array_to_string(w[i:i + n - 1], ' ') AS phrase
      FROM (SELECT keyword_id, w, n, unnest(range(1, len(w) - n + 2)) AS i
            FROM k, (SELECT unnest([1, 2, 3]) AS n) WHERE len(w) >= n)),
s AS (SELECT phrase, CAST(any_value(n_words) AS INT) AS n_words, count(*) AS n_keywords,
             {', '.join(f'CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}' for c in METRICS[:3])},
             {', '.join(f'CAST(sum(coalesce({sql.cents(c)}, 0)) AS DECIMAL(18, 2)) AS {c}' for c in METRICS[3:])}
      FROM p JOIN k USING (keyword_id) GROUP BY phrase)
SELECT *, CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr,
       CASE WHEN clicks > 0 THEN orders / clicks END AS cr,
       CASE WHEN sales > 0 THEN CAST(spend * 100 AS BIGINT) / CAST(sales * 100 AS BIGINT) END AS acos
FROM s
"""

COMPETING_KEYWORDS_SQL = f"""
WITH k AS (SELECT *, {sql.cents('spend')} AS spend_c, {sql.cents('sales')} AS sales_c
           FROM {_sql_keywords("state = 'enabled'", ['campaign_id', 'ad_group_id', 'match_type', 'clicks', 'orders', 'spend', 'sales'])}
           WHERE keyword_text <> '' AND match_type IS NOT NULL AND ad_group_id IS NOT NULL),
g AS (SELECT keyword_text, match_type, count(DISTINCT ad_group_id) AS n_ad_groups FROM k GROUP BY ALL)
SELECT keyword_text, match_type, n_ad_groups, campaign_id, ad_group_id, keyword_id, clicks, orders,
       spend_c AS spend, sales_c AS sales,
       CASE WHEN sales_c > 0 THEN CAST(spend_c * 100 AS BIGINT) / CAST(sales_c * 100 AS BIGINT) END AS acos
FROM k JOIN g USING (keyword_text, match_type) WHERE n_ad_groups > 1
"""
