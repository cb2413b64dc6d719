"""Portfolios: their names, from the workbooks' own sheet, and their daily totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.operators import oracle_sql as sql
from adlake.operators.trend import trend_aggregates
from adlake.sources.queue import discover_reports
from adlake.sources.sheets import _sql_repair_id, repair_id

PORTFOLIO_SHEET = "Portfolios"


def portfolio_names(sheets: DataFrame, queue: DataFrame) -> DataFrame:
    """One row per portfolio ID that a workbook names: portfolio_id, portfolio_name.

    The newest workbook that names an ID wins, and in it the first row.  Headers match
    ignoring case; sheets without both columns name nothing.
    """
    files = discover_reports(queue).select("file_id", "modified_at", "path")
    rows = sheets.filter(F.col("sheet_name") == PORTFOLIO_SHEET).join(files, "file_id")
    headers = F.transform("cells", F.lower)
    layout = rows.filter("row_num = 1").select("file_id", *[
        F.nullif(F.array_position(headers, header), F.lit(0)).cast("int").alias(alias)
        for header, alias in (("portfolio id", "_id_at"), ("portfolio name", "_name_at"))])
    named = (rows.filter("row_num > 1").join(layout, "file_id")
             .select(repair_id(_cell("_id_at")).alias("portfolio_id"), _cell("_name_at").alias("portfolio_name"),
                     "modified_at", "path", "row_num")
             .filter(F.col("portfolio_id").isNotNull() & (F.col("portfolio_name") != "")))
    newest = Window.partitionBy("portfolio_id").orderBy(F.desc("modified_at"), F.desc("path"), "row_num")
    return (named.withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1")
            .select("portfolio_id", "portfolio_name"))


def _cell(position: str) -> Column:
    return F.try_element_at("cells", F.col(position))


def portfolio_trend(history: DataFrame, names: DataFrame) -> DataFrame:
    """Daily totals and cost of sales per portfolio over Campaign rows.

    Campaigns without a portfolio form a row of their own, so a date's rows add up to the
    account's daily trend.
    """
    totals = (history.filter(F.col("entity") == "Campaign")
              .groupBy("report_date", "portfolio_id").agg(*trend_aggregates()))
    acos = F.when(F.col("total_sales") > 0, F.col("total_spend") / F.col("total_sales"))
    return (totals.join(names, "portfolio_id", "left")
            .select("report_date", "portfolio_id", "portfolio_name", "total_spend", "total_sales", "total_clicks",
                    "total_orders", acos.alias("acos")))


# DuckDB statement of what portfolio_trend returns with the workbooks' names -----------

PORTFOLIO_TREND_SQL = f"""
WITH rows AS (SELECT s.*, q.modified_at, q.path FROM sheet_rows s JOIN queue_files q USING (file_id)
              WHERE sheet_name = 'Portfolios' AND suffix(q.file_name, '.xlsx')),
h AS (SELECT file_id, list_transform(cells, lambda c: lower(c)) AS low FROM rows WHERE row_num = 1),
cells AS (SELECT r.*, r.cells[list_position(low, 'portfolio id')] AS id, r.cells[list_position(low, 'portfolio name')] AS name
          FROM rows r JOIN h USING (file_id) WHERE row_num > 1),
names AS (SELECT {_sql_repair_id('id')} AS portfolio_id, name AS portfolio_name FROM cells
          WHERE name <> '' AND {_sql_repair_id('id')} IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY {_sql_repair_id('id')}
                                     ORDER BY modified_at DESC, path DESC, row_num) = 1),
totals AS (SELECT report_date, portfolio_id,
                  CAST(sum(coalesce({sql.cents('spend')}, 0)) AS DOUBLE) AS total_spend,
                  CAST(sum(coalesce({sql.cents('sales')}, 0)) AS DOUBLE) AS total_sales,
                  CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS total_clicks,
                  CAST(sum(coalesce(orders, 0)) AS BIGINT) AS total_orders
           FROM snapshot_rows WHERE entity = 'Campaign' GROUP BY ALL)
SELECT report_date, portfolio_id, portfolio_name, total_spend, total_sales, total_clicks, total_orders,
       CASE WHEN total_sales > 0 THEN total_spend / total_sales END AS acos
FROM totals LEFT JOIN names USING (portfolio_id)
"""
