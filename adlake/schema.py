"""Canonical layout of a sponsored-products bulk report and of the stored history.

A bulk report sheet names its columns in title case ("Campaign ID", "ACOS", ...).
Inside the engine every canonical column has a snake_case name and a fixed type;
the history keeps money as double (as stored), while rows freshly read from a
workbook carry exact cents as decimal(18, 2).
"""

from __future__ import annotations

from pyspark.sql import types as T

REPORT_SHEET = "Sponsored Products Campaigns"

# The 37 columns of a sponsored-products bulk sheet, in sheet order, followed by
# the snapshot date that the history adds.
CANONICAL_HEADERS = [
    "Product", "Entity", "Operation", "Campaign ID", "Ad Group ID", "Portfolio ID",
    "Ad ID", "Keyword ID", "Product Targeting ID", "Campaign Name", "Ad Group Name",
    "Start Date", "End Date", "Targeting Type", "State", "Daily Budget", "SKU",
    "Ad Group Default Bid", "Bid", "Keyword Text", "Match Type", "Bidding Strategy",
    "Placement", "Percentage", "Product Targeting Expression", "Impressions", "Clicks",
    "Click-Through Rate", "Spend", "Sales", "Orders", "Units", "Conversion Rate", "ACOS",
    "CPC", "ROAS", "Date", "Report Date",
]
REPORT_HEADERS = CANONICAL_HEADERS[:-1]

# The report's own ACOS column is renamed so it cannot clash with the computed acos.
_SPECIAL_NAMES = {"ACOS": "reported_acos"}


def column_name(header: str) -> str:
    """snake_case engine name of a canonical header."""
    if header in _SPECIAL_NAMES:
        return _SPECIAL_NAMES[header]
    return header.lower().replace(" ", "_").replace("-", "_")


HEADER_TO_COLUMN = {h: column_name(h) for h in CANONICAL_HEADERS}

ID_COLUMNS = ["campaign_id", "ad_group_id", "portfolio_id", "ad_id", "keyword_id",
              "product_targeting_id"]
COUNTER_COLUMNS = ["impressions", "clicks", "orders", "units"]
MONEY_COLUMNS = ["daily_budget", "ad_group_default_bid", "bid", "spend", "sales"]
RATIO_COLUMNS = ["percentage", "click_through_rate", "conversion_rate", "reported_acos",
                 "cpc", "roas"]

MONEY = T.DecimalType(18, 2)

# Column order of the stored history: report date first, then the sheet's columns.
HISTORY_COLUMNS = ["report_date"] + [column_name(h) for h in REPORT_HEADERS]


def _history_type(name: str) -> T.DataType:
    if name == "report_date":
        return T.DateType()
    if name in COUNTER_COLUMNS:
        return T.LongType()
    if name in MONEY_COLUMNS or name in RATIO_COLUMNS:
        return T.DoubleType()
    return T.StringType()


def _report_type(name: str) -> T.DataType:
    if name in MONEY_COLUMNS:
        return MONEY
    return _history_type(name)


HISTORY_SCHEMA = T.StructType([T.StructField(c, _history_type(c), True) for c in HISTORY_COLUMNS])

# Typed rows of one report sheet, before a snapshot date is stamped on them.
REPORT_COLUMNS = HISTORY_COLUMNS[1:]
REPORT_SCHEMA = T.StructType([T.StructField(c, _report_type(c), True) for c in REPORT_COLUMNS])

# Columns that identify a row in the outputs of the per-row metric and rule queries.
IDENTITY_COLUMNS = ["report_date", "entity", "campaign_id", "ad_group_id", "ad_id",
                    "keyword_id", "product_targeting_id"]

# An entity of the history: sibling product ads of one ad group share a key on purpose.
ENTITY_KEY = ["entity", "campaign_id", "ad_group_id", "keyword_id", "product_targeting_id"]
KEYWORD_KEY = ["campaign_id", "ad_group_id", "keyword_id"]

BIDDABLE_ENTITIES = ["Keyword", "Product Targeting"]

QUEUE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("sheet_names", T.ArrayType(T.StringType()), True),
])

# Downloaded workbooks kept in a table, bytes included.
WORKBOOK_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("path", T.StringType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("content", T.BinaryType(), True),
])

SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("sheet_name", T.StringType(), True),
    T.StructField("row_num", T.LongType(), True),
    T.StructField("cells", T.ArrayType(T.StringType()), True),
])
