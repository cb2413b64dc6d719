"""The import folder: which queued files are reports, and their report dates.

The folder listing is a table (``queue_files``): one row per file with its path,
name, size, modification time and worksheet names.  It can come from a catalog
of the landing folder or from :func:`adlake.sources.workbook.list_workbooks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_COLUMNS = ["file_id", "path", "file_name", "size_bytes", "modified_at"]

NO_DATE = "no_date"
BAD_DATE = "bad_date"
DATE_OK = "ok"


def discover_reports(queue: DataFrame) -> DataFrame:
    """Queued files whose name ends with '.xlsx' (case-sensitive).

    '.XLSX' and '.csv' names are left out; lock files ('~$...') and names starting
    with '_' are kept, like any other .xlsx name.
    """
    return queue.filter(F.col("file_name").endswith(".xlsx")).select(*LISTING_COLUMNS)


def date_text(file_name) -> F.Column:
    """The leftmost run of eight ASCII digits in a file name, or null."""
    found = F.regexp_extract(file_name, "([0-9]{8})", 1)
    return F.when(found != "", found)


def report_dates(discovered: DataFrame) -> DataFrame:
    """Each discovered file's report date from its name, with a status.

    status is 'no_date' without an eight-digit run, 'bad_date' when the run is
    not a real yyyyMMdd calendar date, else 'ok'.  In 'sp_20260301-20260331' the
    first date counts; in 'store12345678_20260311' the first run is not a date.
    """
    text = date_text(F.col("file_name"))
    parsed = F.try_to_date(text, "yyyyMMdd")
    status = (F.when(text.isNull(), NO_DATE).when(parsed.isNull(), BAD_DATE).otherwise(DATE_OK))
    return discovered.select("file_id", "file_name", text.alias("date_text"),
                             parsed.alias("report_date"), status.alias("status"))


# DuckDB statements of what the queries above return ------------------------------

DISCOVER_REPORTS_SQL = """
SELECT file_id, path, file_name, size_bytes, modified_at FROM queue_files
WHERE suffix(file_name, '.xlsx')
"""

REPORT_DATE_FROM_NAME_SQL = f"""
SELECT file_id, file_name, date_text, report_date,
       CASE WHEN date_text IS NULL THEN 'no_date' WHEN report_date IS NULL THEN 'bad_date'
            ELSE 'ok' END AS status
FROM (SELECT file_id, file_name, date_text,
             CAST(try_strptime(date_text, '%Y%m%d') AS DATE) AS report_date
      FROM (SELECT file_id, file_name,
                   nullif(regexp_extract(file_name, '([0-9]{{8}})', 1), '') AS date_text
            FROM ({DISCOVER_REPORTS_SQL})))
"""
