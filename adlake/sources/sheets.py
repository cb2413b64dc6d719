"""Typed report rows from decoded worksheet cells.

Input is ``sheet_rows``: one row per (file, sheet, row number) with the row's
cell texts.  Row 1 of the report sheet names the columns and later rows align
to it by position.  Headers match the canonical report columns ignoring case,
with no trimming.

The header row of each file is reduced once to a *layout* (the position of
every canonical column, the unknown headers and the ID columns), one small row
per file, which is joined to the file's data rows.  Every cell is then typed
from its text with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.schema import (CANONICAL_HEADERS, COUNTER_COLUMNS, HEADER_TO_COLUMN, ID_COLUMNS, MONEY,
                           MONEY_COLUMNS, RATIO_COLUMNS, REPORT_COLUMNS, REPORT_HEADERS, REPORT_SHEET)
from adlake.sources.queue import discover_reports

# Text of a decimal number: optional blanks, sign, fraction and exponent.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def canonical_header(raw_header: Column) -> Column:
    """The canonical spelling of a header equal to it ignoring case, else null."""
    by_lower = F.create_map(*[x for h in CANONICAL_HEADERS for x in (F.lit(h.lower()), F.lit(h))])
    return F.try_element_at(by_lower, F.lower(raw_header))


# Cell typing ---------------------------------------------------------------------------

def is_number(text: Column) -> Column:
    """True when the text is a decimal number (false for null, 'nan', '--', '')."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


# Text that spreadsheet formatting may have changed: a number with a point or an exponent.
FORMATTED_NUMBER = r"^(?=.*[.eE]) *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def formatted_digits(text: Column) -> Column:
    """The digits before the decimal point of a formatted number, without sign and leading
    zeros; null for text that is none.

    The decimal point is moved within the digits themselves, so neither rounding nor a
    numeric type's range can change an ID.  Numbers of over 99,999 digits count as text.
    """
    whole = F.regexp_extract(text, r"^ *[+-]?0*([0-9]*)", 1)
    fraction = F.regexp_extract(text, r"\.([0-9]*)", 1)
    power = F.regexp_extract(text, r"[eE][+-]?0*([0-9]*)", 1)
    size = F.when(power == "", 0).when(F.length(power) > 8, 10**8).otherwise(power.try_cast("int"))
    exponent = F.when(text.rlike("[eE]-"), -size).otherwise(size)
    kept = F.greatest(F.length(whole) + exponent, F.lit(0))
    digits = F.regexp_replace(F.rpad(F.concat(whole, fraction), F.least(kept, F.lit(99_999)), "0"), "^0+", "")
    return F.when(text.rlike(FORMATTED_NUMBER), F.when(kept < 100_000, digits))


def id_from_digits(text: Column, digits: Column) -> Column:
    """The identifier in ``text``, given its :func:`formatted_digits`; -1 gives null."""
    negative = F.when(digits != "1", F.concat(F.lit("-"), digits))
    return (F.when(digits.isNull(), text).when(digits == "", "0")
            .when(text.rlike("^ *-"), negative).otherwise(digits))


def repair_id(text: Column) -> Column:
    """An identifier as exact digits, undoing spreadsheet number formatting.

    Text written with a decimal point or exponent ('1.458999E+10', '14589990000.0')
    is read as a number, truncated toward zero and written as plain digits, with
    the sign of a negative number; -1 means "no ID" and gives null.  Any other
    text, including leading zeros ('007'), stays exactly as written.
    """
    return id_from_digits(text, formatted_digits(text))


def typed_cell(column: str, text: Column) -> Column:
    """The value of a report column read from its text; numbers are rounded once, half
    away from zero, and text that is no number gives null in a numeric column."""
    if column in ID_COLUMNS:
        return repair_id(text)
    number = F.when(is_number(text), F.trim(text))
    if column in COUNTER_COLUMNS:
        return number.try_cast("decimal(38,0)").try_cast("long")
    if column in MONEY_COLUMNS:
        return number.try_cast(MONEY)
    if column in RATIO_COLUMNS:
        return number.try_cast("double")
    return text


def is_id_header(header: Column) -> Column:
    """Headers equal to 'id' or ending in ' id', ignoring case (unknown ones included)."""
    low = F.lower(header)
    return (low == "id") | low.endswith(" id")


# Report sheet layout ------------------------------------------------------------------------

def report_sheet_rows(sheets: DataFrame, queue: DataFrame) -> DataFrame:
    """Rows of the report sheet of every discovered file."""
    discovered = discover_reports(queue).select("file_id")
    return (sheets.filter(F.col("sheet_name") == REPORT_SHEET)
            .join(discovered, "file_id", "left_semi"))


def header_cells(report_rows: DataFrame) -> DataFrame:
    """One row per header cell: file_id, position (1-based), raw_header, canonical
    header (null when none matches)."""
    return (report_rows.filter(F.col("row_num") == 1)
            .select("file_id", F.posexplode("cells").alias("_pos", "raw_header"))
            .select("file_id", (F.col("_pos") + 1).cast("long").alias("position"), "raw_header",
                    canonical_header(F.col("raw_header")).alias("canonical")))


def normalize_headers(report_rows: DataFrame) -> DataFrame:
    """Each header cell with its canonical spelling when it matches one ignoring case."""
    return header_cells(report_rows).select(
        "file_id", "position", "raw_header",
        F.coalesce(F.col("canonical"), F.col("raw_header")).alias("header"))


def pad_missing_columns(report_rows: DataFrame) -> DataFrame:
    """(file, canonical column) pairs where no header of the file's report sheet matches.

    A header-only sheet still counts; canonical columns include 'Report Date'.
    """
    headers = report_rows.filter(F.col("row_num") == 1).select("file_id", "cells")
    lowered = F.transform("cells", lambda c: F.lower(c))
    all_columns = F.array(*[F.lit(h) for h in CANONICAL_HEADERS])
    missing = F.filter(all_columns, lambda h: ~F.coalesce(F.array_contains(lowered, F.lower(h)),
                                                          F.lit(False)))
    return headers.select("file_id", F.explode(missing).alias("column_name"))


def sheet_layout(report_rows: DataFrame) -> DataFrame:
    """Per file: the first position of every canonical report column (``pos`` struct),
    the unknown headers with their positions, and the ID columns with theirs."""
    cells = header_cells(report_rows)
    pos = F.struct(*[F.min(F.when(F.col("canonical") == h, F.col("position"))).alias(HEADER_TO_COLUMN[h])
                     for h in REPORT_HEADERS])
    unknown = F.col("canonical").isNull() & F.col("raw_header").isNotNull()
    in_order = F.sort_array(F.collect_list(F.when(unknown, F.struct("position", "raw_header"))))
    # The first occurrence of a repeated unknown header wins.
    extras = F.filter(in_order, lambda e, i: ~F.exists(
        F.slice(in_order, 1, i), lambda p: p["raw_header"] == e["raw_header"]))
    id_name = F.coalesce(F.col("canonical"), F.col("raw_header"))
    ids = F.sort_array(F.collect_list(F.when(is_id_header(F.col("raw_header")),
                                             F.struct("position", id_name.alias("column_name")))))
    return cells.groupBy("file_id").agg(pos.alias("pos"), extras.alias("extras"), ids.alias("ids"))


def data_rows(report_rows: DataFrame) -> DataFrame:
    """Data rows (row 2 and up) of report sheets, joined to their file's layout.

    A sheet without a header row has no layout: its rows stay, and no cell has a column.
    """
    rows = report_rows.filter(F.col("row_num") >= 2).select("file_id", "row_num", "cells")
    return rows.join(sheet_layout(report_rows), "file_id", "left")


def _cell(column: str) -> Column:
    return F.try_element_at(F.col("cells"), F.col(f"pos.{column}").cast("int"))


def typed_columns(rows: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Type the cells of ``columns``, read through each row's layout.

    Columns of one kind are typed together, as one array with one expression: written out
    for each column, the generated code grows too long for the JVM to compile.
    """
    kinds = {kind: [c for c in columns if c in members] for kind, members in
             [("_ids", ID_COLUMNS), ("_counters", COUNTER_COLUMNS), ("_money", MONEY_COLUMNS), ("_ratios", RATIO_COLUMNS)]}
    place = {c: F.col(kind)[i] for kind, members in kinds.items() for i, c in enumerate(members)}
    arrays = [_typed_cells(members).alias(kind) for kind, members in kinds.items() if members]
    texts = [_cell(c).alias(c) for c in columns if c not in place]
    return rows.select(*keep, *texts, *arrays).select(*keep, *[place.get(c, F.col(c)).alias(c) for c in columns])


def _typed_cells(columns: list[str]) -> Column:
    """The cells of columns of one kind as an array of values."""
    texts = F.array(*[_cell(c) for c in columns])
    if columns[0] not in ID_COLUMNS:
        return F.transform(texts, lambda text: typed_cell(columns[0], text))
    return F.transform(F.transform(texts, lambda text: F.struct(text.alias("text"), formatted_digits(text).alias("digits"))),
                       lambda cell: id_from_digits(cell["text"], cell["digits"]))


def _extras_map() -> Column:
    extras = F.coalesce(F.col("extras"), F.array().cast("array<struct<position:bigint,raw_header:string>>"))
    return F.map_from_arrays(
        F.transform(extras, lambda e: e["raw_header"]),
        F.transform(extras, lambda e: F.try_element_at(F.col("cells"), e["position"].cast("int"))))


def scan_workbooks(sheets: DataFrame, queue: DataFrame, tasks: int | None = None) -> DataFrame:
    """Typed canonical rows of the report sheet of every discovered workbook.

    Key (file_id, row_num).  Canonical columns a file lacks are null; unknown
    headers go to ``extras`` (header -> cell text).  Files without the report
    sheet give no rows.  ``tasks`` deals the rows over so many tasks before they are typed.
    """
    rows = data_rows(report_sheet_rows(sheets, queue))
    if tasks:
        rows = rows.repartition(tasks, "file_id", "row_num")
    rows = rows.withColumn("extras", _extras_map())
    return typed_columns(rows, REPORT_COLUMNS, ["file_id", "row_num", "extras"]) \
        .select("file_id", "row_num", *REPORT_COLUMNS, "extras")


def repair_ids(sheets: DataFrame, queue: DataFrame) -> DataFrame:
    """One row per data row and ID column with the repaired identifier."""
    rows = data_rows(report_sheet_rows(sheets, queue))
    return (rows.select("file_id", "row_num", "cells", F.explode("ids").alias("_id"))
            .select("file_id", "row_num", F.col("_id.column_name").alias("column_name"),
                    F.try_element_at("cells", F.col("_id.position").cast("int")).alias("_text"))
            .withColumn("_digits", formatted_digits(F.col("_text")))
            .select("file_id", "row_num", "column_name",
                    id_from_digits(F.col("_text"), F.col("_digits")).alias("id")))


CORE_METRICS = ["impressions", "clicks", "orders", "spend", "sales"]


def coerce_metrics(sheets: DataFrame, queue: DataFrame, missing_as_zero: bool = False) -> DataFrame:
    """The five core metrics of every data row; unreadable cells are null, or 0 with
    ``missing_as_zero`` (as the trend needs)."""
    typed = typed_columns(data_rows(report_sheet_rows(sheets, queue)), CORE_METRICS,
                          ["file_id", "row_num"])
    if not missing_as_zero:
        return typed
    return typed.select("file_id", "row_num", *[
        F.coalesce(F.col(c), F.lit(0).cast(MONEY if c in MONEY_COLUMNS else "long")).alias(c)
        for c in CORE_METRICS])


def file_schema_report(sheets: DataFrame, queue: DataFrame) -> DataFrame:
    """Per workbook with a report sheet: header count, canonical columns missing,
    headers matched in another case, and unknown headers in sheet order."""
    cells = (report_sheet_rows(sheets, queue).filter(F.col("row_num") == 1)
             .select("file_id", F.posexplode_outer("cells").alias("_pos", "raw_header"))
             .select("file_id", "_pos", "raw_header",
                     canonical_header(F.col("raw_header")).alias("canonical")))
    unknown = F.col("_pos").isNotNull() & F.col("canonical").isNull()
    return (cells.groupBy("file_id")
            .agg(F.count("_pos").alias("n_columns"),
                 (F.lit(len(CANONICAL_HEADERS)) - F.count_distinct("canonical")).alias("n_missing"),
                 F.count_if(F.col("canonical").isNotNull()
                            & (F.col("canonical") != F.col("raw_header"))).alias("n_renamed"),
                 F.sort_array(F.collect_list(F.when(unknown, F.struct("_pos", "raw_header"))))
                 .alias("_extras"))
            .select("file_id", "n_columns", "n_missing", "n_renamed",
                    F.transform("_extras", lambda e: e["raw_header"]).alias("extra_columns")))


# DuckDB statements of what the queries above return ------------------------------

def _sql_canonical(h: str) -> str:
    cases = " ".join(f"WHEN '{c.lower()}' THEN '{c}'" for c in CANONICAL_HEADERS)
    return f"(CASE lower({h}) {cases} END)"


_SQL_NUMBER = "' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def _sql_is_number(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, {_SQL_NUMBER}), false)"


def _sql_number(c: str, kind: str) -> str:
    return f"(CASE WHEN {_sql_is_number(c)} THEN TRY_CAST(trim({c}) AS {kind}) END)"


def _sql_repair_id(c: str) -> str:
    whole = f"trunc({_sql_number(c, 'DECIMAL(38, 12)')})"
    return (f"(CASE WHEN NOT ({_sql_is_number(c)} AND regexp_matches({c}, '[.eE]')) THEN {c} "
            f"WHEN {whole} = -1 THEN NULL ELSE CAST(CAST({whole} AS HUGEINT) AS VARCHAR) END)")


def _sql_typed(column: str, c: str) -> str:
    if column in ID_COLUMNS:
        return _sql_repair_id(c)
    if column in COUNTER_COLUMNS:
        return f"TRY_CAST({_sql_number(c, 'DECIMAL(38, 0)')} AS BIGINT)"
    if column in MONEY_COLUMNS:
        return _sql_number(c, "DECIMAL(18, 2)")
    if column in RATIO_COLUMNS:
        return _sql_number(c, "DOUBLE")
    return c


def _sql_cell(header: str) -> str:
    return f"cells[list_position(lowered, '{header.lower()}')]"


REPORT_ROWS_SQL = """report AS (
  SELECT * FROM sheet_rows WHERE sheet_name = 'Sponsored Products Campaigns'
  AND file_id IN (SELECT file_id FROM queue_files WHERE suffix(file_name, '.xlsx'))),
hdr AS (SELECT file_id, cells AS headers, list_transform(cells, lambda h: lower(h)) AS lowered
        FROM report WHERE row_num = 1),
data AS (SELECT r.file_id, r.row_num, r.cells, coalesce(h.headers, CAST([] AS VARCHAR[])) AS headers,
                coalesce(h.lowered, CAST([] AS VARCHAR[])) AS lowered
         FROM report r LEFT JOIN hdr h USING (file_id) WHERE r.row_num >= 2)"""

_SQL_LOWER_CANONICAL = "[" + ", ".join(f"'{c.lower()}'" for c in CANONICAL_HEADERS) + "]"

NORMALIZE_HEADERS_SQL = f"""
WITH {REPORT_ROWS_SQL},
cells AS (SELECT file_id, CAST(generate_subscripts(headers, 1) AS BIGINT) AS position,
                 unnest(headers) AS raw_header FROM hdr)
SELECT file_id, position, raw_header, coalesce({_sql_canonical('raw_header')}, raw_header) AS header
FROM cells
"""

PAD_MISSING_COLUMNS_SQL = f"""
WITH {REPORT_ROWS_SQL}
SELECT file_id, unnest(list_filter([{", ".join(f"'{c}'" for c in CANONICAL_HEADERS)}],
                                   lambda c: NOT list_contains(lowered, lower(c)))) AS column_name
FROM hdr
"""

_SQL_ID_COLUMNS = ("list_filter(list_transform(range(1, len(headers) + 1), lambda i: struct_pack("
                   f"pos := i, name := coalesce({_sql_canonical('headers[i]')}, headers[i]))), "
                   "lambda s: lower(headers[s.pos]) = 'id' OR suffix(lower(headers[s.pos]), ' id'))")

REPAIR_IDS_SQL = f"""
WITH {REPORT_ROWS_SQL},
ids AS (SELECT file_id, row_num, cells, unnest({_SQL_ID_COLUMNS}) AS idc FROM data)
SELECT file_id, row_num, idc.name AS column_name, {_sql_repair_id('cells[idc.pos]')} AS id FROM ids
"""

_METRICS_SELECT = ", ".join(f"{_sql_typed(c, _sql_cell(h))} AS {c}" for h, c in
                            [("Impressions", "impressions"), ("Clicks", "clicks"), ("Orders", "orders"),
                             ("Spend", "spend"), ("Sales", "sales")])

COERCE_METRICS_NULL_SQL = f"""
WITH {REPORT_ROWS_SQL}
SELECT file_id, row_num, {_METRICS_SELECT} FROM data
"""

COERCE_METRICS_ZERO_SQL = f"""
SELECT file_id, row_num, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(orders, 0) AS orders, coalesce(spend, 0)::DECIMAL(18, 2) AS spend,
       coalesce(sales, 0)::DECIMAL(18, 2) AS sales
FROM ({COERCE_METRICS_NULL_SQL})
"""

_SQL_EXTRAS = ("map_from_entries(list_transform(list_filter(range(1, len(headers) + 1), lambda i: "
               f"headers[i] IS NOT NULL AND NOT list_contains({_SQL_LOWER_CANONICAL}, lowered[i]) "
               "AND list_position(headers, headers[i]) = i), "
               "lambda i: struct_pack(k := headers[i], v := cells[i])))")

SCAN_WORKBOOKS_SQL = f"""
WITH {REPORT_ROWS_SQL}
SELECT file_id, row_num,
       {", ".join(f"{_sql_typed(HEADER_TO_COLUMN[h], _sql_cell(h))} AS {HEADER_TO_COLUMN[h]}"
                  for h in REPORT_HEADERS)},
       {_SQL_EXTRAS} AS extras
FROM data
"""

FILE_SCHEMA_REPORT_SQL = f"""
WITH {REPORT_ROWS_SQL}
SELECT file_id, CAST(len(headers) AS BIGINT) AS n_columns,
       CAST({len(CANONICAL_HEADERS)} - len(list_distinct(list_filter(
           list_transform(headers, lambda h: {_sql_canonical('h')}), lambda x: x IS NOT NULL))) AS BIGINT)
         AS n_missing,
       CAST(len(list_filter(headers, lambda h: {_sql_canonical('h')} IS NOT NULL
                                      AND {_sql_canonical('h')} <> h)) AS BIGINT) AS n_renamed,
       list_filter(headers, lambda h: {_sql_canonical('h')} IS NULL) AS extra_columns
FROM hdr
"""
