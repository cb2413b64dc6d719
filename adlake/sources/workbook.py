"""Decode ``.xlsx`` workbooks into sheet rows of cell text, on the executors.

Workbooks arrive through Spark's ``binaryFile`` source (one row per file with
its bytes).  A workbook is a zip archive and cannot be split, so each file is
decoded by one task; ``mapInArrow`` streams its rows out in bounded Arrow
batches while ``xml.etree.ElementTree.iterparse`` walks the sheet XML
incrementally, so a large sheet is never held whole in memory.  A file that
fails to decode, even halfway, counts as unreadable and gives no rows; it never
stops the others.

Cells are returned as text exactly as stored: shared and inline strings as
written, numbers in the file's own notation (for example ``1.458999E+10``),
booleans as ``TRUE``/``FALSE``.  Typing happens later in Spark
(:mod:`adlake.sources.sheets`).  Rows are padded with nulls to the sheet's
declared width.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.schema import QUEUE_SCHEMA
from adlake.session import work_dir
from adlake.sources.sheets import scan_workbooks

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

DECODED_SCHEMA = "path string, sheet_name string, row_num bigint, cells array<string>, error string"
_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("sheet_name", pa.string()), ("row_num", pa.int64()),
                          ("cells", pa.list_(pa.string())), ("error", pa.string())])
_BATCH_ROWS = 4096


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def _sheet_targets(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path of its XML) in workbook order."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target_by_id = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    out = []
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = target_by_id[sheet.get(f"{_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def sheet_names(content: bytes) -> list[str] | None:
    """Worksheet names of a workbook, or None when it cannot be opened."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [name for name, _ in _sheet_targets(archive)]
    except Exception:
        return None


def _string(item: ElementTree.Element) -> str:
    """The text of a string item, without its phonetic guide."""
    parts = [*item.findall(f"{_MAIN}t"), *item.findall(f"{_MAIN}r/{_MAIN}t")]
    return "".join(t.text or "" for t in parts)


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    for _, elem in ElementTree.iterparse(archive.open("xl/sharedStrings.xml")):
        if elem.tag == f"{_MAIN}si":
            out.append(_string(elem))
            elem.clear()
    return out


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return None if inline is None else _string(inline)
    value = cell.find(f"{_MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


_DIMENSION = re.compile(r"^[A-Z]+[0-9]+:([A-Z]+)[0-9]+$")


def _sheet_rows(archive: zipfile.ZipFile, xml_path: str, shared: list[str]) -> Iterator[tuple[int, list]]:
    width = row_num = 0
    for _, elem in ElementTree.iterparse(archive.open(xml_path), events=("end",)):
        if elem.tag == f"{_MAIN}dimension":
            m = _DIMENSION.match(elem.get("ref", ""))
            width = _column_index(m.group(1)) + 1 if m else 0
        elif elem.tag == f"{_MAIN}row":
            cells: list[str | None] = []
            for cell in elem.iter(f"{_MAIN}c"):
                ref = cell.get("r")
                col = _column_index(ref) if ref else len(cells)
                cells.extend([None] * (col - len(cells)))
                cells.append(_cell_text(cell, shared))
            cells.extend([None] * (width - len(cells)))
            row_num = int(elem.get("r") or row_num + 1)  # rows may leave out their number
            yield row_num, cells
            elem.clear()


def decode_workbook(path: str, content: bytes) -> Iterator[tuple]:
    """(path, sheet_name, row_num, cells, error) for every row of every sheet.

    An error ends the file with one record that has only ``error`` set; rows before it
    may be out already, so readers must drop the files that have one.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            shared = _shared_strings(archive)
            for name, xml_path in _sheet_targets(archive):
                for row_num, cells in _sheet_rows(archive, xml_path, shared):
                    yield path, name, row_num, cells, None
    except Exception as err:  # a bad file is reported, never fatal
        yield path, None, None, None, f"{type(err).__name__}: {err}"


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple] = []
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            for row in decode_workbook(path, content):
                buffer.append(row)
                if len(buffer) >= _BATCH_ROWS:
                    yield _to_batch(buffer)
                    buffer = []
    if buffer:
        yield _to_batch(buffer)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, _ARROW_SCHEMA)],
                                      schema=_ARROW_SCHEMA)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Sheet rows of workbook files given as (path, content) rows.

    Failed files give one row with ``error`` set and the other columns null.
    """
    return files.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, file_glob: str = "*.xlsx") -> DataFrame:
    """Decode every workbook of ``folder`` whose name matches ``file_glob``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
    return decode_workbooks(files)


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The import-folder listing (queue_files layout) of the files in ``folder``.

    file_id is a 64-bit hash of the path; sheet_names is null for files that do
    not open as workbooks.  Only the workbook's sheet index is read.
    """
    return listing_of(spark.read.format("binaryFile").load(folder))


def listing_of(files: DataFrame) -> DataFrame:
    """The queue_files layout of ``binaryFile`` rows (path, modificationTime, length, content).

    Rows may bring a ``file_id``; without one it is a hash of the path."""
    names = F.pandas_udf(lambda s: s.map(sheet_names), "array<string>")
    file_id = F.col("file_id") if "file_id" in files.columns else F.xxhash64("path")
    return files.select(file_id.alias("file_id"), "path",
                        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"),
                        names("content").alias("sheet_names"))


def unpack(files: DataFrame, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The listing (queue_files layout) and sheet rows of ``binaryFile`` rows.

    Each workbook is decoded once, into the shared work folder.  A file with an error
    gives no rows, and its sheet_names are null.  Files that equal a row of ``known`` in
    path, length and modificationTime are listed but not decoded.
    """
    spark, folder = files.sparkSession, work_dir(files.sparkSession, "workbooks")
    decoded_path, listing_path = f"{folder}/decoded", f"{folder}/listing"
    new = files if known is None else files.join(known, ["path", "length", "modificationTime"], "left_anti")
    decode_workbooks(new).write.parquet(decoded_path)
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(decoded_path)
    failed = decoded.filter(F.col("error").isNotNull()).select("path", F.lit(True).alias("_failed")).distinct()
    (listing_of(files).join(failed, "path", "left")
     .withColumn("sheet_names", F.when(F.col("_failed").isNull(), F.col("sheet_names")))
     .select(*QUEUE_SCHEMA.names).write.parquet(listing_path))
    listing = spark.read.schema(QUEUE_SCHEMA).parquet(listing_path)
    readable = listing.filter(F.col("sheet_names").isNotNull()).select("path", "file_id")
    return listing, decoded.join(readable, "path").select("file_id", "sheet_name", "row_num", "cells")


def report_rows_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed report rows (``scan_workbooks`` layout) of the workbook file(s) at ``path``."""
    listing, sheets = unpack(spark.read.format("binaryFile").load(path))
    return scan_workbooks(sheets, listing)
