"""Workbook files (.xlsx) read into file and row records on the executors.

Each landed workbook is one binary record, opened by a task as a zip archive.
The first sheet's cells become texts: strings as they are, numbers in plain
decimals, dates as ``yyyy-MM-dd HH:mm:ss`` in the workbook's 1900 or 1904 date
system.  ``workbook_tables`` gives them the shape of the ``sheet_files`` and
``sheet_rows`` tables, so landed workbooks feed the consolidation directly.  A
workbook cannot be split, so parallelism comes from the number of files.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from decimal import Decimal
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_DATE_TOKENS = re.compile(r"[dmyhs]", re.I)
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
# What a damaged archive, missing parts or broken markup raise.
_UNREADABLE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, ValueError, AttributeError, IndexError, StopIteration,
    NotImplementedError, RuntimeError,
)

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
RECORDS = "array<struct<row_no: int, sheet_name: string, cells: array<string>>>"


def _col_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_format(code: str) -> bool:
    return bool(_DATE_TOKENS.search(_QUOTED.sub("", code)))


def _number_text(value: str) -> str:
    """A stored number in plain decimals, whole ones without fraction."""
    text = format(Decimal(repr(float(value))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _date_text(value: str, epoch_1904: bool) -> str:
    """A day serial as date and time, to the nearest second."""
    days = float(value)
    # The 1900 system counts a 29 February 1900, so earlier days are one off.
    base = dt.datetime(1904, 1, 1) if epoch_1904 else dt.datetime(1899, 12, 31 if days < 60 else 30)
    try:
        return (base + dt.timedelta(seconds=round(days * 86400))).isoformat(" ")
    except OverflowError:  # no calendar date
        return _number_text(value)


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, str, bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    epoch_1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheet = wb.find("m:sheets/m:sheet", _NS)
    name = sheet.get("name")
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return name, path, epoch_1904


def _text(item: ET.Element) -> str:
    """Text of a string item: all formatted runs, without reading aids."""
    return "".join(t.text or "" for t in (*item.findall("m:t", _NS), *item.findall("m:r/m:t", _NS)))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    return [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.findall("m:numFmts/m:numFmt", _NS)}
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
            out.add(i)
    return out


def _cell_text(c: ET.Element, strings: list[str], dates: set[int], epoch_1904: bool) -> str | None:
    kind, v = c.get("t", "n"), c.findtext("m:v", None, _NS)
    if kind == "inlineStr":
        item = c.find("m:is", _NS)
        return _text(item) or None if item is not None else None
    if not v:
        return None
    if kind == "s":
        return strings[int(v)] or None
    if kind == "b":
        return "TRUE" if v == "1" else "FALSE"
    if kind != "n":
        return v
    return _date_text(v, epoch_1904) if int(c.get("s", "0")) in dates else _number_text(v)


def parse_workbook(content: bytes) -> tuple[str, dict[int, dict[int, str]]]:
    """Sheet name and values of the first sheet, by row and column from 0."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        name, sheet_path, epoch_1904 = _first_sheet(z)
        strings = _shared_strings(z)
        dates = _date_styles(z)
        root = ET.fromstring(z.read(sheet_path))
    rows: dict[int, dict[int, str]] = {}
    number = 0
    for row in root.iterfind("m:sheetData/m:row", _NS):
        number = int(row.get("r", number + 1))
        at, values = -1, {}
        for c in row.iterfind("m:c", _NS):
            at = _col_index(c.get("r")) if c.get("r") else at + 1
            if (text := _cell_text(c, strings, dates, epoch_1904)) is not None:
                values[at] = text
        if values:
            rows[number - 1] = values
    return name, rows


def sheet_records(content: bytes | None) -> list[tuple[int, str | None, list[str | None] | None]]:
    """Row number, sheet name and cells of each row with a value; row 0 is the header.

    All rows are as wide as the widest.  Content that is no complete workbook
    gives a row 0 without name and cells.
    """
    try:
        name, rows = parse_workbook(bytes(content or b""))
    except _UNREADABLE:
        return [(0, None, None)]
    width = max((max(values) + 1 for values in rows.values()), default=0)
    header = rows.pop(0, {})
    out = [(0, name, [header.get(i, f"Unnamed: {i}") for i in range(width)])]
    out += [(number, name, [values.get(i) for i in range(width)]) for number, values in sorted(rows.items())]
    return out


def workbook_records(files: DataFrame, *carried: str) -> DataFrame:
    """One row per sheet row of each workbook in ``files`` (``file_id, content`` and any ``carried`` columns).

    Workbooks pass to Python in small groups, so a task holds few at a time.
    """
    parse = F.udf(sheet_records, RECORDS, useArrow=False)
    return files.select("file_id", *carried, F.inline(parse("content")))


def landed_files(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Workbooks in a landing folder: ``file_id, file_name, loaded_at, content``.

    ``file_id`` is a hash of the file path, stable across runs; ``loaded_at`` is
    the file's modification time as wall-clock time of the session zone.
    """
    return _landed(spark.read, path, pattern)


def landing_stream(spark: SparkSession, path: str, pattern: str = "*.xlsx", max_files: int = 1000) -> DataFrame:
    """The same of a folder where workbooks keep landing, as a stream of at most ``max_files`` per micro-batch.

    A workbook's modification time may be long before it lands, so no age is too old.
    """
    reader = spark.readStream.schema(_BINARY_FILE).option("maxFileAge", "36500d")
    return _landed(reader.option("maxFilesPerTrigger", str(max_files)), path, pattern)


def _landed(reader: DataFrameReader | DataStreamReader, path: str, pattern: str) -> DataFrame:
    found = reader.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    return found.select(
        F.xxhash64("path").alias("file_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("loaded_at"),
        "content",
    )


def unreadable_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Landed files that are no complete workbook."""
    damaged = records.where((F.col("row_no") == 0) & F.col("cells").isNull()).select("file_id")
    return files.select("file_id", "file_name", "loaded_at").join(damaged, "file_id")


def workbook_tables(files: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of readable workbooks as ``sheet_files`` and ``sheet_rows`` shaped frames.

    ``records`` is read twice: store it first, or every workbook is parsed twice.
    """
    headers = records.where((F.col("row_no") == 0) & F.col("cells").isNotNull())
    named = files.select("file_id", "file_name", "loaded_at").join(headers, "file_id")
    return (
        named.select("file_id", "file_name", "sheet_name", F.col("cells").alias("headers"), "loaded_at"),
        records.where(F.col("row_no") > 0).select("file_id", "row_no", "cells"),
    )
