"""Uploaded ``.xlsx`` workbooks as grid rows.

Spark has no Excel source, so workbooks are read as binary files and
parsed inside the tasks with :mod:`zipfile` and :mod:`xml.etree`: the
first sheet's cell values, shared and inline strings, sparse cells (gaps
become empty text), numbers as written, and date cells in the day-first
text form the loads expect. Each file is parsed by one task; the output is the
grid-row shape the loads take, ``(file, tab, row_no, cells, modified_at)``,
with ``file`` relative to the upload root so that routes can match it.

A file that can't be read as a workbook gives one row with ``row_no`` 0 and
no cells. Loads skip it and their reports call the file failed.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"^([A-Z]+)(\d+)$")

#: Built-in number formats that show a date, a time or both.
_DATE_FORMATS = set(range(14, 23))
#: Parts of a custom format that are no date letters: quoted text, escaped characters, colours and conditions.
_LITERAL = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')

GRID_SCHEMA = pa.schema([
    ("file", pa.string()), ("tab", pa.string()), ("row_no", pa.int32()),
    ("cells", pa.list_(pa.string())), ("modified_at", pa.timestamp("us", tz="UTC")),
])
GRID_DDL = "file string, tab string, row_no int, cells array<string>, modified_at timestamp"


def column_index(letters: str) -> int:
    """``A`` -> 0, ``Z`` -> 25, ``AA`` -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def date_styles(styles: bytes) -> set[int]:
    """Positions of the cell styles that show a number as a date."""
    root = ElementTree.fromstring(styles)
    dates = set(_DATE_FORMATS)
    for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
        if re.search("[dy]", _LITERAL.sub("", fmt.get("formatCode", "")).lower()):
            dates.add(int(fmt.get("numFmtId")))
    return {i for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in dates}


def date_text(serial: str, origin: dt.datetime) -> str:
    """A day serial as ``dd/mm/yyyy HH:MM:SS``; a value outside the calendar stays as written."""
    try:
        at = origin + dt.timedelta(seconds=round(float(serial) * 86400))
    except (ValueError, OverflowError):
        return serial
    return f"{at.day:02d}/{at.month:02d}/{at.year:04d} {at:%H:%M:%S}"


def first_sheet_rows(data: bytes) -> tuple[str, list[tuple[int, list[str]]]]:
    """The first sheet's name and its rows as ``(row_no, cells)``."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        name = sheet.get("name")
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        dates = date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in z.namelist() else set()
        settings = wb.find("m:workbookPr", _NS)
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        origin = dt.datetime(1904, 1, 1) if since_1904 else dt.datetime(1899, 12, 30)
        ws = ElementTree.fromstring(z.read(path))
    rows = []
    for row in ws.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = column_index(_REF.match(ref).group(1)) if ref else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _text(is_) if is_ is not None else ""
            elif kind == "b" and v is not None:
                value = "TRUE" if v.text == "1" else "FALSE"
            else:
                value = v.text if v is not None and v.text is not None else ""
                if value and kind in (None, "n") and int(c.get("s", 0)) in dates:
                    value = date_text(value, origin)
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append((int(row.get("r")), [cells.get(j, "") for j in range(width)]))
    return name, rows


def scan_workbooks(spark: SparkSession, root: str, glob: str = "*.xlsx") -> DataFrame:
    """Grid rows of every workbook under ``root`` (recursively)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return workbook_rows(files.load(root), root)


def workbook_rows(files: DataFrame, root: str) -> DataFrame:
    """Grid rows of workbooks under ``root``, given as rows of Spark's binary file source."""
    base = root.rstrip("/")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            cols = rb.to_pydict()
            for path, mtime, content in zip(cols["path"], cols["modificationTime"], cols["content"]):
                rel = path.split(base + "/", 1)[1] if base + "/" in path else path.rsplit("/", 1)[-1]
                try:
                    tab, rows = first_sheet_rows(content)
                except Exception:  # uploads can be broken in any way; the other files still load
                    tab, rows = None, [(0, None)]
                yield pa.RecordBatch.from_pydict({
                    "file": [rel] * len(rows), "tab": [tab] * len(rows), "row_no": [r for r, _ in rows],
                    "cells": [c for _, c in rows], "modified_at": [mtime] * len(rows),
                }, schema=GRID_SCHEMA)

    return files.select("path", "modificationTime", "content").mapInArrow(parse, GRID_DDL)


def workbook_bytes(sheet_name: str, rows: list[list[str]]) -> bytes:
    """A minimal one-sheet ``.xlsx`` with inline strings (for exports and tests)."""
    from xml.sax.saxutils import escape

    def ref(i: int, r: int) -> str:
        letters = ""
        i += 1
        while i:
            i, rem = divmod(i - 1, 26)
            letters = chr(65 + rem) + letters
        return f"{letters}{r}"

    body = []
    for r, cells in enumerate(rows, start=1):
        cs = "".join(
            f'<c r="{ref(i, r)}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
            for i, v in enumerate(cells) if v != ""
        )
        body.append(f'<row r="{r}">{cs}</row>')
    sheet = ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="' + _NS["m"] + '"><sheetData>'
             + "".join(body) + "</sheetData></worksheet>")
    workbook = ('<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="' + _NS["m"] + '" xmlns:r="' + _NS["r"]
                + f'"><sheets><sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="' + _NS["rel"] + '">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"'
            ' Target="worksheets/sheet1.xml"/></Relationships>')
    types = ('<?xml version="1.0" encoding="UTF-8"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
             '<Default Extension="xml" ContentType="application/xml"/>'
             '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
             '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
             '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
             '</Types>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", types)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()
