"""Workbooks: written, read back as grid rows, and loaded like uploads."""

import datetime as dt
import io
import os
import tempfile
import zipfile
from mergeway.sources.workbooks import first_sheet_rows, workbook_bytes


def test_round_trip_keeps_gaps_and_text(spark):
    # A made-up customer workbook with a sparse cell and a lost leading zero.
    rows = [["Mã khách hàng", "Họ tên", "Số điện thoại"], ["KH1", "", "912345678"], ["KH2", "Lê Kim Lan", "0912 <&>"]]
    name, got = first_sheet_rows(workbook_bytes("Sheet1", rows))
    assert name == "Sheet1"
    assert got == [(1, rows[0]), (2, ["KH1", "", "912345678"]), (3, rows[2])]


def dated_workbook(header: list[str], row: list[str], date_column: str, serial: float) -> bytes:
    """A made-up workbook whose ``date_column`` of row 2 is a number shown as a date."""
    plain, made = zipfile.ZipFile(io.BytesIO(workbook_bytes("Sheet1", [header, row]))), io.BytesIO()
    with zipfile.ZipFile(made, "w") as z:
        for name in plain.namelist():
            data = plain.read(name).decode()
            if name.endswith("sheet1.xml"):
                data = data.replace("</row></sheetData>", f'<c r="{date_column}2" s="1"><v>{serial}</v></c></row></sheetData>')
            z.writestr(name, data)
        z.writestr(
            "xl/styles.xml",
            '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
    return made.getvalue()
