"""A tiny .xlsx writer for tests: enough parts for a reader to find the sheets."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        out = chr(65 + rem) + out
    return out


class DateCell(float):
    """A day serial stored with a date style (style 1: built-in format 14)."""


def build_workbook(sheets: list[list[list]], shared: bool = True, date1904: bool = False) -> bytes:
    """Workbook bytes. Each sheet is a list of rows; a row is a list of cell values
    (str, int, float, DateCell or None for a skipped cell). Strings alternate
    between shared and inline storage when ``shared`` is true."""
    strings: list[str] = []
    sheet_xml = []
    for rows in sheets:
        parts = [f'<worksheet xmlns="{_NS}"><sheetData>']
        for r, row in enumerate(rows, start=1):
            parts.append(f'<row r="{r}">')
            for c, value in enumerate(row):
                ref = f"{_col(c)}{r}"
                if value is None:
                    continue
                if isinstance(value, str):
                    if shared and (r + c) % 2 == 0:
                        strings.append(value)
                        parts.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
                    else:
                        parts.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
                elif isinstance(value, DateCell):
                    parts.append(f'<c r="{ref}" s="1"><v>{float(value)!r}</v></c>')
                else:
                    parts.append(f'<c r="{ref}"><v>{value!r}</v></c>')
            parts.append("</row>")
        parts.append("</sheetData></worksheet>")
        sheet_xml.append("".join(parts))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        sheets_decl = "".join(f'<sheet name="S{i + 1}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{_NS}" xmlns:r="{_R}">{pr}<sheets>{sheets_decl}</sheets></workbook>')
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{_NS}"><cellXfs count="2"><xf numFmtId="0"/>'
                                     f'<xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{_R}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets)))
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, xml in enumerate(sheet_xml):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
        items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_NS}">{items}</sst>')
    return buf.getvalue()
