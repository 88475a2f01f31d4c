"""Excel workbook (.xlsx) reading on executors.

An .xlsx file is a zip archive of XML parts. For each workbook the first
sheet of ``xl/workbook.xml`` is located through its relationship, shared
strings are loaded, and the sheet's rows are streamed with ``iterparse`` so
that memory stays bounded by one row plus the shared-string table. The first
row names the columns; each cell lands at the column of its cell reference,
so a skipped cell is NULL. A row without values gives a row of NULLs.

Cells are returned as text: string cells (inline or shared) give their text,
numeric cells the shortest decimal text of their value without a trailing
``.0`` (12500, 2.5, -3.25), booleans ``True``/``False``. Numeric cells whose
style has a date format are day serials and give ISO text
(``2025-12-01``, or ``2025-12-01 08:30:00`` with a time of day), counted from
the workbook's epoch (1900 or 1904).

The decoding runs inside ``mapInArrow``: Spark hands each task Arrow batches
of files and gets Arrow batches of rows back, so workbooks are decoded in
parallel across executors with no per-row Python call.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from ledgerflow.session import ship_with_tasks

ROWS_SCHEMA = ("file_path string, file_name string, row_no bigint, "
               "header array<string>, fields array<string>")

_CELL_REF = re.compile(r"^([A-Za-z]+)")
_BATCH_ROWS = 8192


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    m = _CELL_REF.match(ref)
    if not m:
        return fallback
    idx = 0
    for ch in m.group(1).upper():
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def format_number(text: str) -> str:
    """Shortest decimal text of a stored number; whole values have no fraction."""
    try:
        value = float(text)
    except ValueError:
        return text
    if value != value or value in (float("inf"), float("-inf")):
        return text
    if value.is_integer() and abs(value) < 1e16:
        return str(int(value))
    shortest = repr(value)
    if "e" in shortest or "E" in shortest:
        import numpy as np
        return np.format_float_positional(value, unique=True, trim="-")
    return shortest


def _text_of(elem) -> str:
    """Concatenated text of the <t> runs of a string item, skipping phonetic runs."""
    parts = []
    for child in elem.iter():
        name = _local(child.tag)
        if name == "t" and child.text:
            parts.append(child.text)
    return "".join(parts)


# Built-in number formats that show a date or time (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})
_QUOTED_OR_BRACKETED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)


def _is_date_format(code: str) -> bool:
    return bool(re.search(r"[dmyhs]", _QUOTED_OR_BRACKETED.sub("", code.lower())))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of the cell styles whose number format shows a date or time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {int(e.get("numFmtId")): e.get("formatCode", "")
              for e in root.iter() if _local(e.tag) == "numFmt" and e.get("numFmtId") is not None}
    xfs = next((e for e in root.iter() if _local(e.tag) == "cellXfs"), None)
    dated = set()
    for index, xf in enumerate([] if xfs is None else [x for x in xfs if _local(x.tag) == "xf"]):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            dated.add(index)
    return dated


def serial_to_text(value: str, epoch: datetime) -> str:
    """ISO text of a day serial: the date, plus the time of day when it is not midnight."""
    moment = epoch + timedelta(days=float(value))
    moment = moment.replace(microsecond=0) + timedelta(seconds=round(moment.microsecond / 1e6))
    if moment.hour == moment.minute == moment.second == 0:
        return moment.strftime("%Y-%m-%d")
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _epoch(zf: zipfile.ZipFile) -> datetime:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    for e in workbook.iter():
        if _local(e.tag) == "workbookPr" and e.get("date1904", "0").lower() in ("1", "true"):
            return _EPOCH_1904
    return _EPOCH_1900


def _first_sheet(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = [e for e in workbook.iter() if _local(e.tag) == "sheet"]
    if not sheets:
        raise ValueError("workbook has no sheet")
    rid = next((v for k, v in sheets[0].attrib.items() if _local(k) == "id"), None)
    target = None
    if rid is not None and "xl/_rels/workbook.xml.rels" in zf.namelist():
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target")
                break
    if target is None:
        return "xl/worksheets/sheet1.xml"
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    name = "xl/sharedStrings.xml"
    if name not in zf.namelist():
        return []
    out = []
    with zf.open(name) as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if _local(elem.tag) == "si":
                # Phonetic runs (<rPh>) are not part of the displayed text.
                for sub in list(elem):
                    if _local(sub.tag) == "rPh":
                        elem.remove(sub)
                out.append(_text_of(elem))
                elem.clear()
    return out


def _cell_text(cell, shared: list[str], dated: set[int] = frozenset(),
               epoch: datetime = _EPOCH_1900) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        holder = next((c for c in cell if _local(c.tag) == "is"), None)
        return _text_of(holder) if holder is not None else None
    value = next((c.text for c in cell if _local(c.tag) == "v"), None)
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "True" if value.strip() == "1" else "False"
    if kind in ("str", "e", "d"):
        return value
    if dated and int(cell.get("s", "0")) in dated:
        return serial_to_text(value, epoch)
    return format_number(value)


def workbook_rows(content: bytes, header_only: bool = False,
                  keep_empty: bool = False) -> Iterator[tuple[int | None, list, list | None]]:
    """(row_no, header, fields) for each data row of the first sheet of one workbook.

    With ``header_only`` a single (0, header, []) is produced after the first row.
    With ``keep_empty`` a workbook without data rows gives one (None, header, None).
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        sheet = _first_sheet(zf)
        shared = _shared_strings(zf)
        dated = _date_styles(zf)
        epoch = _epoch(zf)
        header: list | None = None
        row_no = 0
        with zf.open(sheet) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if _local(elem.tag) != "row":
                    continue
                cells: dict[int, str | None] = {}
                for pos, cell in enumerate(c for c in elem if _local(c.tag) == "c"):
                    cells[_column_index(cell.get("r"), pos)] = _cell_text(cell, shared, dated, epoch)
                elem.clear()
                width = max(cells) + 1 if cells else 0
                values = [cells.get(i) for i in range(width)]
                if header is None:
                    header = values
                    if header_only:
                        yield 0, header, []
                        return
                    continue
                row_no += 1
                yield row_no, header, values
        if header is None and header_only:
            yield 0, [], []
        elif keep_empty and row_no == 0:
            yield None, header or [], None


def _decode_batches(batches, header_only: bool, keep_empty: bool = False):
    import pyarrow as pa
    schema = pa.schema([("file_path", pa.string()), ("file_name", pa.string()), ("row_no", pa.int64()),
                        ("header", pa.list_(pa.string())), ("fields", pa.list_(pa.string()))])
    buf = {k: [] for k in schema.names}

    def flush():
        batch = pa.RecordBatch.from_pydict(buf, schema=schema)
        for k in buf:
            buf[k] = []
        return batch

    for batch in batches:
        cols = batch.to_pydict()
        for path, name, content in zip(cols["file_path"], cols["file_name"], cols["content"]):
            for row_no, header, fields in workbook_rows(content, header_only, keep_empty):
                buf["file_path"].append(path)
                buf["file_name"].append(name)
                buf["row_no"].append(row_no)
                buf["header"].append(header)
                buf["fields"].append(fields)
                if len(buf["row_no"]) >= _BATCH_ROWS:
                    yield flush()
    if buf["row_no"]:
        yield flush()


def _rows(batches):
    return _decode_batches(batches, header_only=False)


def _rows_and_empty(batches):
    return _decode_batches(batches, header_only=False, keep_empty=True)


def _headers(batches):
    return _decode_batches(batches, header_only=True)


def excel_records(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Data rows of .xlsx files: file_path, file_name, row_no, header, fields.

    With ``keep_empty`` a workbook without data rows gives one marker row whose
    row_no and fields are NULL.
    """
    return files.select("file_path", "file_name", "content").mapInArrow(
        _rows_and_empty if keep_empty else _rows, ROWS_SCHEMA)


def excel_headers(files: DataFrame) -> DataFrame:
    """Each .xlsx file's header row: file_path, file_name, header."""
    return (files.select("file_path", "file_name", "content").mapInArrow(_headers, ROWS_SCHEMA)
            .select("file_path", "file_name", "header"))


# The functions above run in Python workers. Shipping this module by value
# with them means executors need no installed copy of the package.
ship_with_tasks(sys.modules[__name__])
