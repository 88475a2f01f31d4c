"""Staging, inventories and refinement of the real landing tables against a plain-Python model."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from xml.etree import ElementTree
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from ledgerflow.plans import landing_jobs
from ledgerflow.session import read_table

BUSINESS = ("number", "date", "client_code", "amount", "client_type")


SHEET = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def sheet_rows(content):
    """Rows of a workbook's first sheet, whose cells are inline strings or numbers in columns A to Z."""
    book = zipfile.ZipFile(io.BytesIO(content))
    out = []
    for row in ElementTree.fromstring(book.read("xl/worksheets/sheet1.xml")).iter(SHEET + "row"):
        values = {}
        for cell in row.iter(SHEET + "c"):
            text = "".join(t.text or "" for t in cell.iter(SHEET + "t"))
            number = cell.findtext(SHEET + "v")
            values[ord(cell.get("r")[0]) - ord("A")] = text if number is None else repr(float(number)).removesuffix(".0")
        out.append([values.get(i) for i in range(max(values, default=-1) + 1)])
    return out


def model_files(data_dir):
    table = pq.read_table(os.path.join(data_dir, "stt_file.parquet")).to_pylist()
    out = []
    for f in table:
        rest = f["file_path"][len("landing/"):] if f["file_path"].startswith("landing/") else None
        name = f["file_name"]
        if rest is None or "/" in rest or name.startswith("."):
            continue
        if name.lower().endswith(".csv"):
            text = bytes(f["content"]).decode("utf-8")
            text = text[1:] if text.startswith("\ufeff") else text
            records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            header, rows = (records[0], records[1:]) if records else ([], [])
        elif name.lower().endswith(".xlsx"):
            header, *rows = sheet_rows(bytes(f["content"])) or [[]]
        else:
            continue
        out.append((name, header, rows))
    return out


def infer(rows, columns):
    out_types = {}
    for c in columns:
        values = [r[c] for r in rows if r[c] is not None]
        if c == "date" or not values:
            out_types[c] = str
        elif all(re.fullmatch(r"[+-]?[0-9]+", v) and -2 ** 63 <= int(v) < 2 ** 63 for v in values):
            out_types[c] = int
        elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in values):
            out_types[c] = float
        elif all(v.lower() in ("true", "false") for v in values):
            out_types[c] = bool
        else:
            out_types[c] = str
    convert = {int: int, float: float, bool: lambda v: v.lower() == "true", str: lambda v: v}
    return [{c: (None if r[c] is None else convert[out_types.get(c, str)](r[c])) for c in r} for r in rows]


def parse_date(text):
    core = re.match(r"[^ T]*", text).group(0)
    for pattern, fmt in ((r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"), (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
                         (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"), (r"\d{1,2}-\d{1,2}-\d{4}", "%m-%d-%Y"),
                         (r"\d{8}", "%Y%m%d")):
        if re.fullmatch(pattern, core):
            try:
                return dt.datetime.strptime(core, fmt).date()
            except ValueError:
                return None
    return None


def text_of(v, width):
    if isinstance(v, float) and v.is_integer():
        v = int(v)
    return str(v)[:width]


def model_refine(rows):
    out, bad = [], []
    for r in rows:
        if any(r.get(c) is None for c in BUSINESS) or (isinstance(r["amount"], float) and math.isnan(r["amount"])):
            continue
        date = parse_date(str(r["date"]))
        if date is None:
            bad.append(r["date"])
            continue
        out.append((text_of(r["number"], 256), date, text_of(r["client_code"], 20), int(round(float(r["amount"]))),
                    text_of(r["client_type"], 10), r["source_file"][:256]))
    return out, bad


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_append_new_files_matches_the_model(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    staged = read_table(spark, data_dir, "stt_staged")
    known = {r.source_file for r in staged.select("source_file").distinct().collect()}
    new = [f for f in model_files(data_dir) if f[0] not in known]
    out = landing_jobs.run_append_new_files(spark, data_dir)
    assert out.columns[:len(staged.columns)] == staged.columns
    assert out.count() == staged.count() + sum(len(rows) for _, _, rows in new)
    appended = Counter(r.source_file for r in out.where(~out.source_file.isin(list(known))).collect())
    assert appended == Counter({name: len(rows) for name, _, rows in new if rows})
